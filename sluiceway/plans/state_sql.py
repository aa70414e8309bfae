"""DuckDB reference query for the exact deduplication job."""

FIRST_PROMPT_PER_TEXT = """
SELECT prompt_id, batch_id, asked_at, prompt_text FROM prompts
QUALIFY prompt_text IS NULL OR prompt_id = min(prompt_id) OVER (PARTITION BY prompt_text)"""
