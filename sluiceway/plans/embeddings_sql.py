"""DuckDB reference queries for the expected output of the embedding jobs."""

VECTOR_ADMISSIONS = """
WITH judged AS (
    SELECT prompt_id, len(embedding)::INT AS dimensions,
        CASE WHEN embedding IS NULL THEN 'missing' WHEN dimensions <> 64 THEN 'wrong_dimension'
            WHEN len([value FOR value IN embedding IF isfinite(value)]) < 64 THEN 'malformed'
            WHEN len([value FOR value IN embedding IF value = 0]) = 64 THEN 'zero' ELSE 'valid' END AS status
    FROM prompts)
SELECT *, CASE WHEN status = 'valid' THEN row_number() OVER (PARTITION BY status ORDER BY prompt_id) END AS slot_no,
    (slot_no <= 10000) IS TRUE AS admitted
FROM judged"""
