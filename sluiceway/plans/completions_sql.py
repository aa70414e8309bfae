"""DuckDB reference queries for the expected output of the completion jobs."""

from sluiceway.plans.common_sql import json_object, string_at

_ANSWERS = """(
    SELECT *, (stop_reason = 'max_tokens') IS TRUE AS is_cut,
        coalesce(array_to_string([block.block_text FOR block IN blocks], ''), '') AS reply
    FROM completions JOIN prompts USING (batch_id, custom_id) WHERE result_type = 'succeeded')"""

REQUEST_DESCRIPTIONS = """
SELECT batch_id, custom_id, row_number() OVER (PARTITION BY batch_id ORDER BY prompt_id) - 1 AS request_pos, model_name,
    prompt_text AS user_text, 4096 AS max_tokens, (system_text <> '' OR reply_mode = 'json') IS TRUE AS has_system,
    reply_mode = 'tool' AS has_tool,
    (cache_prompt IS TRUE)::INT + ((cache_system AND system_text <> '') IS TRUE)::INT AS cache_marks
FROM prompts WHERE prompt_text IS NOT NULL"""

RECONCILED_REQUESTS = """
WITH asked AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY prompt_id) - 1 AS request_pos FROM prompts),
returned AS (
    SELECT batch_id, coalesce(custom_id, '') AS custom_id, count(*) AS n, min(result_type) AS result_type,
        min(stop_reason) AS stop_reason
    FROM completions GROUP BY ALL)
SELECT batch_id, custom_id, prompt_id, request_pos, coalesce(n, 0) AS results,
    CASE WHEN custom_id = '' THEN 'blank_id' WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'duplicate'
        WHEN result_type IS DISTINCT FROM 'succeeded' THEN 'failed' WHEN stop_reason = 'max_tokens' THEN 'truncated'
        WHEN prompt_id IS NULL THEN 'unexpected' ELSE 'ok' END AS status,
    bool_and(status IN ('ok', 'unexpected')) OVER (PARTITION BY batch_id) AS batch_ok
FROM asked FULL JOIN returned USING (batch_id, custom_id)"""

REPLY_CONTENT = f"""
WITH found AS (
    SELECT *, [block.tool_input FOR block IN blocks
        IF block.block_type = 'tool_use' AND {json_object("block.tool_input")} IS NOT NULL][1] AS tool_input
    FROM {_ANSWERS})
SELECT prompt_id, CASE WHEN is_cut THEN 'truncated'
        WHEN reply_mode = 'tool' THEN if(tool_input IS NULL, 'no_tool_call', 'tool')
        WHEN list_count([block.block_text FOR block IN blocks]) = 0
            AND list_count([block.block_type FOR block IN blocks]) > 0 THEN 'no_text' ELSE 'text' END AS status,
    CASE WHEN status = 'text' THEN reply END AS reply_text,
    CASE WHEN status = 'tool' THEN json_normalize(tool_input)::VARCHAR END AS tool_json
FROM found"""

STRUCTURED_REPLIES = rf"""
WITH parsed AS (
    SELECT *, regexp_extract(reply, '(?s)\{{.*\}}') AS braced,
        CASE WHEN json_valid(reply) THEN reply WHEN json_valid(braced) THEN braced END AS json_text
    FROM {_ANSWERS} WHERE reply_mode = 'json' AND NOT is_cut)
SELECT prompt_id, CASE WHEN json_text IS NULL THEN 'unparsable' WHEN {string_at("json_text", "label")} IS NOT NULL
        AND json_type(json_text, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'ok'
        ELSE 'wrong_shape' END AS status,
    (json_text <> reply) IS TRUE AS repaired, json_text,
    CASE WHEN status = 'ok' THEN json_extract_string(json_text, '$.label') END AS label,
    CASE WHEN status = 'ok' THEN json_extract(json_text, '$.score')::DOUBLE END AS score
FROM parsed"""

DAILY_TOKEN_USAGE = f"""
SELECT model_name, make_timestamp(epoch_us(asked_at))::DATE AS asked_on, count(*) AS replies,
    sum(list_sum([0, input_tokens, cache_read_input_tokens, cache_creation_input_tokens]))::BIGINT AS input_total,
    coalesce(sum(cache_read_input_tokens), 0)::BIGINT AS cache_read_total,
    coalesce(sum(output_tokens), 0)::BIGINT AS output_total, count(*) FILTER (is_cut) AS truncated
FROM (SELECT DISTINCT * FROM {_ANSWERS}) GROUP BY ALL"""
