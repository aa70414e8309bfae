"""Request building, result processing and caching for batched LLM completions."""

import json
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    size,
    struct,
    to_date,
    to_json,
    try_variant_get,
    when,
    zeroifnull,
)

from sluiceway.execution import materialize
from sluiceway.functions import json_values as js
from sluiceway.functions.columns import (
    first_match,
    named,
    non_null_elements,
    record,
    with_computed,
)
from sluiceway.functions.json_schema import conforms
from sluiceway.functions.text import null_if_empty
from sluiceway.operators.dedup import content_digest, mark_if_new
from sluiceway.operators.keyed import join_per_key, union_by_name
from sluiceway.operators.ordering import number_rows

REQUEST_KEY = ["batch_id", "custom_id"]
CACHE_KEY = ["model_name", "system_text", "prompt_text", "reply_mode"]
REPLY_TOOL = "structured_reply"


def _is_successful() -> Column:
    return col("result_type").eqNullSafe("succeeded")


def _is_truncated() -> Column:
    return col("stop_reason").eqNullSafe("max_tokens")


def _reply_text() -> Column:
    return concat_ws("", "blocks.block_text")


def _tool_json() -> Column:
    """Return the first tool call input that is a JSON object."""
    tool_calls = F.filter(
        "blocks",
        lambda block: (block["block_type"] == "tool_use")
        & js.is_object(js.parse(block["tool_input"])),
    )
    return js.compact(get(tool_calls, 0)["tool_input"])


def build_request_params(
    reply_schema: dict, max_tokens: int = 4096, temperature: float = 0
) -> Column:
    """Build the JSON request body for a prompt.

    Reply mode `tool` forces a tool call with the reply schema. Mode `json` appends a schema
    instruction to the system text; that instruction is never marked for caching.
    """

    def build_text_block(text: Column, is_cached: bool) -> Column:
        cache_control = when(lit(is_cached), record(type=lit("ephemeral")))
        return when(
            text.isNotNull(),
            record(type=lit("text"), text=text, cache_control=cache_control),
        )

    def serialize_blocks(*blocks: Column) -> Column:
        return to_json(array_compact(array(*blocks)), {"ignoreNullFields": "true"})

    prompt = col("prompt_text")
    system = null_if_empty("system_text")
    is_tool_mode = col("reply_mode") == "tool"
    instruction_text = f"Reply with one JSON object that follows this schema:\n{json.dumps(reply_schema)}"
    instruction = when(col("reply_mode") == "json", instruction_text)
    system_json = first_match(
        [
            (
                col("cache_system") & system.isNotNull(),
                serialize_blocks(
                    build_text_block(system, True), build_text_block(instruction, False)
                ),
            ),
            (
                system.isNotNull() | instruction.isNotNull(),
                js.to_json_string(concat_ws("\n\n", system, instruction)),
            ),
        ]
    )
    content = when(
        col("cache_prompt"), serialize_blocks(build_text_block(prompt, True))
    ).otherwise(js.to_json_string(prompt))
    tool = {
        "name": REPLY_TOOL,
        "description": "Hand in the reply.",
        "input_schema": reply_schema,
    }
    return js.append_members(
        js.to_json_object(
            model="model_name", max_tokens=lit(max_tokens), temperature=lit(temperature)
        ),
        messages=concat(
            lit("["),
            js.append_members(js.to_json_object(role=lit("user")), content=content),
            lit("]"),
        ),
        system=system_json,
        tools=when(is_tool_mode, json.dumps([tool])),
        tool_choice=when(
            is_tool_mode, json.dumps({"type": "tool", "name": REPLY_TOOL})
        ),
    )


def build_requests(prompts: DataFrame, params: Column) -> DataFrame:
    """Build one JSON `request` per prompt with non-null text, along with its `request_pos` in the batch."""
    request = js.append_members(
        js.to_json_object(custom_id="custom_id"), params=params
    ).alias("request")
    requests = prompts.where(col("prompt_text").isNotNull()).select(
        *REQUEST_KEY, "prompt_id", request
    )
    return number_rows(requests, ["batch_id"], ["prompt_id"], "request_pos", start=0)


def describe_requests(requests: DataFrame) -> DataFrame:
    """Parse each JSON `request` and add columns summarizing its parameters."""
    parsed = js.with_parsed(requests, "_request", "request")

    def get_param(path: str, data_type: str = "variant") -> Column:
        return try_variant_get("_request", f"$.params.{path}", data_type)

    def count_cache_markers(path: str) -> Column:
        cached_blocks = F.filter(
            get_param(path, "array<variant>"),
            lambda block: js.member(block, "cache_control").isNotNull(),
        )
        return zeroifnull(array_size(cached_blocks))

    summary_columns = {
        "model_name": get_param("model", "string"),
        "user_text": coalesce(
            get_param("messages[0].content[0].text", "string"),
            get_param("messages[0].content", "string"),
        ),
        "max_tokens": get_param("max_tokens", "int"),
        "has_system": get_param("system").isNotNull(),
        "has_tool": get_param("tools").isNotNull(),
        "cache_marks": count_cache_markers("messages[0].content")
        + count_cache_markers("system"),
    }
    return parsed.select(*requests.columns, *named(summary_columns))


def reconcile(prompts: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per request id in either input, with its `status`, `request_pos` and `result`.

    A batch is valid (`batch_ok`) if each of its requests has exactly one complete result.
    A result with status `unexpected` (no matching request) does not invalidate the batch.
    """
    requests = number_rows(
        prompts.select(*REQUEST_KEY, "prompt_id"),
        ["batch_id"],
        ["prompt_id"],
        "request_pos",
        start=0,
    )
    result_struct = struct(
        *[name for name in results.columns if name not in REQUEST_KEY]
    )
    results_per_request = (
        results.fillna("", ["custom_id"])
        .groupBy(*REQUEST_KEY)
        .agg(count("*").alias("results"), F.max(result_struct).alias("result"))
    )
    status = first_match(
        [
            (col("custom_id") == "", "blank_id"),
            (col("results") == 0, "missing"),
            (col("results") > 1, "duplicate"),
            (~col("result.result_type").eqNullSafe("succeeded"), "failed"),
            (col("result.stop_reason") == "max_tokens", "truncated"),
            (col("prompt_id").isNull(), "unexpected"),
        ],
        otherwise="ok",
    )
    reconciled = (
        requests.join(results_per_request, REQUEST_KEY, "full")
        .fillna(0, ["results"])
        .withColumn("status", status)
    )
    reconciled = materialize(reconciled)
    batch_statuses = reconciled.groupBy("batch_id").agg(
        bool_and(col("status").isin("ok", "unexpected")).alias("batch_ok")
    )
    return join_per_key(reconciled, batch_statuses, ["batch_id"], "inner")


def _join_successful_results(prompts: DataFrame, results: DataFrame) -> DataFrame:
    return results.where(_is_successful()).join(prompts, REQUEST_KEY)


def extract_content(prompts: DataFrame, results: DataFrame) -> DataFrame:
    """Extract `reply_text` or `tool_json` from each successful result; `status` explains missing content."""
    is_tool_mode = col("reply_mode") == "tool"
    completions = with_computed(
        _join_successful_results(prompts, results),
        _tool=when(is_tool_mode & ~_is_truncated(), _tool_json()),
    )
    has_text, has_blocks = (
        size(non_null_elements(f"blocks.{field}")) > 0
        for field in ("block_text", "block_type")
    )
    status = first_match(
        [
            (_is_truncated(), "truncated"),
            (col("_tool").isNotNull(), "tool"),
            (is_tool_mode, "no_tool_call"),
            (has_blocks & ~has_text, "no_text"),
        ],
        otherwise="text",
    )
    return completions.withColumn("status", status).select(
        "prompt_id",
        "status",
        when(col("status") == "text", _reply_text()).alias("reply_text"),
        col("_tool").alias("tool_json"),
    )


def parse_structured(
    prompts: DataFrame, results: DataFrame, reply_schema: dict
) -> DataFrame:
    """Parse complete replies to prompts in `json` mode, setting `value` where they match the schema.

    A reply that is not valid JSON is flagged as `repaired` if the substring from its first opening
    brace to its last closing brace can be parsed.
    """
    completions = _join_successful_results(prompts, results).where(
        (col("reply_mode") == "json") & ~_is_truncated()
    )
    replies = with_computed(
        completions.withColumn("_reply", _reply_text()), _whole=js.is_valid("_reply")
    )
    candidate = when(col("_whole"), col("_reply")).otherwise(
        regexp_extract("_reply", r"(?s)\A[^{]*+(\{.*\})", 1)
    )
    parsed = js.with_parsed(
        replies.withColumn("_candidate", candidate), "_value", "_candidate"
    )
    is_json = col("_value").isNotNull()
    status = first_match(
        [(~is_json, "unparsable"), (conforms(col("_value"), reply_schema), "ok")],
        "wrong_shape",
    )
    return with_computed(parsed, status=status).select(
        "prompt_id",
        "status",
        (is_json & ~col("_whole")).alias("repaired"),
        when(is_json, col("_candidate")).alias("json_text"),
        when(col("status") == "ok", col("_value")).alias("value"),
    )


def token_usage(prompts: DataFrame, results: DataFrame) -> DataFrame:
    """Count tokens and truncated replies per model and day. Input totals include cache reads and writes."""
    uncached_tokens, cache_read_tokens, cache_write_tokens, output_tokens = map(
        zeroifnull,
        (
            "input_tokens",
            "cache_read_input_tokens",
            "cache_creation_input_tokens",
            "output_tokens",
        ),
    )
    return (
        _join_successful_results(prompts, results.distinct())
        .groupBy("model_name", to_date("asked_at").alias("asked_on"))
        .agg(
            count("*").alias("replies"),
            F.sum(uncached_tokens + cache_read_tokens + cache_write_tokens).alias(
                "input_total"
            ),
            F.sum(cache_read_tokens).alias("cache_read_total"),
            F.sum(output_tokens).alias("output_total"),
            count_if(_is_truncated()).alias("truncated"),
        )
    )


def serve_from_cache(
    prompts: DataFrame,
    results: DataFrame,
    ttl: timedelta,
    cache: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Look up prompts in time order in a TTL cache, optionally seeded with entries from earlier runs.

    A miss populates the cache if it has exactly one result and that result is complete. Returns each
    prompt's `outcome` (`hit`, `filled` or `miss`) and `served_by` prompt, plus the new cache entries.
    """
    cacheable = (
        results.groupBy(*REQUEST_KEY)
        .agg(
            ((count("*") == 1) & bool_and(_is_successful() & ~_is_truncated())).alias(
                "_fills"
            )
        )
        .where("_fills")
    )
    keyed_prompts = prompts.select(
        *REQUEST_KEY,
        "prompt_id",
        "asked_at",
        "reply_mode",
        content_digest(CACHE_KEY).alias("cache_key"),
    )
    lookups = keyed_prompts.join(cacheable, REQUEST_KEY, "left")
    if cache is not None:
        seed_columns = {
            "prompt_id": "filled_by",
            "asked_at": col("expires_at") - lit(ttl),
            "_fills": lit(True),
        }
        lookups = union_by_name(
            [lookups, cache.select("cache_key", *named(seed_columns))]
        )
    lookup_results = mark_if_new(
        materialize(lookups),
        ["cache_key"],
        at="asked_at",
        ties=["prompt_id"],
        ttl=ttl,
        marks=col("_fills"),
        label=col("prompt_id"),
    ).dropna(subset=REQUEST_KEY)
    is_hit = ~col("is_new")
    outcome = first_match(
        [(is_hit, "hit"), (col("_fills"), "filled")], otherwise="miss"
    )
    outcomes = materialize(
        lookup_results.withColumns(
            {"outcome": outcome, "served_by": when(is_hit, col("mark"))}
        )
    )
    reply = coalesce(when(col("reply_mode") == "tool", _tool_json()), _reply_text())
    entry_columns = {
        "reply_text": reply,
        "expires_at": col("asked_at") + lit(ttl),
        "filled_by": "prompt_id",
    }
    new_entries = (
        outcomes.where(col("outcome") == "filled")
        .join(results, REQUEST_KEY)
        .select("cache_key", *named(entry_columns))
    )
    return outcomes.select("prompt_id", "outcome", "served_by"), new_entries
