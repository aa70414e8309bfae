"""Fallback parsing for valid JSON that exceeds Spark's limits on nesting depth or number length.

The text is validated token by token against the JSON grammar using an explicit stack, then rewritten to
fit the parser's limits. Subtrees deeper than `MAX_PARSED_DEPTH` become hex-encoded strings, which
`restore_subtrees` decodes, and oversized numbers are rounded to the nearest double.

Everything runs in SQL, and only for rejected inputs that are long enough to have hit a limit.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)

from sluiceway.functions.columns import given

# Maximum number of digits the parser accepts; its nesting limit is about the same.
PARSER_LIMIT = 1_000
MAX_PARSED_DEPTH = 100

# Matches a string, a number, a JSON keyword or any other single non-whitespace character.
_TOKEN_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null|[^ \t\r\n]"
)
# Token kinds: `s` for a string, `0` for any other scalar, and the character itself for punctuation.
_TOKEN_KIND_SQL = """CASE WHEN length(token) > 1 THEN if(startswith(token, '"'), 's', '0')
    WHEN token BETWEEN '0' AND '9' THEN '0' WHEN contains('[]{}:,', token) THEN token END"""

# Transitions map the top stack state and a token kind to the replacement states. Document states: `?` before
# the value, `!` after it. Array states: `A` when empty, `a` after a value, `B` after a comma. Object states:
# `O` when empty, `K` after a key, `V` after a colon, `o` after a value, `P` after a comma.
_STATE_AFTER_VALUE = {"?": "!", "A": "a", "B": "a", "V": "o"}
_PUSHED_STATES = {"s": "", "0": "", "[": "A", "{": "O"}
_TRANSITIONS = {
    **{
        state + kind: pushed + next_state
        for state, next_state in _STATE_AFTER_VALUE.items()
        for kind, pushed in _PUSHED_STATES.items()
    },
    **{
        "A]": "",
        "a]": "",
        "a,": "B",
        "O}": "",
        "o}": "",
        "o,": "P",
        "Os": "K",
        "Ps": "K",
        "K:": "V",
    },
}
_TRANSITIONS_SQL = "map({})".format(
    ", ".join(f"'{key}', binary('{states}')" for key, states in _TRANSITIONS.items())
)

# `cuts` accumulates the start and end token positions of subtrees that exceed the depth limit.
_SCAN_STEP_SQL = f"""(scan, token) -> named_struct(
    'stack', concat(try_element_at({_TRANSITIONS_SQL}, string(substr(scan.stack, 1, 1)) || {_TOKEN_KIND_SQL}), substr(scan.stack, 2)),
    'place', scan.place + 1,
    'cuts', CASE
        WHEN length(scan.stack) = {MAX_PARSED_DEPTH + 1} AND token IN ('[', '{{') THEN scan.cuts || array(scan.place)
        WHEN length(scan.stack) = {MAX_PARSED_DEPTH + 2} AND token IN (']', '}}') THEN scan.cuts || array(scan.place + 1)
        ELSE scan.cuts END)"""
_TOKEN_SLICE_SQL = (
    "slice(tokens, start, coalesce(get(scan.cuts, n + 1), scan.place) - start)"
)
_SHORTEN_NUMBER_SQL = f"""token -> if(octet_length(token) > {PARSER_LIMIT} AND NOT startswith(token, '"'),
    replace(string(double(token)), 'Infinity', '1e999'), token)"""
_REWRITE_SQL = f"""scan -> if(string(scan.stack) = '!', array_join(transform(scan.cuts, (start, n) -> if(n % 2 = 0,
    array_join(transform({_TOKEN_SLICE_SQL}, {_SHORTEN_NUMBER_SQL}), ''), '"~' || hex(array_join({_TOKEN_SLICE_SQL}, '')) || '"')), ''), NULL)"""
_INITIAL_STATE_SQL = "named_struct('stack', binary('?'), 'place', 1, 'cuts', array(1))"


def rewrite_within_limits(rejected_text: Column) -> Column:
    """Rewrite rejected text to fit the parser's limits; return null unless it is exactly one JSON value."""
    tokens = regexp_extract_all(
        when(octet_length(rejected_text) > PARSER_LIMIT, rejected_text),
        lit(_TOKEN_PATTERN),
        0,
    )
    rewrite_lambda = expr(
        f"tokens -> aggregate(tokens, {_INITIAL_STATE_SQL}, {_SCAN_STEP_SQL}, {_REWRITE_SQL})"
    )
    return call_function("transform", array(tokens), rewrite_lambda)[0]


def limit_depth(text: Column) -> Column:
    """Preemptively rewrite JSON that may be too deep for `from_json`, which does not report why it fails."""

    def rewrite_if_needed(text: Column) -> Column:
        bracket_count = octet_length(text) - octet_length(
            replace(replace(text, lit("[")), lit("{"))
        )
        return when(
            bracket_count > PARSER_LIMIT // 2, rewrite_within_limits(text)
        ).otherwise(text)

    return given(text, rewrite_if_needed)


def restore_subtrees(text: Column) -> Column:
    """Restore hex-encoded subtrees in JSON text. No other string in the text may start with `~`."""
    subtree_sql = "string(unhex(substring_index(part, '\"', 1))) || substr(part, instr(part, '\"') + 1)"
    restore_lambda = expr(f"(part, n) -> if(n = 0, part, {subtree_sql})")
    return array_join(
        call_function("transform", split(text, r'"~(?<!\\"~)'), restore_lambda), ""
    )
