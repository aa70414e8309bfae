"""Redact secrets from the JSON fields of dead letters before they are stored."""

import json
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lower, when, zeroifnull

from sluiceway.functions import json_values as js
from sluiceway.functions.columns import with_computed
from sluiceway.schemas import DEAD_LETTER_JSON_FIELDS

# JSON keys and message header names that commonly hold credentials.
SENSITIVE_FIELDS = (
    "access_token",
    "api_key",
    "authorization",
    "client_secret",
    "cookie",
    "password",
    "private_key",
    "refresh_token",
    "secret",
    "set-cookie",
    "token",
    "x-api-key",
    "x_api_key",
)
SENSITIVE_HEADERS = (
    "api-key",
    "authorization",
    "cookie",
    "proxy-authorization",
    "set-cookie",
    "x-api-key",
    "x-auth-token",
)


class _RawJson(str):
    """JSON text that is serialized verbatim, such as a numeric literal."""


def _normalize_name(name: str) -> str:
    return name.strip().lower()


def _parse_json_iteratively(valid_json: str) -> object:
    """Parse valid JSON without recursion. Unlike `json.loads`, this supports any nesting depth."""
    stack = [[]]
    for token in re.findall(r'"(?:[^"\\]++|\\.)*+"|[][{}]|[^][{}:,\s]+', valid_json):
        if token in ("[", "{"):
            stack.append([])
        elif token in ("]", "}"):
            items = stack.pop()
            stack[-1].append(
                items
                if token == "]"
                else dict(zip(items[::2], items[1::2], strict=True))
            )
        elif token[0] == '"':
            stack[-1].append(json.loads(token) if "\\" in token else token[1:-1])
        else:
            stack[-1].append(_RawJson(token))
    return stack[0][0]


def _written(root: object) -> str:
    parts, stack = [], [root]
    comma, colon = _RawJson(","), _RawJson(":")
    while stack:
        value = stack.pop()
        if isinstance(value, str):
            parts.append(
                value
                if isinstance(value, _RawJson)
                else json.encoder.encode_basestring(value)
            )
        elif isinstance(value, list):
            inner_parts = [part for item in value for part in (comma, item)]
            stack += reversed([_RawJson("["), *inner_parts[1:], _RawJson("]")])
        else:
            inner_parts = [
                part
                for key, item in value.items()
                for part in (comma, key, colon, item)
            ]
            stack += reversed([_RawJson("{"), *inner_parts[1:], _RawJson("}")])
    return "".join(parts)


@dataclass(frozen=True)
class _Masker:
    fields: frozenset[str]
    headers: frozenset[str]
    mask: str

    def __call__(self, valid_json: str) -> dict:
        """Return the masked `text` and the counts of masked `fields` and `headers`."""
        root = _parse_json_iteratively(valid_json)
        counts = self._mask_in_place(root)
        return {
            "text": _written(root).encode(errors="backslashreplace").decode(),
            **counts,
        }

    def _mask_in_place(self, root: object) -> Counter:
        counts = Counter()
        # Nodes left to visit, each paired with the sensitive keys that apply to its subtree.
        stack = [(root, self.fields)]
        while stack:
            node, sensitive_keys = stack.pop()
            if isinstance(node, list):
                stack += [(item, sensitive_keys) for item in node]
            elif isinstance(node, dict):
                for key, value in node.items():
                    if _normalize_name(key) in sensitive_keys:
                        node[key] = self.mask
                        counts["fields"] += 1
                    elif _normalize_name(key) == "headers" and isinstance(value, list):
                        stack += [
                            (header, frozenset())
                            for header in self._mask_headers(value, counts)
                        ]
                    else:
                        stack.append((value, sensitive_keys))
        return counts

    def _mask_headers(self, headers: list, counts: Counter) -> list[dict]:
        """Mask sensitive headers in place and return the unmasked ones."""
        unmasked_headers = []
        for header in (item for item in headers if isinstance(item, dict)):
            if (
                type(header.get("key")) is str
                and _normalize_name(header["key"]) in self.headers
            ):
                header["value"] = {"encoding": "redacted", "data": self.mask}
                counts["headers"] += 1
            else:
                unmasked_headers.append(header)
        return unmasked_headers


@dataclass(frozen=True)
class Redaction:
    """Masks the values of sensitive keys at any depth. Names are trimmed and lowercased before matching.

    An array named `headers` is instead treated as a list of key-value pairs, and pairs with a
    sensitive header name are masked. Invalid JSON is left unchanged.
    """

    extra_fields: Sequence[str] = ()
    extra_headers: Sequence[str] = ()
    mask: str = "[REDACTED]"
    common_names: bool = True

    def protect(self, dlq_df: DataFrame) -> DataFrame:
        """Redact all JSON fields and add the `masked_fields` and `masked_headers` count columns."""
        masker = _Masker(
            frozenset(
                map(
                    _normalize_name,
                    [
                        *(SENSITIVE_FIELDS if self.common_names else ()),
                        *self.extra_fields,
                    ],
                )
            ),
            frozenset(
                map(
                    _normalize_name,
                    [
                        *(SENSITIVE_HEADERS if self.common_names else ()),
                        *self.extra_headers,
                    ],
                )
            ),
            self.mask,
        )

        @arrow_udf("text string, fields bigint, headers bigint")
        def mask_batch(texts: pa.Array) -> pa.Array:
            result_type = pa.struct(
                [("text", pa.string()), ("fields", pa.int64()), ("headers", pa.int64())]
            )
            return pa.array(
                [masker(item) if item else None for item in texts.to_pylist()],
                result_type,
            )

        # Only send JSON to the Python UDF if it contains a sensitive name, or escapes that could encode one.
        prefilter_pattern = "|".join(
            map(re.escape, sorted({*masker.fields, *masker.headers, "\\"}))
        )
        candidates = {
            f"_{name}": when(
                lower(name).rlike(prefilter_pattern) & js.is_valid(name), col(name)
            )
            for name in DEAD_LETTER_JSON_FIELDS
        }
        masked_df = with_computed(dlq_df, **candidates).withColumns(
            {name: mask_batch(name) for name in candidates}
        )
        redacted_columns = {
            name: coalesce(f"_{name}.text", name) for name in DEAD_LETTER_JSON_FIELDS
        }
        count_columns = {
            f"masked_{kind}": sum(
                zeroifnull(f"_{name}.{kind}") for name in DEAD_LETTER_JSON_FIELDS
            )
            for kind in ("fields", "headers")
        }
        return masked_df.withColumns({**redacted_columns, **count_columns}).drop(
            *candidates
        )
