"""Small test corpora. All text is synthetic."""

import os
import random
import re
import struct
import zlib
from functools import cache
from pathlib import Path

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sluiceway.llm import jobs
from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    bucket component component_id content count group halves host id ids is_trusted item_id keep kept lang_pred
    length n_words node offset path payload perplexity piece position rank row rule score sequence_id shard slot
    start text_hash verdict""".split()

SYLLABLES = {
    "en": "th he an in er on re ed nd ha at en es or nt ea ti ing".split(),
    "de": "sch ein ung ge ich ver be keit lich au pf tz ü ö ä zu".split(),
    "ru": "на по ст ра но ко ли ть ов ен ый да".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    words, starts_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3])))
        ends_sentence = rng.random() < 0.1
        words.append(
            (word.capitalize() if starts_sentence else word) + "." * ends_sentence
        )
        starts_sentence = ends_sentence
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Two\x0bwords"),
    (6, "123 456 ... !!! \u0301"),
    (7, "İstanbul ΟΔΟΣ e\u0301 😀 漢字 a\u00a0b \x00 it's <|endoftext|>"),
    (8, generate_text(8, 60)),
    (8, generate_text(8, 60)),
    (9, generate_text(9, 40)),
    (9, generate_text(10, 40)),
    (None, generate_text(11, 40)),
    (None, None),
    (-(2**63), generate_text(12, 30)),
    (2**63 - 1, generate_text(13, 60_000)),
    (14, "x" * 20_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, lang]) tuples, with extra columns that the operators must not modify."""
    df = make_df(
        spark,
        "doc_id BIGINT, text STRING, lang STRING",
        [(*row, None)[:3] for row in rows],
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("theirs")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def least_reachable(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


@cache
def _load_reference_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(text: str | None, name: str = jobs.TOKENIZER_FILE) -> list[int]:
    return [
        *_load_reference_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids,
        jobs.END_ID,
    ]


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def id_checksum(ids: list[int]) -> int:
    return zlib.crc32(id_bytes(ids))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
