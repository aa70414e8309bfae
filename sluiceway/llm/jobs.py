"""Preconfigured jobs that each apply one operator, with production settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from sluiceway.execution import new_scratch_path
from sluiceway.llm import (
    decontamination,
    marks,
    near_duplicates,
    packing,
    quality,
    sharding,
    url_filter,
    web_archives,
)
from sluiceway.llm.fingerprints import OnePermutationMinHash, as_hex
from sluiceway.llm.frames import BROADCAST_ROWS, configure_session, stored
from sluiceway.llm.language import LanguageModel, identify_languages
from sluiceway.llm.token_files import read_token_files, write_token_files
from sluiceway.llm.tokens import Tokenizer

ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
NUM_SHARDS = 40
# Per-document overhead in a shard, in addition to the text: an id and a length.
RECORD_OVERHEAD_BYTES = 16


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read an input table: `documents`, `labels`, `benchmark` or `pages`."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer() -> Tokenizer:
    return Tokenizer.load(TOKENIZER_FILE, END_ID)


def select_trusted_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `lang` for documents with a `quality` label of 1 and no label of 0."""
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .where("quality = 1")
        .select("doc_id")
    )
    texts = documents.select("doc_id", "text", "lang")
    if labels.count() <= BROADCAST_ROWS:
        return texts.join(broadcast(trusted_ids), "doc_id", "left_semi")
    # Training scans the texts several times, so materialize the result when the labels are too large to broadcast.
    if marks.has_row_positions(texts):
        return stored(
            texts.where(marks.is_in_keys(texts, col("doc_id"), trusted_ids)), "trusted"
        )
    return stored(texts.join(trusted_ids, "doc_id", "left_semi"), "trusted")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents, selected by id hash, held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(documents: DataFrame) -> LanguageModel:
    return LanguageModel.train(documents.where(~is_held_out()))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted texts, and whether it passes the filter."""
    documents = table(spark, data_dir, "documents")
    trusted_texts = select_trusted_texts(documents, table(spark, data_dir, "labels"))
    return quality.evaluate_quality(documents, trusted_texts).drop("text_hash")


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked, using the rule that matches its URL or one of its aliases."""
    rules = url_filter.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return url_filter.classify_urls(table(spark, data_dir, "pages"), rules, redirects)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shard sizes differ by at most one row, and duplicate texts are adjacent."""
    text = coalesce("text", lit(""))
    digests = table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assignments = sharding.assign_shards(
        digests, "text_hash", "doc_id", sharding.HashRing(NUM_SHARDS)
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash fingerprint as a hex string."""
    fingerprint = as_hex(OnePermutationMinHash().fingerprint("text"))
    return table(spark, data_dir, "documents").select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it as the representative."""
    groups = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans, using a model trained on 75% of the documents."""
    documents = table(spark, data_dir, "documents")
    predictions = identify_languages(documents, train_language_model(documents))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to packaged web archives, then read back each page's record metadata and payload digest."""
    archives = web_archives.write_archives(
        table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    records = web_archives.read_records(web_archives.read_index(archives))
    metadata = records.withColumn(
        "payload_bytes", octet_length("payload").cast("bigint")
    ).drop("payload", "url")
    resolved = web_archives.resolve_revisits(
        metadata, "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item has the highest containment."""
    documents = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(documents, benchmark)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.pack_documents(
        table(spark, data_dir, "documents"), tokenizer(), with_ids=False
    )
