"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the output of the previous stage, and the directory of tables used to build
its model or index. The first four stages are filters: they return a subset of the input rows with all columns
unchanged. Nulls, duplicate rows and extra columns are supported, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sluiceway.llm import (
    decontamination,
    jobs,
    language,
    near_duplicates,
    packing,
    quality,
)
from sluiceway.llm.frames import configure_session, stored
from sluiceway.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not resemble those labelled good, or whose text is null or blank."""
    trusted_df = jobs.select_trusted_texts(
        jobs.table(spark, sf_dir, "documents"), jobs.table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, trusted_df)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not clearly match a corpus language, or have no alphabetic characters."""
    return language.filter_by_language(
        docs, jobs.train_language_model(jobs.table(spark, sf_dir, "documents"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Texts without words are never clustered."""
    configure_session(spark)
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or blank text are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    configure_session(spark)
    return packing.pack_documents(docs, jobs.tokenizer())


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to the shared directory and read back."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
