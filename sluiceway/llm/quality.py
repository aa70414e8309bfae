"""Quality filter that rejects documents with high perplexity under a language model trained on trusted text.

Perplexity varies by language, so each language has its own threshold. It is calibrated on a quantile of
held-out trusted texts, so it does not assume that a fixed fraction of the corpus is low quality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from sluiceway.execution import repartition_if_small
from sluiceway.llm import frames
from sluiceway.llm.kneser_ney import KneserNeyModel
from sluiceway.operators.keyed import join_per_key

# Hold out one in this many trusted texts. Splitting by text hash keeps duplicates from leaking across the split.
HELD_OUT_EVERY = 5
# Minimum number of documents required to use a per-language quantile.
MIN_DOCUMENTS = 30
# Approximate standard deviation of per-word log probability in prose. The mean over a short text is
# noisy, so each text's threshold is widened by one standard error.
WORD_DEVIATION = 3.0


def evaluate_quality(
    documents: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 2.0,
) -> DataFrame:
    """Score each document's perplexity and flag whether it passes its language's threshold.

    Returns one row per document: `doc_id`, `lang`, `n_words`, `perplexity`, `bucket`, `threshold`, `keep`
    and `text_hash`.

    The model is trained on the `text` column of `trusted`, with no size limit. `bucket` is the document's
    perplexity tercile (head, middle, tail) within its `lang`. `threshold` is `tolerance` times the
    `quantile` of the language's held-out perplexities, widened for short documents. A language with too few
    held-out texts falls back to the global threshold, but loses at most its tail bucket. The threshold
    is inclusive.

    A null `lang` is treated as a separate language. A null or blank text has no perplexity and is rejected.
    Texts are never truncated. Ids may be null or duplicated, and each row gets its own result. If there are
    no held-out trusted texts, the threshold is null and every document with at least one word is kept.
    """
    is_held_out = pmod(xxhash64("text"), lit(HELD_OUT_EVERY)) == 0
    model = KneserNeyModel.train(trusted.where(~is_held_out))
    corpus = repartition_if_small(documents).select(
        *frames.identity(), "lang", "text", lit(False).alias("is_trusted")
    )
    # Scoring scans its input several times, so materialize the held-out set once.
    held_out = trusted.where(is_held_out).select(
        "lang", "text", lit(True).alias("is_trusted")
    )
    held_out = frames.stored(held_out, "held-out")
    scores = model.score(corpus.unionByName(held_out, allowMissingColumns=True))

    is_trusted = col("is_trusted")
    global_threshold = scores.agg(
        tolerance * _quantile(is_trusted, quantile, least=1)
    ).first()[0]
    lang_thresholds = scores.groupBy("lang").agg(
        (tolerance * _quantile(is_trusted, quantile)).alias("own"),
        _quantile(~is_trusted, 1 / 3).alias("head"),
        _quantile(~is_trusted, 2 / 3).alias("middle"),
    )
    fallback = (
        lit(None)
        if global_threshold is None
        else greatest(lit(global_threshold), "middle")
    )
    threshold = coalesce("own", fallback) * exp(
        WORD_DEVIATION / sqrt(col("n_words") + 1)
    )
    with_threshold = join_per_key(
        scores.where(~is_trusted), lang_thresholds, ["lang"]
    ).withColumn("threshold", threshold)
    return with_threshold.selectExpr(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        """CASE WHEN perplexity <= head THEN 'head' WHEN perplexity <= middle THEN 'middle'
                WHEN perplexity > middle THEN 'tail' END AS bucket""",
        "threshold",
        "coalesce(perplexity <= threshold, n_words > 0) AS keep",
        "text_hash",
    )


def drop_low_quality(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with all their columns."""
    return frames.exclude_documents(
        documents, evaluate_quality(documents, trusted).where("NOT keep")
    )


def _quantile(
    condition: Column, probability: float, least: int = MIN_DOCUMENTS
) -> Column:
    """Return a perplexity quantile over the rows matching `condition`, or null with fewer than `least` values.

    Values are binned in steps of 0.1%, which keeps the aggregation state of the exact percentile small.
    """
    log_bins = when(condition, ceil(log("perplexity") * 1000))
    return when(count(log_bins) >= least, exp(percentile(log_bins, probability) / 1000))
