"""Select documents that resemble a target corpus using importance resampling.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A text's importance
weight is its likelihood ratio under the two models. Taking the top ``k`` log weights after adding
Gumbel noise gives a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import split_batches, map_texts, sanitize_text
from sluiceway.llm.hashing import WORDS_AND_MARKS, hash_ngrams, hash_tokens
from sluiceway.llm.layout import with_range_id, with_prefix_sum
from sluiceway.llm.ragged import RaggedArray, concat_ranges
from sluiceway.sources.scratch import materialize

BUCKETS = 10_000
# The target model is smoothed with the raw model as a prior, worth this many n-grams per bucket.
_PRIOR_PER_BUCKET = 5


def bucket_ngrams(texts: pa.Array, buckets: int) -> list[RaggedArray]:
    """Hash each text's unigrams and bigrams into buckets.

    Bucket 0 is reserved for bigrams of two identical tokens.
    """
    tokens = hash_tokens(texts, WORDS_AND_MARKS)
    unigrams, bigrams = (
        RaggedArray((ngrams.values % (buckets - 1) + 1).view(np.int64), ngrams.offsets)
        for ngrams in (tokens, hash_ngrams(tokens, 2))
    )
    bigram_starts = concat_ranges(tokens.offsets[:-1], bigrams.lengths)
    bigrams.values[tokens.values[bigram_starts] == tokens.values[bigram_starts + 1]] = 0
    return [unigrams, bigrams]


def count_ngrams(docs_df: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """Count the n-grams in each bucket across all texts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for chunk in split_batches(batches, ["text"]):
            for ngrams in bucket_ngrams(chunk["text"], buckets):
                counts += np.bincount(ngrams.values, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    texts_df = docs_df.select(sanitize_text(text_col).alias("text"))
    counts_df = texts_df.mapInArrow(count_partition, "bucket BIGINT, n BIGINT")
    totals = dict(counts_df.groupBy("bucket").sum("n").collect())
    return np.array([totals.get(bucket, 0) for bucket in range(buckets)])


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    text_col: str = "text",
    buckets: int = BUCKETS,
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    If there are no target texts, all log ratios are 0 and resampling is uniform.
    """
    target_counts = count_ngrams(target_df, text_col, buckets)
    raw_counts = count_ngrams(raw_df, text_col, buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    smoothed = target_counts + _PRIOR_PER_BUCKET * buckets * raw_probs
    return np.log(smoothed / smoothed.sum() / raw_probs)


def compute_importance_weights(
    docs_df: DataFrame,
    log_ratios: np.ndarray,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_grams``, ``log_weight`` and ``score`` for each input row.

    The full text is scored. The score, from 0 to 1, is the sigmoid of the mean log weight per
    n-gram, so it doesn't depend on length. Null or empty text has log weight 0 and score 0.5.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        bucketed = bucket_ngrams(texts, len(log_ratios))
        counts = sum(ngrams.lengths for ngrams in bucketed)
        log_weights = sum(
            ngrams.reduce(np.add, log_ratios[ngrams.values]) for ngrams in bucketed
        )
        return [
            counts,
            log_weights,
            1 / (1 + np.exp(-log_weights / np.maximum(counts, 1))),
        ]

    return map_texts(
        docs_df,
        [text_col],
        keep,
        "n_grams BIGINT, log_weight DOUBLE, score DOUBLE",
        score_batch,
    )


def resample(
    docs_df: DataFrame,
    log_ratios: np.ndarray,
    share: float,
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return all rows of :func:`compute_importance_weights` with ``draw`` and ``kept`` added.

    ``draw`` is the 1-based sampling rank, and ``kept`` flags exactly the first ``share`` of the
    rows, rounded. The noise is a hash of ``doc_id`` and the seed, so results are deterministic.
    Texts with no tokens rank last. Duplicate rows, and identical texts with null ids, get
    consecutive ranks.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share to keep must lie between 0 and 1")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    perturbed = F.col("log_weight") - F.log(-F.log(uniform))
    sort_key = F.when(F.col("n_grams") > 0, -perturbed).otherwise((1 + uniform) * 1e18)
    weighted_df = materialize(
        compute_importance_weights(docs_df, log_ratios, text_col).withColumn(
            "turn", sort_key
        )
    )
    bucketed_df = with_range_id(weighted_df, "turn")
    ranked_df = with_prefix_sum(bucketed_df, "before", F.lit(1), [], ["turn", "doc_id"])
    rank = F.col("before") + 1
    is_sampled = rank <= round(share * weighted_df.count())
    return ranked_df.select(
        *weighted_df.drop("turn").columns, rank.alias("draw"), is_sampled.alias("kept")
    )
