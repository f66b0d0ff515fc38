"""Toxicity scores from two class-conditional Kneser-Ney bigram models.

One model is trained on toxic texts and one on ordinary (non-toxic) texts. Each backs off from
bigrams to its class's continuation counts, and then to the continuation counts shared by both
classes, so an n-gram unseen in one class still has a non-zero likelihood. A text's score compares
its two per-word log-likelihoods.

Most words are equally common in both classes, and their sampling noise would outweigh the few
informative ones. The output vocabulary is therefore limited to discriminative words, whose
frequency differs significantly between the classes. All other words map to a final
out-of-vocabulary (OOV) symbol, as their distribution within it is assumed equal in both classes and
cancels out. Each OOV occurrence is discounted as a singleton bigram, since most of them are. Every
word is still used as a context.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import split_batches, map_texts
from sluiceway.llm.hashing import BARE_WORDS, find, hash_tokens
from sluiceway.llm.labelled import join_labels
from sluiceway.llm.near_duplicates import find_near_duplicate_groups
from sluiceway.llm.ragged import RaggedArray
from sluiceway.sources.scratch import materialize, scratch_scope

DISCOUNT = 0.75
NUM_CONTEXTS = 1 << 16
# Minimum ratio between a discriminative word's relative document frequencies in the two classes.
MIN_RATE_RATIO = 16
# A score is the probability of toxicity with the text normalized to this length in words.
PASSAGE_WORDS = 250

_COUNT_CHUNK_BYTES = 4 << 20


class ClassCounts(NamedTuple):
    """Training counts for one class. A symbol's continuations are the distinct bigrams it ends."""

    bigrams: np.ndarray
    discounted: np.ndarray
    context_totals: np.ndarray
    continuations: np.ndarray
    distinct_words: int


@dataclass(frozen=True)
class KneserNey:
    """One class's model: P(symbol | context) = own[bigram] + backoff[context] * lower[symbol]."""

    bigrams: np.ndarray
    own: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    @classmethod
    def from_counts(cls, counts: ClassCounts, shared_probs: np.ndarray) -> KneserNey:
        """Build a smoothed model. The mass of pruned bigrams goes to their context's backoff."""
        sort_order = np.argsort(counts.bigrams)
        bigrams = counts.bigrams[sort_order]
        contexts = counts.bigrams[sort_order] % NUM_CONTEXTS
        bigram_probs = counts.discounted[sort_order] / counts.context_totals[contexts]
        backoff = 1.0 - np.bincount(contexts, bigram_probs, NUM_CONTEXTS)
        words_per_symbol = np.minimum(counts.continuations, 1)
        words_per_symbol[-1] = counts.distinct_words - words_per_symbol[:-1].sum()
        unigram_probs = (counts.continuations - DISCOUNT * words_per_symbol) / max(
            counts.continuations.sum(), 1
        )
        return cls(
            bigrams,
            np.append(bigram_probs, 0),
            backoff,
            unigram_probs + (1 - unigram_probs.sum()) * shared_probs,
        )

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(symbol | context) for each bigram."""
        backoff_probs = (
            self.backoff[bigrams % NUM_CONTEXTS] * self.lower[bigrams // NUM_CONTEXTS]
        )
        return self.own[find(self.bigrams, bigrams)] + backoff_probs


@dataclass(frozen=True)
class ToxicityModel:
    """The discriminative word hashes, both class models and the prior log odds of toxicity."""

    telling: np.ndarray
    toxic: KneserNey
    ordinary: KneserNey
    prior: float

    def log_likelihoods(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's toxic and ordinary log-likelihood per word; 0 if it has no words."""
        words = _words(texts)
        bigrams, inverse = np.unique(
            _encode_bigrams(words, self.telling), return_inverse=True
        )
        log_probs = (
            np.log(model.probabilities(bigrams))
            for model in (self.toxic, self.ordinary)
        )
        return [
            words.reduce(np.add, log_prob[inverse]) / np.maximum(words.lengths, 1)
            for log_prob in log_probs
        ]


def _words(texts: pa.Array) -> RaggedArray:
    return hash_tokens(pc.utf8_lower(texts), BARE_WORDS)


def _encode_bigrams(words: RaggedArray, vocab: np.ndarray) -> np.ndarray:
    """Encode each bigram as ``symbol * NUM_CONTEXTS + context``.

    The context is the previous word's hash bucket, or 0 for the first word of a text.
    """
    contexts = np.append(0, (words.values % NUM_CONTEXTS).view(np.int64))
    contexts[words.offsets] = 0
    return find(vocab, words.values.view(np.int64)) * NUM_CONTEXTS + contexts[:-1]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    max_words: int = 100_000,
    max_bigrams: int = 1_000_000,
) -> ToxicityModel:
    """Fit both class models on all documents that have a boolean ``label`` in ``labels``.

    Each near-duplicate group (80% similarity on five-word shingles) contributes one example per
    label it contains, regardless of its size. ``max_words`` and ``max_bigrams`` limit the model
    size: it keeps the most discriminative words and the most frequent bigrams, and backs off for
    the rest. If either class has no examples, the vocabulary is empty.
    """
    with scratch_scope():
        deduplicated_labels = materialize(
            _deduplicate_examples(join_labels(docs, labels, text))
        )
        class_sizes = {True: 0, False: 0} | dict(
            deduplicated_labels.groupBy("label").count().collect()
        )
        training_docs = join_labels(docs, deduplicated_labels, text).select(
            "text", "label"
        )
        doc_freqs = materialize(_count_document_frequencies(training_docs))
        distinct_words = doc_freqs.selectExpr(
            "count_if(ordinary > 0)", "count_if(toxic > 0)"
        ).first()
        vocab = _select_discriminative_words(
            doc_freqs, class_sizes[True], class_sizes[False], max_words
        )

        bigram_counts = materialize(_count_bigrams(training_docs, vocab))
        context = F.col("bigram") % NUM_CONTEXTS
        symbol = F.floor(F.col("bigram") / NUM_CONTEXTS)
        num_bigram_types = F.when(symbol < len(vocab), 1).otherwise(F.col("n"))
        context_totals = _collect_label_counts(
            bigram_counts, context, F.sum("n"), NUM_CONTEXTS
        )
        continuations = _collect_label_counts(
            bigram_counts, symbol, F.sum(num_bigram_types), len(vocab) + 1
        )
        top_bigrams = bigram_counts.orderBy(F.desc("n"), "bigram", "label").limit(
            max_bigrams
        )
        discounted_bigrams = top_bigrams.withColumn(
            "n", F.col("n") - DISCOUNT * num_bigram_types
        ).toArrow()

    shared_probs = (continuations.sum(axis=0) + 1) / (
        continuations.sum() + len(vocab) + 1
    )

    def build_class_model(label: int) -> KneserNey:
        class_bigrams = discounted_bigrams.filter(pc.field("label") == bool(label))
        class_stats = context_totals[label], continuations[label], distinct_words[label]
        counts = ClassCounts(
            class_bigrams["bigram"].to_numpy(),
            class_bigrams["n"].to_numpy(),
            *class_stats,
        )
        return KneserNey.from_counts(counts, shared_probs)

    # The extra ordinary pseudocount stops a model with no examples from labelling everything toxic.
    prior = math.log((class_sizes[True] + 1) / (class_sizes[False] + 2))
    return ToxicityModel(vocab, build_class_model(1), build_class_model(0), prior)


def _deduplicate_examples(labelled_docs: DataFrame) -> DataFrame:
    """Keep the smallest id per label and near-duplicate group. Blank texts form a single group."""
    group_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("family")
    groups = (
        find_near_duplicate_groups(labelled_docs).select("doc_id", group_id).distinct()
    )
    members = labelled_docs.select("doc_id", "label").join(groups, "doc_id")
    return (
        members.groupBy("label", "family")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("family")
    )


def _count_document_frequencies(training_docs: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``ordinary`` documents that contain each ``word``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, ["text"], _COUNT_CHUNK_BYTES):
            doc_words = _words(chunk["text"]).distinct()
            words, inverse, doc_counts = np.unique(
                doc_words.values, return_inverse=True, return_counts=True
            )
            is_toxic = np.repeat(np.asarray(chunk["label"]), doc_words.lengths)
            toxic_counts = np.bincount(inverse[is_toxic], minlength=len(words))
            columns = [words.view(np.int64), toxic_counts, doc_counts - toxic_counts]
            yield pa.record_batch(columns, ["word", "toxic", "ordinary"])

    partial_counts = training_docs.mapInArrow(
        count_partition, "word BIGINT, toxic BIGINT, ordinary BIGINT"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "ordinary"))
    )


def _select_discriminative_words(
    doc_freqs: DataFrame, num_toxic: int, num_ordinary: int, max_words: int
) -> np.ndarray:
    """Return the sorted hashes of the words that pass a G-test on their document frequencies."""
    if not (num_toxic and num_ordinary):
        return np.empty(0, np.int64)
    toxic_freq = F.col("toxic")
    ordinary_freq = F.col("ordinary")
    rates = toxic_freq / num_toxic, ordinary_freq / num_ordinary
    per_class_log_likelihood = _log_likelihood(toxic_freq, num_toxic) + _log_likelihood(
        ordinary_freq, num_ordinary
    )
    gain = per_class_log_likelihood - _log_likelihood(
        toxic_freq + ordinary_freq, num_toxic + num_ordinary
    )
    # The threshold grows with the document count because more words could pass by chance.
    is_discriminative = (gain >= math.log(num_toxic + num_ordinary)) & (
        F.greatest(*rates) >= MIN_RATE_RATIO * F.least(*rates)
    )
    top_words = (
        doc_freqs.where(is_discriminative).orderBy(gain.desc(), "word").limit(max_words)
    )
    return np.sort(top_words.toArrow()["word"].to_numpy())


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the log-likelihood of Bernoulli trials at the maximum-likelihood success rate."""
    return sum(
        n * F.log(F.greatest(n, F.lit(1)) / trials)
        for n in (successes, trials - successes)
    )


def _count_bigrams(training_docs: DataFrame, vocab: np.ndarray) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, ["text"], _COUNT_CHUNK_BYTES):
            words = _words(chunk["text"])
            is_toxic = np.repeat(np.asarray(chunk["label"]), words.lengths)
            keys, counts = np.unique(
                2 * _encode_bigrams(words, vocab) + is_toxic, return_counts=True
            )
            yield pa.record_batch(
                {"label": keys % 2 == 1, "bigram": keys // 2, "n": counts}
            )

    partial_counts = training_docs.mapInArrow(
        count_partition, "label BOOLEAN, bigram BIGINT, n BIGINT"
    )
    return partial_counts.groupBy("label", "bigram").agg(F.sum("n").alias("n"))


def _collect_label_counts(
    counts: DataFrame, index: Column, agg_expr: Column, size: int
) -> np.ndarray:
    """Aggregate by label and ``index``, and collect the result as a ``(2, size)`` array."""
    label = F.col("label").cast("int").alias("row")
    aggregated = counts.groupBy(label, index.alias("place")).agg(agg_expr).toArrow()
    rows, indices, totals = (column.to_numpy() for column in aggregated.columns)
    matrix = np.zeros((2, size), np.int64)
    matrix[rows, indices] = totals
    return matrix


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, both per-word log-likelihoods and a ``score`` in [0, 1].

    The score depends only on the full text, and 0.5 or higher indicates likely toxicity. Text that
    is null or has no words gets the prior, the smoothed fraction of toxic training examples.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        toxic, ordinary = model.log_likelihoods(texts)
        log_odds = PASSAGE_WORDS * (toxic - ordinary) + model.prior
        return [toxic, ordinary, np.exp(-np.logaddexp(0, -log_odds))]

    schema = "toxic_log_likelihood DOUBLE, ordinary_log_likelihood DOUBLE, score DOUBLE"
    return map_texts(docs, [text], keep, schema, score_batch)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    temp_cols = [f"_{i}" for i in range(len(docs.columns))]
    scored = score_toxicity(
        docs.toDF(*temp_cols), model, temp_cols[docs.columns.index(text)], temp_cols
    )
    return (
        scored.where(F.col("score") < threshold).select(temp_cols).toDF(*docs.columns)
    )
