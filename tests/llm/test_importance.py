import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.llm.importance import (
    fit_log_ratios,
    bucket_ngrams,
    resample,
    compute_importance_weights,
)
from sluiceway.llm.labelled import is_held_out
from sluiceway.llm.queries import quality_sample
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_lookup,
)
from tests.support.frames import sort_rows, collect_sorted


def get_ngram_buckets(text, num_buckets):
    return [
        bucket
        for ngrams in bucket_ngrams(pa.array([text]), num_buckets)
        for bucket in ngrams.values
    ]


def test_ngrams_share_bucket_iff_equal():
    text = f"{generate_text(1, 300)} no!! no!! so so, é-é"
    words = re.findall(r"\w+|[^\w\s]+", text)
    ngrams = [*words, *("said twice" if a == b else (a, b) for a, b in pairwise(words))]
    buckets = get_ngram_buckets(text, 2**60)
    assert (
        len(set(ngrams))
        == len(set(buckets))
        == len(set(zip(ngrams, buckets, strict=True)))
    )


def test_importance_weight_equals_likelihood_ratio(spark):
    texts = [generate_text(n) for n in range(10)] + [
        generate_text(n).replace(" ", "!! ") for n in range(5)
    ]
    raw_counts = Counter(
        b for text in texts for b in get_ngram_buckets(text, 50)
    ) + Counter(range(50))
    target_counts = Counter(
        b for text in texts[:10] for b in get_ngram_buckets(text, 50)
    )

    def compute_log_ratio(bucket):
        raw_prob = raw_counts[bucket] / raw_counts.total()
        return math.log(
            (target_counts[bucket] + 250 * raw_prob)
            / (target_counts.total() + 250)
            / raw_prob
        )

    docs_df = documents(spark, texts)
    weighted_df = compute_importance_weights(
        docs_df, fit_log_ratios(docs_df.where("doc_id < 10"), docs_df, buckets=50)
    )
    assert collect_sorted(weighted_df, "doc_id", "log_weight") == [
        (n, pytest.approx(sum(map(compute_log_ratio, get_ngram_buckets(t, 50)))))
        for n, t in enumerate(texts)
    ]


def test_early_draws_are_proportional_to_weights(spark):
    log_ratios = np.zeros(1000)
    log_ratios[get_ngram_buckets("heavy", 1000)] = math.log(3)
    resampled_df = resample(
        documents(spark, ["heavy", "light"] * 10_000), log_ratios, share=0.05
    )
    rows = collect_sorted(resampled_df, "draw", "kept", "doc_id")
    assert [row[:2] for row in rows] == [(n, n <= 1000) for n in range(1, 20_001)]
    assert sum(doc_id % 2 == 0 for *_, doc_id in rows[:1000]) == pytest.approx(
        745, abs=50
    )


def test_selection_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = read_sample_lookup(corpus_dir, "labels", "doc_id", "quality")
    held_out = quality_sample(spark, corpus_dir).where(is_held_out()).collect()
    matches_label = [
        row.kept == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert np.mean(matches_label) >= 0.93


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    rows = resample(
        docs_df, fit_log_ratios(docs_df.limit(0), docs_df), share=0.6
    ).collect()
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert sorted(row.draw for row in rows) == list(range(1, len(rows) + 1))
    assert all(
        row.score == pytest.approx(0.5) and row.kept == (row.n_grams > 0)
        for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        resample(docs_df, fit_log_ratios(docs_df, docs_df), share=0.5).collect() == []
    )
