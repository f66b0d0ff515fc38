import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.llm import fingerprints
from sluiceway.llm.fingerprints import (
    ENTROPY_CLASSES,
    MIN_VOTES,
    WINDOW_SIZE,
    compare,
    compute_digests,
    compute_entropy_classes,
    features,
    fingerprint,
    fingerprint_similarity,
    rank_entropies,
)
from sluiceway.llm.hashing import hash_spans, mix64
from sluiceway.llm.queries import document_fingerprints
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import collect_sorted

ENTROPY_RANKS = np.random.default_rng(0).permutation(ENTROPY_CLASSES)


def to_padded_bytes(text):
    return np.frombuffer(text.encode().ljust(WINDOW_SIZE, b"\xff"), np.uint8)


def test_entropy_classes_match_window_entropy():
    data = to_padded_bytes(
        generate_text(1) + "a" * 40 + "".join(map(chr, range(40, 100)))
    )
    for start, actual in enumerate(compute_entropy_classes(data)):
        probabilities = [
            n / WINDOW_SIZE for n in Counter(data[start : start + WINDOW_SIZE]).values()
        ]
        redundancy = 1 + sum(p * math.log(p, WINDOW_SIZE) for p in probabilities)
        assert actual == pytest.approx(redundancy * (ENTROPY_CLASSES - 1), abs=1)


@pytest.mark.parametrize("stretch", [50, 1 << 16])
def test_features_are_windows_meeting_vote_threshold(monkeypatch, stretch):
    monkeypatch.setattr(fingerprints, "_STRETCH", stretch)
    texts = ["", "short", "a" * 200, *(generate_text(n, 3 * n) for n in range(30))]
    for text, actual in zip(
        texts, features(pa.array(texts), ENTROPY_RANKS), strict=True
    ):
        ranks = ENTROPY_RANKS[compute_entropy_classes(to_padded_bytes(text))]
        positions = range(len(ranks))
        voting_windows = (
            positions[max(n, 0) : n + WINDOW_SIZE]
            for n in range(1 - WINDOW_SIZE, len(ranks))
        )
        votes = Counter(min(window, key=ranks.__getitem__) for window in voting_windows)
        starts = np.array(sorted(start for start, n in votes.items() if n >= MIN_VOTES))
        expected = mix64(
            hash_spans(to_padded_bytes(text), starts, np.full(len(starts), WINDOW_SIZE))
        )
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("words", [100, 1000, 30_000])
def test_similarity_reflects_text_overlap(words):
    text = generate_text(1, words)
    other_text = generate_text(2, words)
    half = len(text) // 2
    variants = [
        text,
        text[:half] + "!" + text[half:],
        text[:half] + other_text[:half],
        other_text,
    ]
    base_digest, *variant_digests = compute_digests(
        pa.array([text, *variants]), ENTROPY_RANKS
    )
    identical, edited, half_overlap, unrelated = (
        compare(base_digest, digest) for digest in variant_digests
    )
    assert (
        identical == 1
        and edited > 0.85
        and 0.25 < half_overlap < 0.8
        and unrelated < 0.05
    )
    assert compare(variant_digests[2], base_digest) == half_overlap


def test_entropy_ranks_follow_corpus_window_counts(spark):
    texts = [generate_text(n) for n in range(20)]
    counts = np.bincount(
        np.concatenate(
            [compute_entropy_classes(to_padded_bytes(text)) for text in texts]
        )
    )
    ranks = rank_entropies(documents(spark, texts))
    assert ranks.argmax() == counts.argmax()
    assert (np.diff(counts[np.argsort(ranks[: len(counts)])]) >= 0).all()


def test_duplicate_sample_texts_have_equal_fingerprints(
    spark, corpus_dir, sample_texts
):
    rows = document_fingerprints(spark, corpus_dir).collect()
    pairs = {(sample_texts[doc_id], digest) for doc_id, digest in rows}
    assert len(pairs) == len(set(sample_texts.values())) < len(sample_texts)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = fingerprint(
        docs_df, rank_entropies(docs_df), keep=docs_df.columns, against=["source"]
    )
    result_df = result_df.withColumns(
        {
            "again": fingerprint_similarity("fingerprint", "source_fingerprint"),
            "unknown": fingerprint_similarity(
                "fingerprint", result_df["n_chars"].cast("string").substr(9, 1)
            ),
        }
    )
    rows = collect_sorted(result_df, "text", "near_source", "again", "unknown")
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        score == recomputed == (not text) and null_score is None
        for text, score, recomputed, null_score in rows
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert fingerprint(docs_df, rank_entropies(docs_df)).collect() == []
