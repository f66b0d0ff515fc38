import random
from itertools import combinations

import numpy as np
import pytest

from sluiceway.llm import setsketch
from sluiceway.llm.hashing import mix64
from sluiceway.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from sluiceway.llm.queries import near_duplicates
from sluiceway.llm.ragged import RaggedArray, lengths_to_offsets
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import sort_rows, collect_sorted


def brute_force_clusters(texts, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and 100 * (overlap := len(a & b)) >= threshold_pct * (
            len(a) + len(b) - overlap
        ):
            low, high = sorted([components[id_a], components[id_b]])
            components = {
                n: low if root == high else root for n, root in components.items()
            }
    return sorted(
        (n, len(shingles[n]), root, n == root) for n, root in components.items()
    )


def build_sketches(*sets):
    hashes = mix64(np.concatenate(sets).astype(np.uint64))
    return setsketch.compute_sketches(
        RaggedArray(hashes, lengths_to_offsets([len(items) for items in sets]))
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = build_sketches(
        range(1, 70), range(40, 5000), range(1, 5000), []
    )
    assert (setsketch.merge(left, right) == union).all()
    assert (setsketch.merge(left, empty) == left).all()


@pytest.mark.parametrize("size", [20, 2000])
@pytest.mark.parametrize("shift", [0, 0.1, 0.5, 1])
def test_jaccard_estimate_is_unbiased_with_low_variance(size, shift):
    starts = [n * 10**6 + offset for n in range(1, 41) for offset in (0, shift * size)]
    sets = [np.arange(size) + start for start in starts]
    estimates = [
        setsketch.estimate_jaccard(pair[0], size, pair[1:], np.array([size]))[0]
        for pair in build_sketches(*sets).reshape(40, 2, -1)
    ]
    assert np.mean(estimates) == pytest.approx((1 - shift) / (1 + shift), abs=0.02)
    assert np.std(estimates) < 0.045


def test_sample_documents_match_brute_force(spark, corpus_dir, sample_texts):
    assert collect_sorted(near_duplicates(spark, corpus_dir)) == brute_force_clusters(
        sample_texts, 85
    )


@pytest.mark.parametrize("tile_bytes", [1 << 20, 3000], ids=["whole", "cut"])
def test_many_near_duplicates_above_and_below_threshold(spark, tile_bytes):
    rng, texts = random.Random(0), []
    for _ in range(150):
        words = generate_text(1, 110).split()
        for position in rng.sample(range(0, 110, 9), rng.randint(2, 3)):
            words[position] = rng.choice(["x", "y"])
        texts.append(" ".join(words))
    chain = generate_text(2, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(n, rng.randint(1, 30))}"
        for n in range(100, 160)
    ]
    boundary = [f"w{n}" for n in range(24)]
    texts += [
        " ".join(boundary),
        " ".join(boundary[:21]),
        " ".join(boundary[4:]),
        "A  b",
        "a\nB",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    groups = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(0.85), tile_bytes=tile_bytes
    )
    assert collect_sorted(groups) == brute_force_clusters(dict(enumerate(texts)), 85)


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = make_edge_case_rows()
    expected = brute_force_clusters(
        {n: text for n, text, *_ in rows if n is not None}, 80
    )
    expected += [expected[4], (None, 0, None, True), (None, 1, None, True)]
    assert collect_sorted(find_near_duplicate_groups(docs)) == sort_rows(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, *docs.columns[:5]) == sort_rows(
        set(rows) - {rows[5]}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
