import math

import numpy as np
import pytest

from sluiceway.llm.neighbours import (
    CollisionIndex,
    find_nearest_neighbours,
    threshold_bitmaps,
)
from sluiceway.llm.queries import similar_embeddings
from sluiceway.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpus import read_sample_lookup, with_conflicting_columns
from tests.support.brute_force import group_by_key
from tests.support.frames import make_df, collect_sorted


def make_embeddings_df(spark, rows):
    return make_df(spark, rows, CORPUS_SCHEMAS["embeddings"])


def validate_and_compute_recall(result, vectors, query_ids, k):
    """Check ranks and scores; return recall@k against exact inner products. IDs are row indices."""
    by_query = group_by_key(collect_sorted(result), lambda row: row[0])
    hits = 0
    assert list(by_query) == list(query_ids)
    for query_id, rows in by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda n: (-scores[n], n)
        )[:k]
        assert [row[1] for row in sorted(rows, key=lambda r: (-r[3], r[2]))] == [
            *range(1, k + 1)
        ]
        assert [row[3] for row in rows] == pytest.approx(
            [scores[r[2]] for r in rows], rel=1e-12
        )
        hits += len({row[2] for row in rows} & set(top_k))
    return hits / (k * len(by_query))


def test_recall_on_sample_embeddings(spark, corpus_dir):
    by_id = read_sample_lookup(corpus_dir, "embeddings", "vec_id", "embedding")
    vectors = np.array([by_id[n] for n in range(len(by_id))])
    result = similar_embeddings(spark, corpus_dir)
    assert (
        validate_and_compute_recall(result, vectors, range(0, len(vectors), 20), k=20)
        >= 0.97
    )


def test_recall_with_varying_norms_and_duplicates_across_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.4, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        df, df.where("vec_id % 50 = 0"), k=10, block_rows=700
    )
    assert (
        validate_and_compute_recall(
            result, vectors.astype(float), range(0, 3000, 50), k=10
        )
        >= 0.97
    )


def test_candidates_include_near_vectors_and_exclude_distant_ones():
    vectors = np.random.default_rng(0).normal(size=(5000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = np.unique(vectors, axis=0)
    index = CollisionIndex(np.arange(5000), vectors, k=5, seed=0)
    is_candidate = index.candidates(vectors[:1], radii=np.array([0.7]))[0]
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    assert (
        is_candidate[distances < 0.65].all() and not is_candidate[distances > 1.2].any()
    )


@pytest.mark.parametrize("times", [0, 1, 7, 8, 9, 16])
def test_threshold_bitmaps_matches_per_position_bit_counts(times):
    bits = np.random.default_rng(0).random((16, 800)) < np.linspace(0, 1, 800)
    meets_threshold = np.unpackbits(threshold_bitmaps(np.packbits(bits, axis=1), times))
    assert (meets_threshold == (bits.sum(axis=0) >= times)).all()


def test_edge_case_rows(spark):
    rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (3, [2, 0]),
        (3, [2, 0]),
        (4, [-1, 5]),
        (5, [1, 1, 1]),
    ]
    rows += [(None, [9, 9]), (6, None), (7, []), (8, [0, -0.0]), (9, [1, None])]
    rows += [(10, [math.nan, 1]), (11, [1, -math.inf])]
    df = with_conflicting_columns(make_embeddings_df(spark, rows))
    queries = df.where("vec_id IS NULL OR vec_id NOT IN (2, 4)")
    assert collect_sorted(find_nearest_neighbours(df, queries, k=20, block_rows=3)) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
        *[(3, 1, 2, 4.0), (3, 2, 1, 2.0), (3, 3, 4, -2.0)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_nearest_neighbours(
            make_embeddings_df(spark, []), make_embeddings_df(spark, []), k=3
        ).collect()
        == []
    )
