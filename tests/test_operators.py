import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluiceway.operators.asof import with_enclosing_marks
from sluiceway.operators.components import connected_components
from sluiceway.operators.joins import join_lookup
from sluiceway.operators.quantiles import value_distribution, percentile
from sluiceway.operators.search import INSERTION_POINT, binary_search
from sluiceway.operators.slices import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from sluiceway.operators.sliding import trailing_counts
from tests.support.frames import make_df, sort_rows, collect_sorted


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, either_layout, keys):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice([None, None, None, "a", f"rare {n}"]),
            rng.choice([None, -7, 1, n]),
        )
        for n in range(500)
    ]
    value_col = F.col("value")
    result = with_running_aggregates(
        make_df(spark, rng.sample(rows, len(rows)), "id INT, key STRING, value BIGINT"),
        keys,
        ["id"],
        {
            "total": running_sum(value_col),
            "top": running_max(value_col, inclusive=False),
        },
        {"least_total": running_min(F.col("total"))},
    )

    expected, seen, totals = [], {}, {}
    for n, key, value in rows:
        group = key if keys else "all"
        previous_max = max(seen.setdefault(group, []), default=None)
        if value is not None:
            seen[group].append(value)
            totals.setdefault(group, []).append(sum(seen[group]))
        running_totals = totals.get(group, [None])
        expected.append((n, running_totals[-1], previous_max, min(running_totals)))
    assert collect_sorted(result, "id", "total", "top", "least_total") == expected


def test_join_lookup_preserves_each_row_exactly_once(spark, either_layout):
    names = {None: "unnamed", "a": "first", "unused": "never"}
    rows = [
        (n, [None, None, "a", "unknown"][n % 4] if n else "rare") for n in range(400)
    ]
    lookup_df = make_df(spark, names.items(), "key STRING, name STRING")
    result = join_lookup(
        make_df(spark, rows, "id INT, key STRING"), lookup_df, ["key"], spread_by="id"
    )
    assert collect_sorted(result) == [(n, key, names.get(key)) for n, key in rows]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8])
def test_binary_search(spark, size):
    sorted_values = [n // 2 * 2 for n in range(size)]
    array = F.lit(sorted_values).cast("array<bigint>")
    result = binary_search(spark.range(-1, 9), array, size, F.col("id"), keep=["id"])
    assert collect_sorted(result) == [
        (n, sum(value <= n for value in sorted_values)) for n in range(-1, 9)
    ]


def test_binary_search_with_many_steps_can_be_filtered(spark):
    result = binary_search(
        spark.range(5), F.lit([1, 3]), 2**30, F.col("id"), keep=["id"]
    )
    assert collect_sorted(result.where(F.col(INSERTION_POINT) == 1), "id") == [
        (1,),
        (2,),
    ]


def test_trailing_counts_across_blocks(spark):
    rng = random.Random(0)
    rows = [(rng.choice([1, 3, 10]), rng.randrange(-700, 700)) for _ in range(3000)]
    df = make_df(spark, rows, "period BIGINT, time BIGINT")
    counts = Counter(rows)
    assert collect_sorted(
        trailing_counts(df, ["period"], "time", F.col("period"))
    ) == sorted(
        (
            period,
            time,
            count,
            sum(counts[period, time - offset] for offset in range(period)),
        )
        for (period, time), count in counts.items()
    )


def test_exact_percentiles_ignore_nulls(spark, either_layout):
    rng = random.Random(0)
    groups = {
        None: [rng.randrange(-200, 200) for _ in range(700)],
        "two": [5, 9],
        "none": [],
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values, None, None]
    ]
    percents = (1, 50, 99, 100)
    result = (
        value_distribution(
            make_df(spark, rows, "key STRING, value BIGINT"), ["key"], "value"
        )
        .groupBy("key")
        .agg(
            *(percentile("value", percent).alias(f"p{percent}") for percent in percents)
        )
    )
    assert collect_sorted(result) == sort_rows(
        (
            key,
            *(
                (sorted(values) or [None])[math.ceil(len(values) * p / 100) - 1]
                for p in percents
            ),
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize("max_inline", [100, 2], ids=["searched in place", "merged"])
@pytest.mark.parametrize(
    "marks", [[], [40, -3, 7, 7, None, 8]], ids=["no marks", "marks"]
)
def test_enclosing_marks(spark, tiny_slices, max_inline, marks):
    marks_df = make_df(spark, [(mark,) for mark in marks], "at BIGINT")
    result = with_enclosing_marks(spark.range(-50, 90), "id", marks_df, max_inline)
    non_null_marks = [mark for mark in marks if mark is not None]
    assert collect_sorted(result) == [
        (
            time,
            max((mark for mark in non_null_marks if mark <= time), default=None),
            min((mark for mark in non_null_marks if mark > time), default=None),
        )
        for time in range(-50, 90)
    ]


def test_connected_components_of_long_chain_cycle_and_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        (201, 202),
        (202, 203),
        (203, 201),
        (201, 202),
        (500, 500),
    ]
    edges += [(399, leaf) for leaf in range(300, 340)]
    expected_roots = {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys((202, 203), 201),
        **dict.fromkeys((*range(301, 340), 399), 300),
    }
    assert collect_sorted(
        connected_components(make_df(spark, edges, "a INT, b INT"))
    ) == sorted(expected_roots.items())
