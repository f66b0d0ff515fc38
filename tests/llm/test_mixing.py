import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sluiceway.llm.mixing import (
    MixPlan,
    allocate_with_caps,
    golden_ratio_step,
    cyclic_weights,
)
from sluiceway.llm.queries import source_mix
from sluiceway.operators.slices import MIN_HEAVY_ROWS_SETTING
from sluiceway.session import session_settings
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_lookup,
)
from tests.support.brute_force import group_by_key
from tests.support.frames import make_df, sort_rows, collect_sorted

WEIGHTS = cyclic_weights(5, 2, 1)
SOURCES = ["b"] * 20 + ["é", "Z", None, None, None]
TEXTS = [generate_text(n, n % 37) for n in range(300)]


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        budget, weight_sum = sum(sizes.values()) - sum(capped.values()), sum(
            uncapped.values()
        )
        targets = {
            name: budget * weight / weight_sum for name, weight in uncapped.items()
        }
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def assert_meets_targets(usage, rows):
    """Assert that each source meets its target, given the input ``(doc_id, text, source)`` rows."""
    expected = [
        (n, len((text or "").encode().split()), source) for n, text, source in rows
    ]
    actual = usage.collect()
    assert sort_rows((row.doc_id, row.size, row.source) for row in actual) == sort_rows(
        expected
    )
    by_source = group_by_key(actual, lambda row: row.source)
    sizes = {name: sum(row.size for row in group) for name, group in by_source.items()}
    for name, target in compute_redistributed_targets(sizes).items():
        group = by_source[name]
        assert abs(sum(row.taken for row in group) - target) <= 0.5
        assert all(
            row.source_size == sizes[name] and row.taken <= 3 * row.size
            for row in group
        )
        assert all(math.isclose(row.target, target) for row in group)
        assert sum(row.taken % row.size > 0 for row in group if row.size) <= 1


@pytest.fixture(scope="module")
def mix(spark):
    return MixPlan.plan(documents(spark, TEXTS, SOURCES), WEIGHTS, block_words=10)


def test_sample_documents_meet_targets(spark, corpus_dir, sample_texts):
    sources = read_sample_lookup(corpus_dir, "documents", "doc_id", "source")
    rows = [(n, text, sources[n]) for n, text in sample_texts.items()]
    assert_meets_targets(source_mix(spark, corpus_dir), rows)


def test_redistributes_excess_from_capped_sources(mix):
    rows = [(n, text, SOURCES[n % len(SOURCES)]) for n, text in enumerate(TEXTS)]
    assert_meets_targets(mix.usage(), rows)


@pytest.mark.parametrize(
    ("total", "shares"),
    [(100, [10, 50, 40, 0, 0]), (5000, [10, 50, 900, 0, 0]), (0, [0] * 5)],
)
def test_allocations_respect_caps(spark, total, shares):
    rows = zip(range(5), [5, 2, 1, 0, None], [10, 50, 900, 7, 7])
    df = make_df(spark, rows, "n INT, weight INT, cap INT")
    result = df.select(
        "n", allocate_with_caps(df, total, df["weight"], df["cap"]).alias("share")
    )
    assert collect_sorted(result) == list(enumerate(shares))


def test_high_cardinality_sources_with_one_hot_key(spark):
    def get_source(n):
        return "heavy" if n % 3 == 0 else f"site-{n}"

    docs = spark.range(180_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 7)) AS text",
        "if(id % 3 = 0, 'heavy', concat('site-', id)) AS source",
    )
    large_scale_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        MIN_HEAVY_ROWS_SETTING: "1",
    }
    with session_settings(spark, large_scale_settings):
        usage = MixPlan.plan(docs, WEIGHTS).usage()
        assert_meets_targets(
            usage, [(n, "w " * (n % 7), get_source(n)) for n in range(180_000)]
        )


def test_name_based_weights_with_many_blocks_per_source(spark):
    docs = documents(spark, ["w " * 50_000] * 2, ["books", "web"])
    plan = MixPlan.plan(
        docs, lambda name, _: F.when(name == "web", 3).otherwise(1), block_words=1
    )
    assert collect_sorted(plan.usage(), "source", "taken") == [
        ("books", 25_000),
        ("web", 75_000),
    ]


def test_slots_are_full_and_every_prefix_has_target_proportions(mix):
    slots = group_by_key(
        collect_sorted(mix.pieces(), "slot", "place", "n_words", "source_no"),
        lambda r: r[0],
    )
    assert list(slots) == list(range(len(slots)))
    for chunks in slots.values():
        assert [row[1] for row in chunks] == [0, *accumulate(row[2] for row in chunks)][
            :-1
        ]
    assert sum(sum(row[2] for row in group) != 10 for group in slots.values()) <= len(
        {*SOURCES}
    )
    sources = [chunks[0][3] for chunks in slots.values()]
    for source, total in Counter(sources).items():
        running_counts = accumulate(slot_source == source for slot_source in sources)
        assert all(
            abs(n - total * i / len(slots)) < 3 for i, n in enumerate(running_counts, 1)
        )


def test_mix_is_independent_of_partitioning(spark, mix):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned = MixPlan.plan(
            documents(spark, TEXTS, SOURCES).repartition(5), WEIGHTS, block_words=10
        )
        chunks = collect_sorted(repartitioned.pieces())
    assert chunks == collect_sorted(mix.pieces())


def test_whole_document_repeat_counts_match_usage(spark, mix):
    docs = documents(spark, TEXTS, SOURCES)
    counts = Counter(collect_sorted(mix.whole_documents(docs), "doc_id", "text"))
    usage = collect_sorted(mix.usage().where("size > 0"), "doc_id", "size", "taken")
    assert counts == Counter(
        {(n, TEXTS[n]): int(taken / size + 0.5) for n, size, taken in usage}
    )


def test_whole_documents_follow_schedule_order(spark, mix):
    usage = collect_sorted(mix.usage().where("size > 0"), "doc_id", "size", "taken")
    remaining = {n: int(taken / size + 0.5) for n, size, taken in usage}
    expected = []
    for *_, n in collect_sorted(
        mix.pieces().where("first_word = 0"), "slot", "place", "doc_id"
    ):
        expected += [n] * (remaining[n] > 0)
        remaining[n] -= 1
    mixed = mix.whole_documents(documents(spark, TEXTS, SOURCES))
    assert [row.doc_id for row in mixed.collect()] == expected


def test_documents_with_null_ids_get_distinct_positions(spark):
    texts = [generate_text(n, 10) for n in range(40)]
    docs = documents(spark, texts, ["a", "b"]).withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    plan = MixPlan.plan(docs, cyclic_weights(1), block_words=10)
    mixed = plan.whole_documents(docs).collect()
    assert sorted(row.text for row in mixed) == sorted(texts)
    scheduled_sources = [
        source for _, source in collect_sorted(plan.pieces(), "slot", "source")
    ]
    assert [row.source for row in mixed] == scheduled_sources


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30_030, 12 * 10**9])
def test_golden_ratio_step_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_ratio_step(slots), slots) == 1


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    plan = MixPlan.plan(docs, WEIGHTS)
    assert_meets_targets(
        plan.usage(), [(*row[:2], row[3]) for row in make_edge_case_rows()]
    )
    mixed = plan.whole_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("doc_id IS NULL").count() == 3


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_usage_is_zero_when_input_has_no_words(spark, texts):
    usage = MixPlan.plan(documents(spark, texts), WEIGHTS).usage()
    assert collect_sorted(usage, "target", "taken") == [(0, 0)] * len(texts)
