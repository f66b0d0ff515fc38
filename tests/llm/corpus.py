"""Synthetic test documents, including edge cases."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.tables import CORPUS_SCHEMAS
from tests.support.frames import make_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "label",
        "words",
        "size",
        "start",
        "spans",
        "group",
        "kept",
        "row",
        "key",
        "host",
    ),
    *(
        "token_ids",
        "fingerprint",
        "rank",
        "_part",
        "_text0",
        "_kept0",
        "_0",
        "with.dot",
    ),
)


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate seeded random text. Short words recur across texts."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "er",
        "th",
        "on",
        "ré",
        "sch",
        "ti",
        "ou",
        "ña",
        "ble",
        "is",
        "ko",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "twin",
    "twin",
    "\U0001f41d\x00é" * 40,
    generate_text(0, 60_000),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], sources=("web",)
) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0 and sources assigned round-robin."""
    rows = [
        (
            doc_id,
            text,
            "en",
            sources[doc_id % len(sources)],
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, CORPUS_SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that operators must ignore."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts with null sources, a duplicate row, a null-ID row and an all-null row."""
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [*rows, rows[4], (None, "no id", "en", "web", 5), (None,) * 5]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, make_edge_case_rows(), CORPUS_SCHEMAS["documents"])
    )


def read_sample_lookup(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    """Read a sample table into a dict mapping ``key_col`` to ``value_col``."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )
