"""Labelled training data and the holdout split for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import column, sanitize_text
from sluiceway.operators.joins import MAX_NARROW_ROWS, broadcast_if_small

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row is in the evaluation holdout fold, which covers a fifth of all ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def get_training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Convert a 0/1 column to one boolean ``label`` per ``doc_id``, excluding the holdout fold.

    Null ids and labels are dropped. An id with multiple labels is positive if any of them is 1.
    """
    train_df = labels_df.select(
        "doc_id", (column(label_col) == 1).alias("label")
    ).where(~is_held_out())
    return train_df.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def join_labels(
    docs_df: DataFrame, labels_df: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Inner join documents to their labels, returning ``doc_id``, ``text`` and ``label``."""
    texts_df = docs_df.select("doc_id", sanitize_text(text_col).alias("text"))
    return texts_df.join(broadcast_if_small(labels_df, MAX_NARROW_ROWS), "doc_id")
