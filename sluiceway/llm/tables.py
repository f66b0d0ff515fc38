"""Schemas and a reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway.sources.tables import get_table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table's declared columns. Numeric type widths may differ from the schema."""
    columns = StructType.fromDDL(CORPUS_SCHEMAS[table_name]).names
    return spark.read.parquet(get_table_path(data_dir, table_name)).select(columns)
