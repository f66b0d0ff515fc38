"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.sources import schemas

TABLE_SCHEMAS = {
    "quota_requests": schemas.QUOTA_REQUESTS_SCHEMA,
    "request_envelopes": schemas.REQUEST_ENVELOPES_SCHEMA,
    "quota_policies": schemas.QUOTA_POLICIES_SCHEMA,
    "limit_changes": schemas.LIMIT_CHANGES_SCHEMA,
    "observed_replies": schemas.OBSERVED_REPLIES_SCHEMA,
    "service_restarts": schemas.SERVICE_RESTARTS_SCHEMA,
    "service_log": schemas.SERVICE_LOG_SCHEMA,
    "events": schemas.EVENTS_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded request log, the main input of most jobs."""
    return read_table(spark, data_dir, "quota_requests")
