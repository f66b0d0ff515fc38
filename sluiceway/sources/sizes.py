"""Estimate row counts without scanning the data."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame

_MAX_SAMPLED_FOOTERS = 3
# Fallback when only the size in bytes is known, such as for a streaming micro-batch.
_DEFAULT_BYTES_PER_ROW = 8
_UNKNOWN_SIZE = 2**62


def estimate_source_row_count(df: DataFrame) -> int:
    """Estimate the total row count of a DataFrame's sources, before any filters.

    Uses Spark's plan statistics and a sample of Parquet footers. Falls back to ``df.count()`` only
    if the size of a source is unknown.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    known_row_count = size_bytes = 0
    for stats in (leaves.apply(i).stats() for i in range(leaves.size())):
        if stats.rowCount().isDefined():
            known_row_count += int(str(stats.rowCount().get()))
        else:
            size_bytes += int(str(stats.sizeInBytes()))
    if size_bytes >= _UNKNOWN_SIZE:
        return df.count()
    return known_row_count + (
        size_bytes and round(size_bytes * _estimate_rows_per_byte(df))
    )


def _estimate_rows_per_byte(df: DataFrame) -> float:
    files = sorted(uri for uri in df.inputFiles() if uri.endswith(".parquet"))
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet
    num_rows = 0
    num_bytes = 0
    for uri in files[:: len(files) // _MAX_SAMPLED_FOOTERS + 1]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        file = parquet.hadoop.util.HadoopInputFile.fromPath(path, hadoop_conf)
        options = parquet.HadoopReadOptions.builder(hadoop_conf, path).build()
        with closing(parquet.hadoop.ParquetFileReader.open(file, options)) as reader:
            num_rows, num_bytes = (
                num_rows + reader.getRecordCount(),
                num_bytes + file.getLength(),
            )
    return num_rows / num_bytes if num_rows else 1 / _DEFAULT_BYTES_PER_ROW
