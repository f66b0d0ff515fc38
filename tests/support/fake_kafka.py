"""A file-backed fake of Spark's Kafka connector: brokers map to a folder, topics to subfolders.

It uses the same options and schemas as the real connector.
"""

import sys
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamArrowWriter,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)

from sluiceway.sources.schemas import HEADERS_TYPE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SOURCE_SCHEMA = f"""
    key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,
    timestampType INT, headers {HEADERS_TYPE}
"""
_CAPTURED_COLUMNS = [
    "msg_key",
    "msg_value",
    "topic",
    "msg_partition",
    "msg_offset",
    "msg_timestamp",
    "timestamp_type",
    "headers",
]


class FakeKafka(DataSource):
    @classmethod
    def name(cls):
        return "fake_kafka"

    def schema(self):
        assert self.options["includeHeaders"] == "true"
        return _SOURCE_SCHEMA

    def reader(self, schema):
        return _Reader(self._topic("subscribe"))

    def streamReader(self, schema):
        return _StreamReader(self._topic("subscribe"))

    def writer(self, schema, overwrite):
        return _Writer(self._topic("topic"))

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self._topic("topic"))

    def _topic(self, option):
        return Path(self.options["kafka.bootstrap.servers"]) / self.options[option]


class _Topic:
    def __init__(self, folder):
        self.folder = folder

    def files(self):
        return [InputPartition(path) for path in sorted(self.folder.glob("*.parquet"))]

    def read(self, partition):
        records = pq.read_table(partition.value).select(_CAPTURED_COLUMNS).to_pylist()
        return (tuple(record.values()) for record in records)

    def write(self, batches):
        self.folder.mkdir(exist_ok=True)
        for batch in batches:
            pq.write_table(pa.table(batch), self.folder / f"{uuid.uuid4().hex}.parquet")
        return WriterCommitMessage()


class _Reader(_Topic, DataSourceReader):
    def partitions(self):
        return self.files()


class _StreamReader(_Topic, DataSourceStreamReader):
    def initialOffset(self):
        return {"files": 0}

    def latestOffset(self):
        return {"files": len(self.files())}

    def partitions(self, start, end):
        return self.files()[start["files"] : end["files"]]


class _Writer(_Topic, DataSourceArrowWriter):
    pass


class _StreamWriter(_Topic, DataSourceStreamArrowWriter):
    pass
