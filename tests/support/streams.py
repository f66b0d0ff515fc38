"""Helpers for supplying input to streaming jobs and collecting Spark input metrics."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import SparkSession

from sluiceway.sources.schemas import QUOTA_REQUESTS_SCHEMA
from sluiceway.streaming.batches import running
from tests.support.made_up import envelope, write_table


class Inbox:
    """A streaming source folder that tests populate with files of requests or Kafka records."""

    def __init__(self, folder, path):
        self._folder = folder.create()
        self._path = path
        self._numbers = count()
        self.path = folder.path

    def add(self, rows, table="quota_requests"):
        write_table(self._path / f"{next(self._numbers)}.parquet", table, rows)

    def add_records(self, requests):
        self.add(map(envelope, requests), "request_envelopes")

    def stream(self, schema=QUOTA_REQUESTS_SCHEMA):
        return self._folder.read_stream(schema)


def run_until_idle(job):
    """Start a streaming job, process all available input, and stop it."""
    with running(job.start()) as query:
        query.processAllAvailable()
    return job


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its Spark jobs read from storage."""
    sc = spark._jsc.sc()
    first_job_id = sc.dagScheduler().nextJobId()
    action()
    sc.listenerBus().waitUntilEmpty(60_000)
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, range(first_job_id, sc.dagScheduler().nextJobId()))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
