"""Command-line interface. Master, memory and parallelism come from the Spark configuration."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.log_lines import FAILED_START_LINE, STARTED_LINE
from sluiceway.loads.corrections import CorrectedGrants
from sluiceway.loads.daily import DailyGrants
from sluiceway.loads.ingest import RequestStore
from sluiceway.loads.limits import LimitTable
from sluiceway.loads.republish import republish
from sluiceway.loads.retention import DecisionLog
from sluiceway.plans.catalog import JOBS
from sluiceway.rules import GRACE_MS, DEFAULT_RULES, Policy, Rules
from sluiceway.service.capture import replay_capture
from sluiceway.sources.broker import (
    MAX_BATCH_RECORDS,
    REPLY_TOPIC,
    REQUEST_TOPIC,
    Topic,
    read_requests,
)
from sluiceway.sources.folders import Folder
from sluiceway.sources.schemas import LIMIT_CHANGES_SCHEMA, QUOTA_REQUESTS_SCHEMA
from sluiceway.sources.scratch import scratch_scope
from sluiceway.streaming.batches import running
from sluiceway.streaming.service import QuotaService
from sluiceway.streaming.timers import WallClockRelease

log = logging.getLogger("sluiceway")

_POLL_SECONDS = 0.2


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    return options.command(options) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sluiceway", description="Rate limiting on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    rules_parser = ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--grace-ms", type=int, default=GRACE_MS, help="leeway on deadlines"
    )
    rules_parser.add_argument(
        "--limit",
        action="append",
        type=_parse_policy,
        metavar="KEY=BURST/PERIOD_MS",
        help="once per message key; replaces the standard limits",
    )

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    serve_parser = add_command("serve", _serve, rules_parser)
    serve_parser.add_argument(
        "--output", required=True, help="folder for tables, state and progress"
    )
    serve_parser.add_argument(
        "--input", help="folder of captured records, to read instead of the brokers"
    )
    serve_parser.add_argument("--request-topic", default=REQUEST_TOPIC)
    serve_parser.add_argument("--reply-topic", default=REPLY_TOPIC)
    serve_parser.add_argument(
        "--kafka-option", action="append", nargs=2, metavar=("NAME", "VALUE")
    )
    serve_parser.add_argument(
        "--reply-folder", help="send replies here when due, instead of to the topic"
    )
    serve_parser.add_argument(
        "--wall-clock", action="store_true", help="judge a folder by the real time"
    )
    serve_parser.add_argument(
        "--once", action="store_true", help="stop when the present input is served"
    )
    serve_parser.add_argument(
        "--max-batch-records", type=int, default=MAX_BATCH_RECORDS
    )

    _add_path_arguments(
        add_command("replay", _replay, rules_parser), "captured records"
    )
    _add_path_arguments(add_command("ingest", _ingest), "captured records")
    _add_path_arguments(
        add_command("regrant", _regrant, rules_parser), "decoded requests"
    )
    _add_path_arguments(add_command("limits", _limits), "changes of client limits")

    daily_parser = add_command("daily", _daily, rules_parser)
    _add_path_arguments(daily_parser, "request log divided by arrival_date")
    daily_parser.add_argument(
        "--through", required=True, type=date.fromisoformat, help="last whole day"
    )

    republish_parser = add_command("republish", _republish)
    _add_path_arguments(republish_parser, "decoded requests")
    republish_parser.add_argument(
        "--start-ms", required=True, type=int, help="time of the first record"
    )
    republish_parser.add_argument("--partitions", type=int, default=16)

    retain_parser = add_command("retain", _retain)
    retain_parser.add_argument(
        "--log", required=True, help="folder of a stored decision log"
    )
    retain_parser.add_argument(
        "--days", type=int, default=7, help="days that are kept in full"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result; without it, a few rows are shown"
    )

    add_command("list", _list_jobs)
    return parser


def _add_path_arguments(options: ArgumentParser, input_help: str) -> None:
    options.add_argument("--input", required=True, help=input_help)
    options.add_argument("--output", required=True, help="folder that keeps the tables")


def _parse_policy(text: str) -> Policy:
    key, limit = text.rsplit("=", 1)
    burst, period_ms = map(int, limit.split("/"))
    return Policy(key, key, burst, period_ms)


def _rules(options: Namespace) -> Rules:
    return Rules(tuple(options.limit or DEFAULT_RULES.policies), options.grace_ms)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("sluiceway").getOrCreate()


def _serve(options: Namespace) -> int:
    """Run the quota service against the brokers in KAFKA_HOST or an input directory."""
    with ExitStack() as stack:
        try:
            (decision_query, *reply_queries), sender = _start_service(options, stack)
        except Exception:
            log.exception(FAILED_START_LINE)
            return 1
        log.info(STARTED_LINE)
        if options.once:
            decision_query.processAllAvailable()
            for query in reply_queries:
                sender.wait(query)
        else:
            while not any(
                query.awaitTermination(_POLL_SECONDS)
                for query in (decision_query, *reply_queries)
            ):
                continue
    return 0


def _start_service(
    options: Namespace, stack: ExitStack
) -> tuple[list[StreamingQuery], WallClockRelease | None]:
    is_live = options.input is None
    make_topic = partial(Topic, options=dict(options.kafka_option or ()))
    service = QuotaService(
        make_topic(options.request_topic) if is_live else options.input,
        Folder(_get_spark_session(), options.output),
        _rules(options),
        wall_clock=is_live or options.wall_clock,
        max_batch_records=options.max_batch_records,
    )
    queries = [stack.enter_context(running(service.start()))]
    sender = None
    if is_live or options.reply_folder:
        sender = service.sender(options.reply_folder or make_topic(options.reply_topic))
        queries.append(stack.enter_context(sender.ticking()))
    for query in queries:
        _await_source(query)
    return queries, sender


def _await_source(query: StreamingQuery) -> None:
    """Wait for the query's asynchronous connection to its source, and raise if it fails."""
    while not query.awaitTermination(_POLL_SECONDS):
        status = query.status
        if (
            query.lastProgress
            or status["isDataAvailable"]
            or "Waiting" in status["message"]
        ):
            return


def _replay(options: Namespace) -> None:
    """Replay captured records through the quota service in a single batch."""
    outcomes_df = replay_capture(
        _get_spark_session(), options.input, options.output, _rules(options)
    )
    log.info(
        "Records by outcome: %s", dict(outcomes_df.groupBy("outcome").count().collect())
    )


def _ingest(options: Namespace) -> None:
    """Decode captured records into the request table and quarantine invalid ones."""
    spark = _get_spark_session()
    RequestStore(Folder(spark, options.output)).load(
        read_requests(spark, options.input)
    )


def _regrant(options: Namespace) -> None:
    """Merge requests, including late arrivals, into a grants table and correct affected grants."""
    spark = _get_spark_session()
    requests_df = spark.read.schema(QUOTA_REQUESTS_SCHEMA).parquet(options.input)
    table = CorrectedGrants(Folder(spark, options.output), _rules(options))
    if table.exists():
        table.merge(requests_df)
    else:
        table.load(requests_df)


def _limits(options: Namespace) -> None:
    """Apply changes to the client limits table."""
    spark = _get_spark_session()
    changes_df = spark.read.schema(LIMIT_CHANGES_SCHEMA).parquet(options.input)
    table = LimitTable(Folder(spark, options.output))
    table.apply(changes_df)
    for version in table.superseded():
        log.info("No longer part of the table: %s", version.path)


def _daily(options: Namespace) -> None:
    """Backfill missing days in the grants table, carrying backlog across day boundaries."""
    spark = _get_spark_session()
    requests_dir = Folder(spark, options.input)
    output_dir = Folder(spark, options.output)
    DailyGrants(requests_dir, output_dir, _rules(options)).catch_up(options.through)


def _republish(options: Namespace) -> None:
    """Re-encode decoded requests as a capture shifted to a new start time."""
    spark = _get_spark_session()
    requests_df = spark.read.schema(QUOTA_REQUESTS_SCHEMA).parquet(options.input)
    republish(
        requests_df, Folder(spark, options.output), options.start_ms, options.partitions
    )


def _retain(options: Namespace) -> None:
    """Compact recent days of a decision log and roll up older days into daily summaries."""
    table = DecisionLog(Folder(_get_spark_session(), options.log))
    table.maintain(options.days)
    for path in table.clear_replaced():
        log.info("No longer part of the log: %s", path)


@scratch_scope()
def _run(options: Namespace) -> None:
    """Run a built-in job on a data directory."""
    result_df = JOBS[options.job](_get_spark_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_jobs(_options: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")
