"""Command-line entry point for corpus jobs."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sluiceway.llm import queries
from sluiceway.sources.scratch import scratch_scope

JOBS = (
    queries.page_texts,
    queries.license_scan,
    queries.personal_data,
    queries.toxicity_scores,
    queries.quality_sample,
    queries.document_fingerprints,
    queries.near_duplicates,
    queries.similar_embeddings,
    queries.source_mix,
    queries.token_digests,
)


@scratch_scope()
def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job on a data directory, and write its result or show a few rows."""
    parser = ArgumentParser(
        prog="sluiceway.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        help_text = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(job.__name__, help=help_text)
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument("--output", help="new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(arguments)
    result_df = options.job(
        SparkSession.builder.appName("sluiceway").getOrCreate(), options.data
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
