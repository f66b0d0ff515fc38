"""Build a tokenized training mix from raw documents.

The pipeline drops toxic documents and near-duplicates, redacts PII, resamples the sources to their
target weights, and tokenizes the result. Each stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is the data directory. All but the last return the ``documents`` schema and drop any
extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm import bpe
from sluiceway.llm.mixing import MixPlan
from sluiceway.llm.near_duplicates import drop_near_duplicates
from sluiceway.llm.pii import redact
from sluiceway.llm.queries import (
    SOURCE_WEIGHTS,
    train_toxicity_model,
    with_token_digests,
)
from sluiceway.llm.tables import read_corpus
from sluiceway.llm.toxicity import drop_toxic
from sluiceway.sources.scratch import materialize_result

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is treated as an empty string.
    """
    return drop_toxic(docs.select(*COLUMNS), train_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Documents are linked at 80% similarity of their five-word shingles. Duplicate rows are reduced
    to one. Rows with no words or no ID are always kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact(docs.select(*COLUMNS))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to source weights that cycle through 5, 2 and 1.

    Rows are returned in mix order, which interleaves the sources evenly. Upsampled copies keep
    their ID. The null source is assigned its weight last, and documents with no words are dropped.
    """
    docs = docs.select(*COLUMNS)
    return MixPlan.plan(docs, SOURCE_WEIGHTS).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs, with checksums of the IDs and the decoded text."""
    encoded_df = bpe.encode_and_decode(
        docs, bpe.load_vocabulary(), keep=("doc_id", "lang", "source")
    )
    return with_token_digests(encoded_df).drop("decoded")


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenized rows in mix order.

    The output of each cleaning stage is materialized for the next stage to read. The mixing and
    tokenization outputs are not, because Spark reads files back by size, which loses row order.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, mix_stage, tokenize_stage = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return tokenize_stage(spark, mix_stage(spark, docs, sf_dir), sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the tokenized mix"
    )
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
