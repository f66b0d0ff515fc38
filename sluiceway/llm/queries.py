"""Predefined jobs built on the corpus operators. Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm import bpe
from sluiceway.llm.extraction import ROTATING_TEMPLATES, extract_main_text
from sluiceway.llm.fingerprints import fingerprint, rank_entropies
from sluiceway.llm.importance import fit_log_ratios, resample
from sluiceway.llm.labelled import join_labels, is_held_out, get_training_labels
from sluiceway.llm.licenses import scan_licenses
from sluiceway.llm.mixing import MixPlan, cyclic_weights
from sluiceway.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from sluiceway.llm.neighbours import find_nearest_neighbours
from sluiceway.llm.pii import find_pii
from sluiceway.llm.tables import read_corpus
from sluiceway.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
COUNTED_KINDS = ("email", "ip", "card", "phone")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions and the positions of exact license notices."""
    return scan_licenses(read_corpus(spark, data_dir, "documents")).drop("matches")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add checksum columns for comparing tokenized corpora."""
    return encoded.withColumns(
        {
            "ids_sha256": F.sha2("packed_ids", 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoded = bpe.encode_and_decode(
        read_corpus(spark, data_dir, "documents"), bpe.load_vocabulary()
    )
    return with_token_digests(encoded).drop("packed_ids", "decoded")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity digest for each document."""
    docs = read_corpus(spark, data_dir, "documents")
    return fingerprint(docs, rank_entropies(docs))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = get_training_labels(read_corpus(spark, data_dir, "labels"), "toxic")
    return fit_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a mix whose source weights cycle through 5, 2 and 1."""
    return MixPlan.plan(
        read_corpus(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_main_text(
        read_corpus(spark, data_dir, "pages"), ROTATING_TEMPLATES
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "repeated_blocks")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents against high-quality examples and flag those kept by importance resampling.

    The sampling fraction is the fraction of labelled documents that are high quality.
    If there are no labels, all documents are kept.
    """
    docs = read_corpus(spark, data_dir, "documents")
    labels = get_training_labels(read_corpus(spark, data_dir, "labels"), "quality")
    fraction = labels.agg(
        F.coalesce(F.avg(F.col("label").cast("int")), F.lit(1.0))
    ).first()[0]
    return resample(
        docs, fit_log_ratios(join_labels(docs, labels.where("label")), docs), fraction
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum for ``COUNTED_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_pii(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(0.85)
    )
