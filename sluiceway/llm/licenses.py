"""Detect license notices with an exact set-similarity join between text blocks and templates.

A text matches a template when a window of consecutive words contains at least a given fraction of
the template's distinct words, in any order. Blocks overlap so that every window fits in one block.
Words are sorted by ascending corpus frequency. A matching block must then contain a word from the
template's prefix, so only prefix words are indexed. The length and positional filters of Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), prune the candidates before
the per-window overlap is computed.

Only template words contribute to an overlap, so each text is tokenized once and reduced to those
words and their positions, and blocks are built only around index hits. The scan uses only built-in
Spark functions and never shuffles the raw text.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import floor_div
from sluiceway.llm.batches import column
from sluiceway.llm.layout import large_literal
from sluiceway.session import session_settings
from sluiceway.sources.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Word separators for mixed-case text. Java matches a character list faster than several ranges.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INDEX_TYPE = """ARRAY<STRUCT<
    token: STRING, remaining: INT, needed: INT, wanted: ARRAY<STRING>,
    label: STRING, phrase: ARRAY<STRING>, is_base: BOOLEAN
>>"""


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to search for. Base templates also report the positions of exact matches."""

    label: str
    text: str
    is_base: bool = False

    @property
    def words(self) -> list[str]:
        """The template text, tokenized the same way as the documents."""
        return re.findall(WORD_PATTERN, self.text.translate(_LOWER_CASE))


# Names of common licenses and sentences from their standard notices.
TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license", is_base=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", is_base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", is_base=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("mpl-2", "Mozilla Public License 2.0"),
    LicenseTemplate(
        "bsd", "Redistribution and use in source and binary forms, with or without"
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.85,
    stride: int = 16,
    text_col: str = "text",
    max_inserted_words: int = 16,
) -> DataFrame:
    """Return one row per input row with the licenses detected in its text.

    Texts are ASCII-lowercased and split into words of letters, digits and non-ASCII characters.
    A match may span the length of the longest template plus ``max_inserted_words``, since notices
    insert their own words between a template's. A window of that size starts at every word, so the
    labels and score depend on neither the position of a notice nor ``stride``, the number of
    windows per block. Besides ``doc_id`` and ``n_words``, the output columns are:

    - ``matches``: each matching block's start position, the template label and the containment of
      the block's best window;
    - ``labels`` and ``score``: the distinct matched labels, sorted and comma-joined, and the
      highest containment;
    - ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: the number of exact matches of
      base templates, their minimum and maximum start positions, and their labels.

    A null or empty text has no words, empty labels, null positions and a score of 0. Duplicate rows
    and null ids are preserved, and other columns are ignored.
    """
    if not (
        0 < min_containment <= 1
        and stride > 0
        and templates
        and all(t.words for t in templates)
    ):
        raise ValueError(
            "a scan needs templates with words, a share in (0, 1] and a stride"
        )
    if max_inserted_words < 0:
        raise ValueError("the number of inserted words cannot be negative")
    vocabulary = sorted({word for template in templates for word in template.words})
    tokenized_df = _extract_template_tokens(docs, column(text_col), vocabulary)
    token_order = _sort_by_frequency(tokenized_df, vocabulary)
    index_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.inline(
            large_literal(
                _build_prefix_index(templates, token_order, min_containment),
                _INDEX_TYPE,
            )
        )
    )
    window_size = (
        max(len(template.words) for template in templates) + max_inserted_words
    )
    joined_df = _explode_probe_tokens(tokenized_df).join(
        F.broadcast(index_df), "token", "left"
    )
    probes_df = joined_df.where(F.col("token").isNull() | F.col("label").isNotNull())
    candidates_df = _with_blocks(probes_df, stride, stride + window_size - 1)
    return _aggregate_by_document(
        _with_containment(
            _verify_candidates(candidates_df, token_order), stride, window_size
        ),
        stride,
    )


def _extract_template_tokens(
    docs: DataFrame, text: Column, vocabulary: list[str]
) -> DataFrame:
    """Materialize each text's ``n_words``, in-vocabulary ``tokens`` and their ``positions``."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATOR_PATTERN), "")
    words_df = docs.select(
        "doc_id", F.xxhash64(text).alias("digest"), words.alias("words")
    )
    # F.lower is much faster but also changes non-ASCII letters, so use it only for filtering.
    lower = F.lower if all(word.isascii() for word in vocabulary) else _lower_ascii
    positions = F.transform(
        "words",
        lambda word, position: F.when(lower(word).isin(vocabulary), position).otherwise(
            -1
        ),
    )
    tokenized_df = words_df.withColumn(
        "positions", F.array_remove(positions, -1)
    ).select(
        "doc_id",
        "digest",
        F.size("words").cast("long").alias("n_words"),
        "positions",
        F.transform("positions", lambda pos: _lower_ascii(F.get("words", pos))).alias(
            "tokens"
        ),
    )
    # ICU case mappings take many seconds to load on each executor and aren't needed for ASCII.
    with session_settings(
        docs.sparkSession, {"spark.sql.icu.caseMappings.enabled": "false"}
    ):
        return materialize(tokenized_df)


def _lower_ascii(word: Column) -> Column:
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def _sort_by_frequency(tokenized_df: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency."""
    tokens_df = tokenized_df.select(F.explode("tokens").alias("token"))
    counts = dict(tokens_df.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda word: counts.get(word, 0))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], token_order: list[str], min_containment: float
) -> list[dict]:
    """Index each template's prefix tokens. A matching block must contain at least one of them."""
    entries = []
    for template in dict.fromkeys(templates):
        tokens = sorted(set(template.words), key=token_order.index)
        min_overlap = math.ceil(Fraction(str(min_containment)) * len(tokens))
        metadata = {
            "label": template.label,
            "phrase": template.words,
            "is_base": template.is_base,
        }
        metadata |= {"wanted": tokens, "needed": min_overlap}
        for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            entries.append(
                metadata | {"token": token, "remaining": len(tokens) - position}
            )
    return entries


def _explode_probe_tokens(tokenized_df: DataFrame) -> DataFrame:
    """Explode the tokens, adding a null sentinel per document so that no document is dropped."""
    tokens_with_sentinel = F.array_append("tokens", F.lit(None).cast("string"))
    return tokenized_df.select(
        "*", F.posexplode_outer(tokens_with_sentinel).alias("token_no", "token")
    )


def _with_blocks(probes_df: DataFrame, stride: int, block_size: int) -> DataFrame:
    """Pair each probe with every ``block`` that contains it. Out-of-vocabulary words are null."""
    # Keep only nearby tokens so that the cost per probe doesn't grow with document length.
    context_start = F.greatest(F.col("token_no") + 1 - block_size, F.lit(0)) + 1
    context_slices = (
        F.slice(name, context_start, 2 * block_size - 1)
        for name in ("positions", "tokens")
    )
    context_df = probes_df.withColumns(
        {
            "position": F.get("positions", "token_no"),
            "near": F.map_from_arrays(*context_slices),
        }
    ).drop("positions", "tokens")
    position = F.col("position")

    def build_block(block_no: Column) -> Column:
        start = block_no * stride
        words = F.transform(
            F.sequence(start, start + block_size - 1), lambda pos: F.col("near")[pos]
        )
        return F.struct(
            block_no.alias("block_no"),
            words.alias("block"),
            (position - start).alias("probe_no"),
        )

    first_block = floor_div(
        F.greatest(position - block_size + stride, F.lit(0)), stride
    )
    block_numbers = F.sequence(
        first_block.cast("int"), floor_div(position, stride).cast("int")
    )
    return context_df.select(
        "*", F.inline_outer(F.transform(block_numbers, build_block))
    )


def _verify_candidates(candidates_df: DataFrame, token_order: list[str]) -> DataFrame:
    """Keep one row per template-block pair that meets the minimum overlap, plus the sentinels."""
    token = F.col("token")
    min_overlap = F.col("needed")
    block_tokens = F.array_intersect(
        large_literal(token_order, "ARRAY<STRING>"), F.col("block")
    )
    passes_length_filter = F.size(block_tokens) >= min_overlap
    suffix_length = F.size(block_tokens) - F.array_position(block_tokens, token) + 1
    passes_positional_filter = F.least(suffix_length, F.col("remaining")) >= min_overlap
    shared_tokens = F.array_intersect("wanted", "block")
    is_first_probe = F.array_position("block", token) == F.col("probe_no") + 1
    is_match = (F.size(shared_tokens) >= min_overlap) & (
        F.get(shared_tokens, 0) == token
    )
    should_keep = (
        token.isNull()
        | is_first_probe & passes_length_filter & passes_positional_filter & is_match
    )
    return candidates_df.where(should_keep)


def _with_containment(pairs_df: DataFrame, stride: int, window_size: int) -> DataFrame:
    """Add ``share``, the containment of the block's best window, or null if below the threshold."""
    overlaps = F.transform(
        F.sequence(F.lit(1), F.lit(stride)),
        lambda start: F.size(
            F.array_intersect("wanted", F.slice("block", start, window_size))
        ),
    )
    max_overlap = F.array_max(
        F.filter(overlaps, lambda overlap: overlap >= F.col("needed"))
    )
    # A filter on `share` would be pushed down to the probes and prevent code generation for them.
    return pairs_df.withColumn(
        "share", F.when(F.col("token").isNotNull(), max_overlap / F.size("wanted"))
    )


def _aggregate_by_document(pairs_df: DataFrame, stride: int) -> DataFrame:
    block_start = F.col("block_no").cast("long") * stride
    # Count each exact match only in the last block that contains its first word.
    exact_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(stride - 1)),
        lambda offset: F.slice("block", offset + 1, F.size("phrase"))
        == F.col("phrase"),
    )
    offsets_df = pairs_df.withColumn(
        "places", F.when(F.col("is_base"), exact_offsets).otherwise(F.array())
    )
    is_match = F.col("share").isNotNull()
    match = F.when(is_match, F.struct(block_start.alias("start"), "label", "share"))
    aggregated_df = offsets_df.groupBy("doc_id", "digest", "n_words").agg(
        F.count_if(F.col("token").isNull()).alias("copies"),
        F.sum(F.size("places")).alias("n_places"),
        F.min(block_start + F.array_min("places")).alias("first_word"),
        F.max(block_start + F.array_max("places")).alias("last_word"),
        _concat_distinct(F.when(F.size("places") > 0, F.col("label"))).alias(
            "base_labels"
        ),
        _concat_distinct(F.when(is_match, F.col("label"))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_set(match)).alias("matches"),
    )
    return aggregated_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "doc_id",
        "n_words",
        F.expr("n_places DIV copies").alias("n_base"),
        *("first_word", "last_word", "base_labels", "labels", "score", "matches"),
    )


def _concat_distinct(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")
