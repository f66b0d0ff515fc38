import random
import re

import pytest
from pyspark.sql import functions as F

from sluiceway.llm.licenses import TEMPLATES, LicenseTemplate, scan_licenses
from sluiceway.llm.queries import license_scan
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import make_df, sort_rows, collect_sorted


def tokenize_words(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def brute_force_license_scan(text, templates=TEMPLATES, percent=85, stride=16):
    words = tokenize_words(text)
    phrases = [(t, tokenize_words(t.text)) for t in templates]
    window_size = max(len(phrase) for _, phrase in phrases) + 16
    windows = [
        set(words[offset : offset + window_size]) for offset in range(len(words))
    ]
    matches, exact_hits = set(), []
    for template, phrase in phrases:
        for start in range(0, len(words), stride):
            overlap = max(
                map(len, map(set(phrase).intersection, windows[start : start + stride]))
            )
            if 100 * overlap >= percent * len(set(phrase)):
                matches.add((start, template.label, overlap / len(set(phrase))))
        if template.is_base:
            starts = [
                n for n in range(len(words)) if words[n : n + len(phrase)] == phrase
            ]
            exact_hits += [(start, template.label) for start in starts]
    return (
        len(words),
        len(exact_hits),
        min(exact_hits, default=[None])[0],
        max(exact_hits, default=[None])[0],
        ",".join(sorted({label for _, label in exact_hits})),
        ",".join(sorted({label for _, label, _ in matches})),
        max((score for *_, score in matches), default=0.0),
        sorted(matches),
    )


def collect_scan_results(docs, *options):
    rows = scan_licenses(docs, *options).collect()
    return sort_rows((*row[:-1], list(map(tuple, row.matches))) for row in rows)


def test_sample_documents_match_brute_force(spark, corpus_dir, sample_texts):
    result = license_scan(spark, corpus_dir)
    expected = [(n, *brute_force_license_scan(t)[:-1]) for n, t in sample_texts.items()]
    assert collect_sorted(result) == sort_rows(expected)
    assert {"mit", "apache-2", "cc-by-nc", "gpl-3"} <= {row[6] for row in expected}
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().simpleString()
    )


@pytest.mark.parametrize(("percent", "stride"), [(50, 3), (75, 1), (100, 5)])
def test_filters_do_not_drop_matching_blocks(spark, percent, stride):
    rng = random.Random(percent)
    words = list("abcdefghijklmnop")
    templates = [
        LicenseTemplate(
            f"t{n % 5}", " ".join(rng.choices(words, k=n + 1)), is_base=n < 3
        )
        for n in range(9)
    ]
    texts = [
        " ".join(rng.choices(words, range(16, 0, -1), k=rng.randrange(60)))
        for _ in range(60)
    ]
    assert collect_scan_results(
        documents(spark, texts), templates, percent / 100, stride
    ) == [
        (n, *brute_force_license_scan(text, templates, percent, stride))
        for n, text in enumerate(texts)
    ]


def test_edge_case_rows_and_notices_at_every_offset(spark):
    texts = [
        generate_text(n, n) + " Under the MIT-license, cc by nc cc by nc."
        for n in range(35)
    ]
    texts += [
        "under the mİt license",
        "license mit the under",
        generate_text(1, 50_000) + " CC BY-NC",
    ]
    notices = documents(spark, texts).select("doc_id", "text")
    docs = make_edge_case_documents(spark).unionByName(
        notices.union(notices), allowMissingColumns=True
    )
    rows = [
        *(row[:2] for row in make_edge_case_rows()),
        *enumerate(texts),
        *enumerate(texts),
    ]
    assert collect_scan_results(docs) == sort_rows(
        (n, *brute_force_license_scan(t)) for n, t in rows
    )


@pytest.mark.parametrize("version", [2, 3])
def test_detects_standard_gpl_header_at_every_offset(spark, version):
    header = "GNU General Public License as published by the Free Software Foundation; either"
    texts = [f"{'x ' * n}{header} version {version}{' x' * 40}" for n in range(32)]
    result = scan_licenses(documents(spark, texts))
    assert collect_sorted(result, "labels", "score") == [(f"gpl-{version}", 1.0)] * len(
        texts
    )


@pytest.mark.parametrize(
    ("spread", "expected"), [(29, ("gpl-2", 1.0)), (30, ("", 0.0))]
)
def test_max_match_span_is_independent_of_offset(spark, spread, expected):
    notice = f"GNU General Public License {'x ' * (spread - 6)}version 2"
    result = scan_licenses(documents(spark, ["x " * n + notice for n in range(32)]))
    assert collect_sorted(result, "labels", "score") == [expected] * 32


def test_each_text_is_read_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs = documents(spark, ["All rights reserved", "no notice"])
    result = scan_licenses(
        docs.withColumn("text", count_reads.asNondeterministic()("text"))
    )
    assert collect_sorted(result, "doc_id", "labels") == [
        (0, "all-rights-reserved"),
        (1, ""),
    ]
    assert read_count.value == 2


@pytest.mark.parametrize(
    "wording", ["Keep it open", "Keep it libéré", "Keep it LIBÉRÉ"]
)
def test_lowercasing_and_word_delimiters_are_ascii_only(spark, wording):
    templates = [LicenseTemplate("own", wording, is_base=True)]
    texts = [
        chr(code) + wording.replace(" ", chr(code)) + chr(code) for code in range(256)
    ]
    # Synthetic case variants, some with letters that lowercase to k or i only under Unicode rules.
    texts += [
        f"{prefix} {suffix}"
        for prefix in ("kEEp IT", "\N{KELVIN SIGN}eep it", "keep İt")
        for suffix in ("oPeN", "LIBéRé", "libÉrÉ")
    ]
    assert collect_scan_results(documents(spark, texts), templates) == [
        (n, *brute_force_license_scan(text, templates)) for n, text in enumerate(texts)
    ]


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    texts = ["CC BY-NC", "CC BY-NC", "CC BY-SA", "cc by x", "x x nc", "?!", "", None]
    rows = [(doc_id, text) for doc_id in (7, None) for text in texts]
    assert collect_scan_results(
        make_df(spark, rows, "doc_id BIGINT, text STRING")
    ) == sort_rows((doc_id, *brute_force_license_scan(text)) for doc_id, text in rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_scan_results(documents(spark, [])) == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="templates with words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "...")])
