import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sluiceway.llm.mixing import MixPlan
from sluiceway.llm.pii import PiiScanner
from sluiceway.llm.queries import SOURCE_WEIGHTS
from sluiceway.llm.tables import read_corpus
from sluiceway.session import session_settings
from sluiceway.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_documents
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.support.frames import collect_sorted

EXPECTED_EDGE_CASE_ROW_COUNTS = {"toxicity": 11, "near_dedup": 9, "pii": 11, "bpe": 11}


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, sample_texts):
    docs = read_corpus(spark, corpus_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, corpus_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        outputs.append(collect_sorted(docs, "doc_id", "text"))
    non_toxic, deduplicated, masked = map(dict, outputs[:3])

    toxic_ids = {
        n for n, text in sample_texts.items() if re.search(r"\b(idiot|moron)\b", text)
    }
    assert toxic_ids and not toxic_ids & non_toxic.keys()
    assert len(non_toxic) > 0.88 * len(sample_texts)
    assert list(deduplicated) == [
        n for n, *_, keep in brute_force_clusters(non_toxic, 80) if keep
    ]
    scanner = PiiScanner()
    assert all(
        (masked[n] != text) == bool(scanner.spans(text))
        for n, text in deduplicated.items()
    )
    assert not any(map(scanner.spans, masked.values()))
    assert set(outputs[3]) < masked.items() and max(Counter(outputs[3]).values()) in (
        2,
        3,
    )
    encoded = corpus_pipeline.run(spark, corpus_dir)
    assert collect_sorted(encoded.where("n_tokens > 0"), "doc_id") == [
        row[:1] for row in outputs[3]
    ]


def test_written_tokens_follow_schedule_order(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        corpus_pipeline.run(spark, corpus_dir).write.parquet(str(tmp_path / "mix"))
    files = sorted((tmp_path / "mix").glob("part-*"))
    written_ids = [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ]
    chunks = MixPlan.plan(
        read_corpus(spark, corpus_dir, "documents"), SOURCE_WEIGHTS
    ).pieces()
    remaining, expected = Counter(written_ids), []
    for *_, n in collect_sorted(
        chunks.where("first_word = 0"), "slot", "place", "doc_id"
    ):
        expected += [n] * (remaining[n] > 0)
        remaining[n] -= 1
    assert len(files) > 1 and written_ids == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    result = stage(spark, make_edge_case_documents(spark), corpus_dir)
    if name == "mixing":
        assert all(text.split() for (text,) in collect_sorted(result, "text"))
    else:
        assert result.count() == EXPECTED_EDGE_CASE_ROW_COUNTS[name]
    assert stage(spark, documents(spark, []), corpus_dir).collect() == []
