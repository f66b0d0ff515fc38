import hashlib
import os
import random
import string
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluiceway.llm import bpe
from sluiceway.llm.queries import token_digests
from tests.llm.corpus import documents, make_edge_case_documents, make_edge_case_rows
from tests.support.frames import make_df, sort_rows, collect_sorted

EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "'",
        "ΣΑΣ",
        "İ",
        "ß",
        "ǅ",
    ),
    *("é", "̸", " ", "\u0085", "\x1c", " ", "­", "\x00", "½", "12", "!?"),
    *("aaaaaaa", "a", " ", "\n", "漢字", "가", "\U0001f41d", "</w>"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


def round_trip_with_library(tokenizer, text):
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, tokenizer.decode(token_ids, skip_special_tokens=False)


def assert_equal_to_library(vocabulary, tokenizer, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    actual = zip(token_ids.to_pylist(), vocabulary.decode(token_ids).to_pylist())
    assert list(actual) == [round_trip_with_library(tokenizer, text) for text in texts]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()).map("".join),
        min_size=1,
    )
)
def test_matches_library_on_arbitrary_text(vocabulary, library, texts):
    assert_equal_to_library(vocabulary, library, texts)


def test_matches_library_on_low_code_points_and_very_long_words(vocabulary, library):
    texts = [
        f"a{chr(code_point)}b {chr(code_point)}! 1{chr(code_point)}"
        for code_point in range(0x600)
    ]
    assert_equal_to_library(
        vocabulary, library, [*texts, "a" * 100_001, "the" * 30_000, "=" * 999]
    )


@pytest.mark.parametrize("file", [bpe.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_matches_library_on_long_random_words_with_repeated_chars(file, sample_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(0)
    alphabets = [
        string.ascii_lowercase,
        "acgt",
        "aho",
        "=-_.*!",
        "漢字日本語の",
        "éóñü",
    ]
    words = [
        "".join(
            char * rng.choice(run_lengths) for char in rng.choices(alphabet, k=1500)
        )
        for alphabet in alphabets
        for run_lengths in ([1], [1, 2, 3], [1, 1, 1, 1, 2, 7, 150, 301])
    ]
    words.append("".join(filter(str.isalpha, "".join(sample_texts.values())[:50_000])))
    assert_equal_to_library(bpe.load_vocabulary(path), Tokenizer.from_file(path), words)


def test_merge_rounds_are_bounded_for_long_words(vocabulary, monkeypatch):
    calls, original_find = [], bpe.find
    monkeypatch.setattr(
        bpe, "find", lambda *args: calls.append(1) or original_find(*args)
    )
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=200_000))
    vocabulary.encode(pa.array([word]))
    assert len(calls) < 300


def test_token_digests_match_library_on_sample_documents(
    spark, corpus_dir, sample_texts, library
):
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids, decoded = round_trip_with_library(library, text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), decoded.encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(token_digests(spark, corpus_dir)) == sort_rows(expected)


def test_handles_edge_case_rows(spark, vocabulary, library):
    docs_df = make_edge_case_documents(spark)
    encoded_df = bpe.encode(docs_df, vocabulary, keep=docs_df.columns)
    decoded_df = encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary))
    assert collect_sorted(
        decoded_df, "doc_id", "token_ids", "decoded", "`with.dot`"
    ) == sort_rows(
        (doc_id, *round_trip_with_library(library, text), "extra")
        for doc_id, text, *_ in make_edge_case_rows()
    )


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    ids_df = make_df(
        spark, [(None,), ([],), ([None, -1, 0, 10**6, 1],)], "ids ARRAY<INT>"
    )
    decoded_df = ids_df.select(bpe.decode("ids", vocabulary).alias("text"))
    assert collect_sorted(decoded_df) == [("",), ("",), ('! "',)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).collect() == []


def test_whitespace_preserving_vocabulary_round_trips_losslessly(sample_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = bpe.load_vocabulary(path)
    texts = [
        "",
        *list(sample_texts.values())[:100],
        *map("".join, product(EDGE_CASE_FRAGMENTS, repeat=2)),
    ]
    assert_equal_to_library(vocabulary, Tokenizer.from_file(path), texts)
    assert vocabulary.decode(vocabulary.encode(pa.array(texts))).to_pylist() == texts


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "other.json").write_text('{"model": {"type": "Unigram"}}')
    with pytest.raises(ValueError, match="supported kind"):
        bpe.load_vocabulary(str(tmp_path / "other.json"))
