"""Vectorized byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Text is processed in chunks of a few megabytes, and each distinct word in a chunk is encoded once.
The words' symbols are stored in one flat array. Each merge round looks up the rank of every new
pair by binary search over the sorted pair keys, merges each word's lowest-ranked pair, and removes
fully merged words from the working set.

A very long word would need one round per distinct rank. However, a pair with the lowest rank within
the maximum token length on either side is always merged before another merge can consume its
symbols. All such local minima are therefore merged in the same round, so the number of rounds
doesn't grow with word length.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from itertools import count, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from sluiceway.llm.batches import map_texts
from sluiceway.llm.hashing import find
from sluiceway.llm.ragged import RaggedArray, lengths_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Larger chunks have a higher share of duplicate words, which are only encoded once.
_CHUNK_BYTES = 3 << 20
_PIECES_PER_BATCH = 16_384
# Printable Latin characters, which are stable across Unicode versions and unchanged by NFC.
_LATIN_WORD = "^[!-~¡-ɏ]*$"
# Pre-tokenization pattern for byte-level vocabularies without an end-of-word suffix.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Vocabulary:
    """A byte-level BPE model that preserves case and whitespace, so decoding is lossless."""

    def __init__(self, spec: dict) -> None:
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        token_to_id = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self._special).items()
        }
        self._tokens = self._spell(
            [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
        )
        self._of_byte = np.array(
            [token_to_id[char] for char in _bytes_to_unicode()], np.int32
        )
        self._of_last_byte = np.array(
            [token_to_id[char + word_suffix] for char in _bytes_to_unicode()], np.int32
        )

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merges = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            np.int32,
        )
        left, right, self._merged = merges.reshape(-1, 3).T
        self._no_merge = len(pairs)
        sort_order = np.argsort(self._pair_key(left, right))
        self._pair_keys = self._pair_key(left, right)[sort_order]
        self._pair_ranks = np.append(sort_order, self._no_merge).astype(np.int32)
        self._reach = _max_merge_span(pairs)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        words = self._words(texts)
        special_tokens = pa.array(list(self._special), words.values.type)
        unique_words = pc.unique(words.values)
        regular_words = unique_words.filter(
            pc.invert(pc.is_in(unique_words, special_tokens))
        )
        encoded = self._encode_words(regular_words)
        ids_by_word = RaggedArray(
            np.append(encoded.values, np.array(list(self._special.values()), np.int32)),
            lengths_to_offsets(
                np.append(encoded.lengths, np.ones(len(special_tokens), np.int64))
            ),
        )
        word_indices = pc.index_in(
            words.values, pa.concat_arrays([regular_words, special_tokens])
        )
        ids = ids_by_word.take(word_indices.to_numpy()).joined(words.offsets.to_numpy())
        return pa.ListArray.from_arrays(ids.offsets, ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text.

        Null and unknown IDs are skipped, and a null list decodes to an empty string.
        """
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        input_ids = RaggedArray(
            ids.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )
        valid_ids = input_ids.where(
            (input_ids.values >= 0) & (input_ids.values < len(self._tokens))
        )
        return self._join(
            pa.ListArray.from_arrays(
                valid_ids.offsets, self._tokens.take(valid_ids.values)
            )
        )

    def _spell(self, tokens: list[str]) -> pa.Array:
        byte_decoder = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }
        token_bytes = (
            (
                token.encode()
                if token in self._special
                else token.translate(byte_decoder).encode("latin-1")
            )
            for token in tokens
        )
        return pa.array(token_bytes, pa.binary())

    def _join(self, token_lists: pa.ListArray) -> pa.Array:
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _words(self, texts: pa.Array) -> pa.ListArray:
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, self._special)) or '(?!)'})"
        )
        pretokenize = regex.compile(_PRETOKENIZE_PATTERN).findall
        words = [
            [
                word
                for part in special_pattern.split(text)
                for word in ([part] if part in self._special else pretokenize(part))
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.string()))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        batch_starts = range(0, len(words) or 1, _PIECES_PER_BATCH)
        encoded_batches = [
            self._merge(words.slice(start, _PIECES_PER_BATCH)) for start in batch_starts
        ]
        return RaggedArray(
            np.concatenate([batch.values for batch in encoded_batches]),
            lengths_to_offsets(
                np.concatenate([batch.lengths for batch in encoded_batches])
            ),
        )

    def _merge(self, pieces: pa.Array) -> RaggedArray:
        """Run BPE merge rounds on non-empty pieces until no mergeable pairs remain."""
        piece_bytes = RaggedArray.of_utf8(pieces)
        is_last = np.zeros(len(piece_bytes.values), bool)
        is_last[piece_bytes.offsets[1:] - 1] = True
        symbols = np.where(
            is_last,
            self._of_last_byte[piece_bytes.values],
            self._of_byte[piece_bytes.values],
        )
        byte_offsets = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), -1, np.int32)
        output_ids = np.full(len(symbols), -1, np.int32)
        while len(symbols):
            end_indices = np.flatnonzero(is_last)
            ranks[end_indices] = self._no_merge
            unranked_indices = np.flatnonzero(ranks < 0)
            keys = self._pair_key(
                symbols[unranked_indices], symbols[unranked_indices + 1]
            )
            ranks[unranked_indices] = self._pair_ranks[find(self._pair_keys, keys)]

            lengths = np.diff(end_indices, prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, end_indices - lengths + 1), lengths
            )
            is_active = min_ranks < self._no_merge
            output_ids[byte_offsets[~is_active]] = symbols[~is_active]

            if lengths.max() > 2 * self._reach:
                min_ranks = np.maximum(min_ranks, _sliding_min_rank(ranks, self._reach))
            is_candidate = (ranks == min_ranks) & (ranks < self._no_merge)
            merge_indices = _drop_overlapping_pairs(np.flatnonzero(is_candidate), ranks)
            symbols[merge_indices], is_last[merge_indices] = (
                self._merged[ranks[merge_indices]],
                is_last[merge_indices + 1],
            )
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            is_active[merge_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            byte_offsets = byte_offsets[active_indices]
            ranks = ranks[active_indices]
            is_last = is_last[active_indices]
        return RaggedArray(output_ids, piece_bytes.offsets).where(output_ids >= 0)

    def _pair_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self._tokens) + right


class EndOfWordVocabulary(Vocabulary):
    """A BPE model that lowercases, drops whitespace and adds an end-of-word suffix to each piece.

    Decoding returns the raw vocabulary tokens joined by spaces.
    """

    def __init__(self, spec: dict) -> None:
        super().__init__(spec)
        self._pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]

    def _spell(self, tokens: list[str]) -> pa.Array:
        return pa.array(tokens, pa.string())

    def _join(self, token_lists: pa.ListArray) -> pa.Array:
        return pc.binary_join(token_lists, " ")

    def _words(self, texts: pa.Array) -> pa.ListArray:
        for token in self._special:
            texts = pc.replace_substring(texts, token, f" {token} ")
        return pc.ascii_split_whitespace(texts)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        is_non_latin = ~np.asarray(pc.match_substring_regex(words, _LATIN_WORD))
        latin, non_latin = (
            words.filter(mask).to_pylist() for mask in (~is_non_latin, is_non_latin)
        )
        pieces = pa.array(self._split(latin, non_latin), pa.string())
        is_space = np.asarray(pc.equal(pieces, " "))
        dict_encoded = pieces.filter(~is_space).dictionary_encode()
        space_indices = np.flatnonzero(is_space)
        ids_by_piece = (
            super()
            ._encode_words(dict_encoded.dictionary)
            .take(dict_encoded.indices.to_numpy())
        )
        ids_by_word = ids_by_piece.joined(
            np.append(0, space_indices - np.arange(len(space_indices)))
        )
        restore_indices = (
            np.where(
                is_non_latin,
                len(latin) + np.cumsum(is_non_latin),
                np.cumsum(~is_non_latin),
            )
            - 1
        )
        return ids_by_word.take(restore_indices)

    def _split(self, latin: list[str], other: list[str]) -> list[str]:
        """Pre-tokenize words into pieces, with a space delimiter after each word's last piece.

        Merges never cross piece boundaries.
        """
        pieces = regex.findall(f" |{self._pattern}", " ".join([*latin, ""]).lower())
        # For non-Latin text, results depend on the Unicode tables the vocabulary was trained with.
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True)
        for word in other:
            splits = splitter.pre_tokenize_str(normalizer.normalize_str(word))
            pieces += [*(piece for piece, _ in splits), " "]
        return pieces


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer JSON file, defaulting to the end-of-word vocabulary in ``TOKENIZER_DIR``."""
    vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    spec = json.loads(vocab_path.read_text(encoding="utf-8"))

    def get_step_types(stage: str, sequence_key: str) -> list[str]:
        stage_spec = spec.get(stage)
        return (
            [step["type"] for step in stage_spec.get(sequence_key, [stage_spec])]
            if stage_spec
            else []
        )

    stages = {
        "normalizer": "normalizers",
        "pre_tokenizer": "pretokenizers",
        "decoder": "decoders",
    }
    match [spec["model"].get("type"), *starmap(get_step_types, stages.items())]:
        case ["BPE", ["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"], []]:
            return EndOfWordVocabulary(spec)
        case ["BPE", [], ["ByteLevel"], ["ByteLevel"]]:
            if not spec["pre_tokenizer"]["add_prefix_space"]:
                return Vocabulary(spec)
    raise ValueError(
        f"{vocab_path} is no byte-level BPE vocabulary of a supported kind"
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: Latin-1 if visible, otherwise U+0100 onward."""
    extra_code_points = count(256)
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(extra_code_points))
        for byte in range(256)
    ]


def _max_merge_span(pairs: Sequence[Sequence[str]]) -> float:
    """Return the maximum distance, in symbols, over which one merge can affect another.

    This is the maximum token length if every merge ranks after the merges that produce its parts,
    as in a trained vocabulary. Otherwise it is infinite.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(pairs)}
    if any(
        rank_by_token.get(part, -1) > rank
        for rank, pair in enumerate(pairs)
        for part in pair
    ):
        return math.inf
    return max(map(len, rank_by_token), default=1)


def _sliding_min_rank(ranks: np.ndarray, radius: float) -> np.ndarray:
    """Return the minimum rank in a sliding window of at least ``radius`` positions on each side."""
    min_ranks, step = ranks.copy(), 1
    while step <= radius:
        min_ranks[step:] = np.minimum(min_ranks[step:], min_ranks[:-step])
        min_ranks[:-step] = np.minimum(min_ranks[:-step], min_ranks[step:])
        step *= 2
    return min_ranks


def _drop_overlapping_pairs(places: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as "aaaa".

    A run is deferred until its first pair is a merge candidate, because another merge may still
    consume one of that pair's symbols.
    """
    run_starts = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[
        ((places - run_starts) % 2 == 0) & (ranks[run_starts - 1] != ranks[places])
    ]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's text, returning the ``keep`` columns and ``token_ids``.

    Null, empty or blank text produces no IDs. Special tokens in the text are mapped to their IDs,
    but none are added. No truncation or padding is applied.
    """
    return map_texts(
        docs,
        [text_col],
        keep,
        "token_ids ARRAY<INT>",
        lambda texts: [vocabulary.encode(texts)],
        _CHUNK_BYTES,
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ID arrays to text. See :meth:`Vocabulary.decode`."""

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return F.arrow_udf(decode_batch, "string")(token_ids)


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, packing the token IDs for training.

    Returns the ``keep`` columns, ``n_tokens``, ``packed_ids`` (little-endian 32-bit integers) and
    ``decoded``.
    """

    def encode_and_decode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        buffers = [4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")]
        packed_ids = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )
        return [ids.value_lengths(), packed_ids, vocabulary.decode(ids)]

    schema = "n_tokens BIGINT, packed_ids BINARY, decoded STRING"
    return map_texts(
        docs, [text_col], keep, schema, encode_and_decode_batch, _CHUNK_BYTES
    )
