"""Anchor-based detection and redaction of PII and credentials.

A single Aho-Corasick pass finds all anchors: at-signs, digits, URL schemes and keywords such as
"password". A small parser for each kind of PII then expands its anchor into a candidate span, which
is validated. Within a kind, candidates are matched leftmost first and never overlap. If a candidate
fails validation, its substrings are not retried.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import column, map_texts

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"

# A parser takes the text, the anchor's start and end offsets, and the first unconsumed offset.
Parser = Callable[[str, int, int, int], tuple[int, int] | None]


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class PiiRule:
    """The anchors, parser and validator for one kind of PII."""

    kind: str
    anchors: Sequence[str]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


def _around_anchor_parser(prefix_chars: str, pattern: str) -> Parser:
    """Build a parser for one or more ``prefix_chars`` followed by ``pattern`` at the anchor."""
    allowed_chars = frozenset(prefix_chars)
    regex = re.compile(pattern)

    def parse(
        text: str, anchor_start: int, _end: int, min_start: int
    ) -> tuple[int, int] | None:
        start = anchor_start
        while start > min_start and text[start - 1] in allowed_chars:
            start -= 1
        match = start < anchor_start and regex.match(text, anchor_start)
        return (start, match.end()) if match else None

    return parse


def _from_anchor_parser(pattern: str) -> Parser:
    """Build a parser that matches ``pattern`` from the start of the anchor."""
    regex = re.compile(pattern)
    return (
        lambda text, start, _end, _min_start: (match := regex.match(text, start))
        and match.span()
    )


def _after_anchor_parser(separator: str, value: str) -> Parser:
    """Build a parser that skips ``separator`` after the anchor and captures ``value``."""
    regex = re.compile(f"{separator}({value})")
    return lambda text, _start, end, _min_start: (
        match := regex.match(text, end)
    ) and match.span(1)


def _case_variants(*keywords: str) -> list[str]:
    return sorted(
        {
            variant
            for kw in keywords
            for variant in (kw, kw.lower(), kw.title(), kw.upper())
        }
    )


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = _extract_digits(number)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (doubled_sum + sum(digits[::-2])) % 10 == 0


def _is_phone(number: str) -> bool:
    return 8 <= len(_extract_digits(number)) <= 15


def _is_iban(account: str) -> bool:
    chars = account.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in chars[4:] + chars[:4])
    return 15 <= len(chars) <= 34 and int(number) % 97 == 1


def _is_non_alpha(value: str) -> bool:
    return not value.isalpha()


# PII patterns, plus the keywords and prefixes that identify accounts and credentials.
RULES = (
    PiiRule(
        "email",
        ["@"],
        _around_anchor_parser(
            _EMAIL_LOCAL_CHARS, r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
    ),
    PiiRule(
        "ip",
        [f".{digit}" for digit in string.digits],
        _around_anchor_parser(string.digits, r"(?:\.[0-9]++){3}"),
        _has_valid_octets,
    ),
    PiiRule(
        "card", string.digits, _from_anchor_parser(r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    PiiRule(
        "phone",
        [f"+{digit}" for digit in string.digits],
        _from_anchor_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
    ),
    PiiRule("login", ["://"], _after_anchor_parser("", r"[^\s/:@]++:[^\s/@]++(?=@)")),
    PiiRule(
        "tel",
        _case_variants("tel:", "fax:", "phone:"),
        _after_anchor_parser(" ?", r"[(0-9][ ().0-9-]+[0-9]"),
        _is_phone,
    ),
    PiiRule(
        "iban",
        _case_variants("iban", "account"),
        _after_anchor_parser(
            r"[ :#]{1,3}",
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ),
        _is_iban,
    ),
    PiiRule(
        "ssn",
        _case_variants("ssn", "social security number"),
        _after_anchor_parser(
            r"[ :#]{1,3}", r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b"
        ),
    ),
    PiiRule(
        "secret",
        _case_variants(
            "token",
            "secret",
            "password",
            "passwd",
            "apiKey",
            "api_key",
            "api-key",
            "_key",
        ),
        _after_anchor_parser(r"""["']? ?[:=] ?["']?""", r"[A-Za-z0-9_+/=-]{8,}+"),
        _is_non_alpha,
    ),
    PiiRule(
        "secret",
        ["AKIA", "ghp_", "xoxb-", "sk_live_", "sk-"],
        _from_anchor_parser(r"(?<![A-Za-z0-9])[A-Za-z0-9_-]{20,}+"),
        lambda key: key.isupper() or bool(_extract_digits(key)),
    ),
    PiiRule(
        "embedded_card",
        string.digits,
        _from_anchor_parser(r"[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])|[0-9]++"),
        _is_card,
    ),
    PiiRule(
        "embedded_phone",
        [f"+{digit}" for digit in string.digits],
        _from_anchor_parser(r"\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?![0-9])"),
    ),
)
# Adjacent numbers parse as one candidate and fail validation. These kinds report the valid parts.
_EMBEDDED_KINDS = {"embedded_card": "card", "embedded_phone": "phone"}
KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))


class PiiScanner:
    """Matches all PII rules in a single pass over a text."""

    def __init__(self) -> None:
        rules_by_anchor = defaultdict(list)
        for rule in RULES:
            for anchor in rule.anchors:
                rules_by_anchor[anchor].append(rule)
        self._automaton = ahocorasick.Automaton()
        for anchor, rules in rules_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), rules))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return all matches, sorted in ``KINDS`` order and then by start offset."""
        min_starts = dict.fromkeys(KINDS, 0)
        spans = []
        for last_index, (length, rules) in self._automaton.iter(text):
            anchor_start = last_index + 1 - length
            for rule in rules:
                if anchor_start < min_starts[rule.kind]:
                    continue
                if bounds := rule.parse(
                    text, anchor_start, last_index + 1, min_starts[rule.kind]
                ):
                    start, min_starts[rule.kind] = bounds
                    if rule.is_valid(text[start : min_starts[rule.kind]]):
                        spans.append(Span(rule.kind, *bounds))
        starts = {(kind, start) for kind, start, _ in spans}
        spans = [
            span
            for span in spans
            if (_EMBEDDED_KINDS.get(span.kind), span.start) not in starts
        ]
        return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_pii(
    docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each input row's ``keep`` columns and the PII ``spans`` found in its full text.

    Spans of different kinds may overlap. Null or empty text has no spans.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [list(map(PiiScanner().spans, texts.to_pylist()))]

    return map_texts(docs, [text], keep, f"spans {SPANS_TYPE}", scan_batch)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each PII match with a placeholder for its kind, such as ``<EMAIL>``.

    All rows and columns are preserved. Overlapping matches are merged and use the first match's
    placeholder. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> list[list]:
        scanner = PiiScanner()
        return [
            [
                _mask_spans(doc_text, scanner.spans(doc_text))
                for doc_text in texts.to_pylist()
            ]
        ]

    null_flag_col = "_" + max(docs.columns, key=len)
    flagged = docs.withColumn(null_flag_col, column(text).isNull())
    masked = map_texts(
        flagged, [text], flagged.columns, f"`{text}` STRING", redact_batch
    )
    nulls_restored = masked.withColumn(
        text, F.when(~column(null_flag_col), column(text))
    )
    return nulls_restored.select(*map(column, docs.columns))
