"""Detect and mask personally identifiable information (PII).

A single Aho-Corasick pass finds all anchors in a text: at-signs, plus signs, digits, URL schemes
and keywords. Parsers run only at those positions. No shuffle is required.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from billsentry.llm import pii_parsers as parsers
from billsentry.llm.corpus import text_bytes
from billsentry.llm.workers import Batches, Columns, map_batches

# This order breaks ties between spans with the same start offset.
KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "login",
    "secret",
    "iban",
    "account",
    "address",
)

# Each entry is (PII kind, parser, lowercase anchors that trigger the parser).
_ANCHORS = (
    ("email", parsers.email, ["@"]),
    ("ip", parsers.ip_address, string.digits),
    ("card", parsers.card, string.digits),
    ("phone", parsers.phone, ["+"]),
    ("login", parsers.login, ["://"]),
    (
        "secret",
        parsers.assigned_secret,
        ["password", "passwd", "secret", "token", "api_key"],
    ),
    ("secret", parsers.prefixed_key, ["akia", "ghp_", "sk_live_", "xoxb-"]),
    ("iban", parsers.iban, string.digits),
    ("account", parsers.identifier, ["account", "acct", "routing", "passport", "ssn"]),
    (
        "address",
        parsers.street_address,
        [" street", " avenue", " road", " lane", " boulevard"],
    ),
)

_SPANS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by start, then by KINDS order.

    Spans of the same kind never overlap, but spans of different kinds may. Null or empty text has
    no spans. Duplicate rows and null ids are preserved. Empty input returns no rows.
    """
    return map_batches(
        docs.select("doc_id", text_bytes()), partial(_scan, False), _SPANS_SCHEMA
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Like ``find_personal_data``, but add ``text`` masked with placeholders such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null text becomes empty.
    """
    schema = f"{_SPANS_SCHEMA}, text string"
    return map_batches(
        docs.select("doc_id", text_bytes()), partial(_scan, True), schema
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    spans, resume_at = [], dict.fromkeys(KINDS, 0)
    # Lowercase only ASCII letters so that character offsets are preserved.
    for last_idx, (length, anchor_parsers) in _build_automaton().iter(
        text.encode().lower().decode()
    ):
        start = last_idx + 1 - length
        for kind, parse in anchor_parsers:
            if start >= resume_at[kind] and (
                result := parse(text, start, last_idx + 1, resume_at[kind])
            ):
                resume_at[kind] = result.end
                if result.valid:
                    spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _scan(with_text: bool, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        texts = [text.decode(errors="replace") for text in batch["text"].to_pylist()]
        spans = list(map(find_spans, texts))
        masked = {"text": list(map(_mask_spans, texts, spans))} if with_text else {}
        yield {"doc_id": batch["doc_id"], "spans": spans} | masked


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and its (kind, parser) pairs."""
    automaton = ahocorasick.Automaton()
    for kind, parse, anchors in _ANCHORS:
        for anchor in anchors:
            _, anchor_parsers = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*anchor_parsers, (kind, parse))))
    automaton.make_automaton()
    return automaton
