"""Personal data in texts by anchor expansion.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, schemes of
web addresses and words that announce an identifier. Around each anchor a small parser for its
kind expands to the boundaries and validates what it found, so nothing else of a text is
looked at twice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("login_url", "iban", "secret")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"[:#\s]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_SECRET = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?([A-Za-z0-9_\-]{20,})""")
_CUES = {"iban": "iban", "token": "secret", "secret": "secret", "password": "secret", "api_key": "secret"}


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign, kind in [("@", "email"), ("+", "phone"), ("://", "login_url"), *((d, "digit") for d in "0123456789")]:
        automaton.add_word(sign, (kind, len(sign)))
    for cue, kind in _CUES.items():
        for written in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(written, (kind, len(written)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then by kind.

    Matches of one kind do not overlap. A candidate that fails its check (a part of an address
    over 255, a card number without a valid check digit) is passed over as a whole.
    """
    spans, end_of = [], dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        end_of[kind] = end
        if valid:
            spans.append((kind, start, end))

    last_digit = -2
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            starts_run, last_digit = at != last_digit + 1, at
            if not starts_run:
                continue
            if at >= end_of["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m[0].split(".")))
            if at >= end_of["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "email":
            start = at
            while start > end_of["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "phone":
            if at >= end_of["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "login_url":
            start = at
            while start > end_of["login_url"] and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := _LOGIN.match(text, at)):
                take("login_url", start, m.end())
        elif (m := (_IBAN if anchor == "iban" else _SECRET).match(text, last + 1)) and m.start(1) >= end_of[anchor]:
            take(anchor, m.start(1), m.end(1), anchor == "secret" or _is_iban(m[1]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """Where each whole text holds personal data, one row per row of ``documents``.

    ``doc_id``; ``n_email, n_ip, n_card, n_phone``; ``base_sha256``, the digest of the spans of
    these four kinds; and ``spans``, all of them as ``kind:start:end`` by start, with web
    addresses that carry a login, bank accounts and secrets besides. NULL and empty texts have
    none. Repeated rows and rows without an id are reported like any other.
    """
    counts = [f"n_{kind}" for kind in BASE_KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t.as_py() or "") for t in batch.column(1)]
            base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
            columns = [batch.column(0)]
            columns += [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in BASE_KINDS]
            columns.append(pa.array([hashlib.sha256(_joined(s).encode()).hexdigest() for s in base], pa.string()))
            columns.append(pa.array([_joined(s) for s in found], pa.string()))
            yield pa.record_batch(columns, names=["doc_id", *counts, "base_sha256", "spans"])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
