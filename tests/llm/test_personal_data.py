import hashlib
import random
import re

from pyspark.sql import functions as F

from souk.llm.personal_data import BASE_KINDS, find_spans, passes_luhn, personal_data_spans

# All addresses and numbers here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def by_pattern(text):
    found = [(k, m.start(), m.end()) for k in BASE_KINDS for m in re.finditer(PATTERNS[k], text) if valid(k, m[0])]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def test_base_kinds_equal_plain_patterns():
    rng = random.Random(31)
    parts = ["a", "é", "@", "@", ".", "x.com", "-", " ", "+", "1", "25", "300", "4111 1111 1111 1111", "0", "(", ")",
             "jo@mail.example", "10.0.0.1", "+1 (555) 555-0100", "%", "\n", "4111111111111111", "٣", "://"]
    total = 0
    for _ in range(30000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        want = by_pattern(text)
        total += len(want)
        assert [s for s in find_spans(text) if s[0] in BASE_KINDS] == want, text
    assert total > 10000


def test_added_kinds():
    text = "see ftp://me:pw@host.example IBAN: GB82 WEST 1234 5698 7654 32, token = \"" + "ab12" * 10 + '"'
    assert [text[a:b] for k, a, b in find_spans(text) if k not in BASE_KINDS] == [
        "ftp://me:pw@host.example", "GB82 WEST 1234 5698 7654 32", "ab12" * 10]
    assert not find_spans("IBAN GB83 WEST 1234 5698 7654 32, a token of thanks")


def test_rows(documents):
    rows = [(1, "mail é jo@a.example"), (2, None), (3, ""), (None, "10.0.0.1"), (1, "mail é jo@a.example")]
    out = {(r.doc_id, r.spans, r.n_email, r.n_ip) for r in personal_data_spans(documents(rows, spans=F.lit(0))).collect()}
    assert out == {(1, "email:7:19", 1, 0), (2, "", 0, 0), (3, "", 0, 0), (None, "ip:0:8", 0, 1)}
    first = personal_data_spans(documents(rows[:1])).first()
    assert first.base_sha256 == hashlib.sha256(b"email:7:19").hexdigest()
    assert personal_data_spans(documents([])).count() == 0
