import hashlib
import random

from pyspark.sql import functions as F

from souk.llm.exact_dedup import mark_exact_copies


def fold(text):
    return (text or "").encode().lower()


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(fold(text), []).append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[fold(text)]
        known = [i for i in ids if i is not None]
        keep = max(known) if known else None
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(fold(text)).hexdigest()))
    return sorted(out, key=repr)


def result(df):
    return sorted((tuple(r) for r in mark_exact_copies(df).collect()), key=repr)


def test_matches_brute_force(documents):
    rng = random.Random(5)
    base = ["", "a", "É accent", "é accent", "x" * 64, "x" * 65, "y" * 3000, "y" * 2999 + "z", "ß" * 40000]
    rows = [(i, rng.choice([t, t.upper() if t.isascii() else t])) for i, t in enumerate(rng.choices(base, k=60))]
    rows += [(100, None), (None, "a"), (101, "only one"), (102, "a\u0000b"), (102, "a\u0000b")]
    assert result(documents(rows)) == brute_force(rows)


def test_extra_columns_do_not_clash(documents):
    rows = [(1, "Same"), (2, "same"), (3, "other")]
    df = documents(rows, part=F.lit(1), digit=F.lit("x"), keep_id=F.lit(9), rest=F.lit(None))
    assert result(df) == brute_force(rows)


def test_empty_table(documents):
    assert result(documents([])) == []
