import random

from pyspark.sql import functions as F

from souk.llm.periodic_runs import find_runs, periodic_runs, without_repeats


def brute_force(words):
    """Every maximal stretch for every period, by comparing word by word."""
    n, found = len(words), []
    for period in range(1, n // 2 + 1):
        start = None
        for i in range(n - period + 1):
            same = i < n - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                stretch = words[start : start + length]
                smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
                if length >= max(12, 2 * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def odd_texts():
    rng = random.Random(7)
    for size in (0, 1, 11, 12, 13, 40, 90, 200):
        for letters in ("a", "ab", "abc", "abcdefghijklmnop"):
            yield [c.encode() for c in rng.choices(letters, k=size)]
    for _ in range(60):
        unit = rng.choices("abcdefgh", k=rng.randint(1, 40))
        text = rng.choices("abc", k=rng.randint(0, 9)) + unit * rng.randint(2, 6) + unit[: rng.randint(0, 5)]
        text += rng.choices("ab", k=rng.randint(0, 30)) + ["a"] * rng.randint(0, 30)
        yield [c.encode() for c in text]
    block = ["a"] * 25 + ["b"]
    yield [c.encode() for c in block * 4 + ["c"] + block * 3]


def test_runs_match_brute_force_also_when_texts_share_a_block():
    texts = list(odd_texts())
    expected = [brute_force(words) for words in texts]
    assert find_runs(texts) == expected
    assert [find_runs([words])[0] for words in texts] == expected
    assert sum(map(len, expected)) > 100


def test_long_uniform_text_is_one_run():
    assert find_runs([[b"x"] * 300_000]) == [[(0, 300_000, 1)]]


def test_each_run_keeps_its_first_period():
    words = b"so it goes on and on".split() * 3
    assert without_repeats(words, find_runs([words])[0]) == b"so it goes on and on".split()


def test_odd_rows_and_clashing_columns(documents):
    said = " ".join(["yes"] * 12)
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, said), (4, said), (4, said), (5, "é é " * 12)]
    df = documents(rows, runs=F.lit(1), collapsed=F.lit("x"), n_words=F.lit(0))
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(df).collect()), key=repr)
    run = [(0, 12, 1)]
    assert got == sorted(
        [(1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (None, 12, run, "yes"), (4, 12, run, "yes"),
         (4, 12, run, "yes"), (5, 12, run, "é é")],
        key=repr,
    )
    assert periodic_runs(documents([])).count() == 0
