import random

from pyspark.sql import functions as F

from souk.llm.fingerprints import Fingerprint, fingerprint, fingerprint_after_edit, likeness


def prose(seed, words=400):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(900)}" for _ in range(40)) for _ in range(words // 40)]


def test_equal_exactly_when_the_paragraphs_are():
    paragraphs = prose(1) + ["", "a", "a"]
    shuffled = random.Random(2).sample(paragraphs, len(paragraphs))
    one = str(Fingerprint.of("\n".join(paragraphs)))
    assert one == str(Fingerprint.of("\n".join(shuffled)))
    others = [paragraphs[:-1], paragraphs[:-1] + ["A"], paragraphs + [""], ["\n".join(paragraphs).replace("\n", " ")]]
    assert len({one, *(str(Fingerprint.of("\n".join(p))) for p in others)}) == 5


def test_edits_follow_without_the_rest_of_the_text(spark):
    old, new = prose(3), prose(4)
    rows = [
        ("\n".join(old), old[2], "\n".join(new[:2]), "\n".join(old[:2] + old[3:] + new[:2])),
        ("x", None, "y", "y\nx"),
        ("x\n", "", None, "x"),
        ("x\nx", "x", "", "\nx"),
    ]
    df = spark.createDataFrame(rows, "old string, removed string, added string, expected string")
    edited = fingerprint_after_edit(fingerprint(F.col("old")), F.col("removed"), F.col("added"))
    assert df.where(edited == fingerprint(F.col("expected"))).count() == len(rows)


def test_likeness_follows_the_shared_part(spark):
    one, other = prose(5, 2000), prose(6, 2000)
    for share in (0, 10, 25, 40, 50):
        df = spark.createDataFrame([("\n".join(one), "\n".join(one[:share] + other[share:]))], "a string, b string")
        value = df.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()[0]
        assert abs(value - share / 50) < 0.25
    assert value == 1.0


def test_odd_texts(spark):
    rows = [(None,), ("",), (" ",), ("\n",), ("é\u0000",), ("x " * 300_000,)]
    prints = spark.createDataFrame(rows, "text string").select("text", fingerprint(F.col("text")).alias("f"))
    values = [r.f for r in prints.collect()]
    assert values[0] == values[1] and len(set(values)) == 5
    alike = prints.select(likeness("f", "f").alias("same"), likeness(F.col("f"), F.lit(None).cast("string")).alias("none"))
    assert {tuple(r) for r in alike.collect()} == {(1.0, None)}
    assert prints.where("false").count() == 0
