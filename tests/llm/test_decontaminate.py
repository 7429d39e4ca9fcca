import random

from pyspark.sql import functions as F

from souk.llm.decontaminate import find_leaks, holds_item
from souk.llm.words import words_of


def shingles(text):
    words = words_of(text)
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_matches_brute_force(spark, documents):
    rng = random.Random(12)
    draw = lambda n: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    items = [(i, draw(rng.choice([5, 7, 12, 30, 60, 100]))) for i in range(40)]
    items += [(90, None), (91, ""), (92, "tiny item"), (93, items[0][1]), (94, "...")]
    rows = []
    for i in range(120):
        words = draw(rng.choice([3, 40, 900])).split()
        for _ in range(rng.choice([0, 1, 1, 2])):
            part = rng.choice(items[:40])[1].split()
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                part[rng.randrange(len(part))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() + "," for w in part]
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, ""), (502, "Tiny: item!"), (503, "a tiny item more here"), (None, items[3][1])]
    want = sorted(
        ((d, i) for d, t in rows for i, x in items
         if shingles(x) and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))), key=str)
    assert len(want) > 40
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = documents(rows, item_id=F.lit("clash"))
    assert sorted(((r.doc_id, r.item_id) for r in find_leaks(df, benchmark).collect()), key=str) == want
    flagged = df.where(holds_item(F.col("text"), benchmark)).select("doc_id").collect()
    assert {r.doc_id for r in flagged} == {d for d, _ in want}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents([(1, "a b c d e f")]), none).count() == 0
    assert find_leaks(documents([]), none).count() == 0
