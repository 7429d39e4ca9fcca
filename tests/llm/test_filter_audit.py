import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from souk.llm.filter_audit import audit_filters
from souk.llm.staging import Stages
from souk.llm.term_matrix import term_matrix, unpacked

LABELS = "doc_id long, quality int, toxic int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows):
    for doc_id, text, part in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(None not in (i, doc_id) and i < doc_id and (t or "") == text for i, t, _ in rows),
        }
        yield doc_id, part or "", {name for name, failed in fails.items() if failed}


def brute_force(rows, labels):
    result, shapley = {}, defaultdict(int)
    parts = {part or "" for _, _, part in rows}
    for order in map("".join, permutations("ABCDE")):
        for part in parts:
            left = [(i, fails) for i, p, fails in failures(rows) if p == part]
            everything = list(left)
            for step, name in enumerate(order, 1):
                gone = [(i, fails) for i, fails in left if name in fails]
                redundant = sum(name in fails for _, fails in everything) - len(gone)
                left = [(i, fails) for i, fails in left if name not in fails]
                alone = sum(fails == {name} for _, fails in everything)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1))
                result[part, order, step] = [len(left), len(gone), redundant, alone, good, toxic]
                shapley[part, name] += len(gone)
    return sorted((*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in result.items())


def sample_rows():
    varied = " ".join(f"w{i}" for i in range(260))
    repeated = "to be or not " * 60
    texts = [varied, repeated, varied + " #", "SHOUTED " * 3, None, "", varied, "few words", repeated, "é" * 60 + "AB",
             varied.replace(" ", "\u00a0"), varied.replace(" ", "\x0b"), "x " * 199 + "y"]
    rows = [(i, text, ["a", "b", None][i % 3]) for i, text in enumerate(texts * 2)]
    return rows + [(None, varied, "a"), (None, "", "a"), (3, "SHOUTED " * 3, "b"), (3, "SHOUTED " * 3, "b")]


def test_matches_brute_force(spark):
    rows = sample_rows()
    labels = {0: (1, 0), 2: (1, 1), 3: (0, 1), 6: (1, None), 14: (None, 1)}
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    df = df.withColumn("part", F.lit("x")).withColumn("fails", F.lit(1)).withColumn("words", F.lit(2))
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (0, 0, 0)], LABELS)
    assert sorted(map(tuple, audit_filters(df, marks).collect())) == brute_force(rows, labels)


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(df, spark.createDataFrame([], LABELS)).count() == 0


def test_matrix_columns_stand_for_the_same_word_in_every_shard(spark):
    texts = {i: " ".join(f"w{(i * j) % 31}" for j in range(i)) for i in range(40)}
    df = spark.createDataFrame(list(texts.items()), "id long, text string").repartition(5)
    shards = term_matrix(df.select("text", F.struct("id").alias("document")), Stages(spark, "test")).collect()
    assert len(shards) > 1
    words, columns = defaultdict(Counter), defaultdict(Counter)
    for shard in shards:
        ends, entries, counts = (unpacked(shard[name]).tolist() for name in ("row_ends", "columns", "counts"))
        for document, start, end in zip(shard.documents, ends, ends[1:]):
            for word, count in Counter(texts[document.id].split()).items():
                words[word][document.id] = count
            for column, count in zip(entries[start:end], counts[start:end]):
                columns[column][document.id] = count
    assert len(columns) == len(words)
    assert sorted(map(sorted, (c.items() for c in columns.values()))) == sorted(map(sorted, (c.items() for c in words.values())))
