import random
import zlib

import pytest
from pyspark.sql import functions as F

from souk.llm.language import LanguageSettings, predict_language
from souk.llm.quality import score_quality
from souk.llm.toxicity import score_toxicity

# Made-up words and labels: the texts only need a pattern that can be learnt.
WORDS = [a + b for a in ("lo", "mi", "ta", "re", "su") for b in ("na", "del", "vor", "ki", "sha", "pun")]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def texts(rng, n, spoil=lambda word: word):
    return [" ".join(spoil(rng.choice(WORDS)) for _ in range(rng.randint(20, 60))) for _ in range(n)]


ODD = [(9001, None), (9002, ""), (9003, "  \n "), (9004, "12 34 %"), (None, "lona midel"), (9005, "x" * 50000)]


def check_scores(df, rows, truth, least):
    out = df.collect()
    assert sorted((r.doc_id for r in out), key=str) == sorted((r[0] for r in rows), key=str)
    assert all(0.0 <= r.score <= 1.0 for r in out)
    assert all(r.held_out == held_out(r.doc_id) for r in out if r.doc_id is not None)
    judged = [r.predicted == truth[r.doc_id] for r in out if r.doc_id in truth and r.held_out]
    assert sum(judged) >= least * len(judged)


def test_quality_on_held_out_rows(spark, documents):
    rng = random.Random(1)
    good, junk = texts(rng, 160), texts(rng, 80, lambda w: w + "%%%")
    rows = [(i, t) for i, t in enumerate(good + junk)]
    truth = {i: int(i < len(good)) for i, _ in rows}
    labels = spark.createDataFrame([*truth.items(), (5000, None), (None, 1)], "doc_id long, quality int")
    df = documents(rows + ODD + ODD[:2], score=F.lit("clash"), label=F.lit(0))
    check_scores(score_quality(df, labels), rows + ODD + ODD[:2], truth, 0.95)


def test_toxicity_on_held_out_rows(spark, documents):
    rng = random.Random(2)
    clean, bad = texts(rng, 240), [t + " " + rng.choice(["grumbol", "grumbix"]) for t in texts(rng, 80)]
    rows = [(i, t) for i, t in enumerate(clean + bad)]
    truth = {i: int(i >= len(clean)) for i, _ in rows}
    labels = spark.createDataFrame([*truth.items(), (5000, None)], "doc_id long, toxic int")
    check_scores(score_toxicity(documents(rows + ODD), labels), rows + ODD, truth, 0.95)


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_nothing_to_learn_from(spark, documents, score, label):
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    assert score(documents([]), labels).count() == 0
    assert all(0 <= r.score <= 1 for r in score(documents(ODD), labels).collect())


def test_language_on_held_out_rows(documents):
    rng = random.Random(3)
    rows = [(i, t, "aa") for i, t in enumerate(texts(rng, 60))]
    rows += [(100 + i, t, "bb") for i, t in enumerate(texts(rng, 60, lambda w: w[::-1] + "ö"))]
    rows += [(300, "naloö kivorö", None)]
    odd = [r for r in ODD if r[0] != 9005]
    out = {r.doc_id: r for r in predict_language(documents(rows + odd, term=F.lit(1))).collect()}
    assert len(out) == len(rows) + len(odd)
    assert all(out[i].lang_pred == lang for i, _, lang in rows if lang)
    assert all(out[i].lang_pred == "und" for i in (9001, 9002, 9003, 9004))
    assert predict_language(documents([(1, "word", None)])).first().lang_pred == "und"


def test_language_needs_letters(documents):
    rows = [(i, t, "aa") for i, t in enumerate(texts(random.Random(4), 20))]
    odd = [(100, "½ ²", None), (101, "lona² ½", None), (102, "_ 7 ३", None)]
    out = {r.doc_id: r.lang_pred for r in predict_language(documents(rows + odd)).collect()}
    assert [out[i] for i in (100, 101, 102)] == ["und", "aa", "und"]


def test_rare_language_is_learnt_from_a_small_sample(documents):
    rng = random.Random(5)
    rows = [(i, t, "aa") for i, t in enumerate(texts(rng, 900))]
    rows += [(1000 + i, t, "bb") for i, t in enumerate(texts(rng, 12, lambda w: w[::-1] + "ö"))]
    found = predict_language(documents(rows), LanguageSettings(sample=15, terms=40)).collect()
    assert all(r.lang_pred == ("bb" if r.doc_id >= 1000 else "aa") for r in found)
