import os

from corpus_pipeline import STAGES, drop_exact_copies, drop_near_copies, run


def test_stages_only_drop_rows_and_pack_the_rest(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    left = docs
    for _, stage in STAGES[:-1]:
        left = stage(spark, left, small)
        assert left.columns == docs.columns
    kept = {r.doc_id for r in left.select("doc_id").collect()}
    assert 0 < len(kept) < docs.count()
    packed = run(spark, small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept


def test_copies_go_where_ids_are_missing_or_repeated(spark, documents, small):
    one, two, three = (" ".join(f"{name}{i}" for i in range(100)) for name in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two), (3, three), (4, three), (3, "a text of its own")]
    left = drop_exact_copies(spark, documents(rows), small)
    assert {(r.doc_id, r.text) for r in left.collect()} == {(1, one), (None, two), (4, three), (3, "a text of its own")}
    assert left.count() == 4
    near = [(5, one), (5, two), (6, one + " end"), (None, two + " end"), (None, three), (None, three + " end")]
    left = drop_near_copies(spark, documents(near), small)
    assert sorted(r.text[:2] for r in left.collect()) == ["a0", "b0", "c0"]
    assert {r.text for r in left.where("doc_id = 5").collect()} == {one, two}
