"""From raw documents to packed training sequences, in stages that each read the one before.

Every stage but the last returns whole rows of ``documents``; what it rejects is gone for the
stages after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.decontaminate import holds_item
from souk.llm.exact_dedup import fold_ascii_case, mark_exact_copies
from souk.llm.jobs import tokenizer_file
from souk.llm.models import score_column
from souk.llm.near_dedup import near_duplicate_classes
from souk.llm.packing import pack_documents
from souk.llm.quality import QualitySettings, fit_quality
from souk.llm.staging import Stages


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    settings = QualitySettings()
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), settings)
    return docs.where(score_column(F.col("text"), model, spark) >= settings.threshold)


def without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs`` but for the keys in ``dropped``, merged at every size since both grow."""
    return docs.join(dropped.select(key).hint("merge"), key, "left_anti").drop(key)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, also where ids are missing or repeated."""
    # A missing id is left out of the key, so that such rows match too.
    key = F.concat_ws(":", "doc_id", "text_sha256").alias("key")
    digest = F.sha2(fold_ascii_case(F.col("text")), 256).alias("text_sha256")
    rows = docs.select(digest, F.struct(*docs.columns).alias("row"), "doc_id").select(key, "row")
    single = rows.groupBy("key").agg(F.min("row").alias("row")).select("key", "row.*")
    return without(single, mark_exact_copies(docs).where("NOT kept").select(key), "key")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Texts are told apart by a hash of their own, since ids can be missing or repeated.
    """
    keyed = docs.withColumn("key", F.xxhash64("text"))
    classes = near_duplicate_classes(keyed.select(F.col("key").alias("doc_id"), "text")).distinct()
    named = keyed.select("key", "doc_id").join(classes.withColumnRenamed("doc_id", "key").hint("merge"), "key")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = named.groupBy("class_id").agg(F.min(rank)["key"].alias("first_key"))
    return without(keyed, named.join(first.hint("merge"), "class_id").where("key <> first_key"), "key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return docs.where(~holds_item(F.col("text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each token of the remaining documents lies in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is stored and read back."""
    stages = Stages(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, stages.write(stage(spark, docs, sf_dir))
        stages.drop(before)
    return docs
