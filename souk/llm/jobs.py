"""Corpus jobs over a folder of Parquet tables: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from souk.llm.decontaminate import find_leaks
from souk.llm.exact_dedup import mark_exact_copies
from souk.llm.filter_audit import audit_filters
from souk.llm.language import predict_language
from souk.llm.line_dedup import drop_repeated_lines
from souk.llm.near_dedup import near_duplicate_classes
from souk.llm.packing import pack_documents
from souk.llm.personal_data import personal_data_spans
from souk.llm.quality import score_quality
from souk.llm.toxicity import score_toxicity
from souk.llm.warc import read_archives, write_archives
from souk.sources.tables import new_scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the whole text of another, and which of them stays."""
    return mark_exact_copies(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, learnt from the labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxic content of every document, learnt from the labelled ones."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_language(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of all documents, for the tokenizer file in ``$TOKENIZER_DIR``."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document already has."""
    return drop_repeated_lines(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold, as read back from them."""
    target = new_scratch_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), target)
    return read_archives(spark, target).drop("payload")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and network addresses, card and phone numbers and the like."""
    return personal_data_spans(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five corpus filters removes per source, for every order they could run in."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
