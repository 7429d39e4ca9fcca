"""Profile of delivered CSV files as they lie in the landing folders, before anything is ingested."""

from __future__ import annotations

from collections.abc import Sequence
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.plans.profiling import inferred_type
from souk.sources.csv_files import group_by_header, listed_on_driver, read_text_csv
from souk.sources.manifest import DatasetEntry, Manifest
from souk.sources.tables import children

PROFILE = (
    "table_name string, source_file string, total_rows bigint, duplicate_rows bigint, null_cells bigint, "
    "inferred_types array<string>"
)


def profile_files(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Size, duplicates, empty fields and types of each ``_source_file``, all files in one pass.

    Equal records of a file are counted before anything moves, and every figure follows from these
    counts. Empty text is a NULL like an empty field, and NULLs are equal.
    """
    names = [f"c{i}" for i in range(len(columns))]
    plain = rows.select("_source_file", *[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in zip(columns, names)])
    records = plain.groupBy("_source_file", *names).agg(F.count(F.lit(1)).alias("copies"))
    nulls = reduce(lambda a, b: a + b, [F.col(n).isNull().cast("int") for n in names])
    return records.groupBy("_source_file").agg(
        F.sum("copies").alias("total_rows"),
        F.sum(F.col("copies") - 1).alias("duplicate_rows"),
        F.sum(F.col("copies") * nulls).alias("null_cells"),
        F.array(*[inferred_type(n) for n in names]).alias("inferred_types"),
    )


def delivered_name(source_file: Column) -> Column:
    """A file's name as it was delivered; Spark reports it with the rows as part of a URI, where blanks
    and the like are escaped and a plus sign stands for itself."""
    return F.url_decode(F.replace(F.element_at(F.split(source_file, "/"), -1), F.lit("+"), F.lit("%2B")))


def profile_dataset_files(spark: SparkSession, manifest: Manifest, entry: DatasetEntry) -> list[DataFrame]:
    """Profiles of a dataset's files, one table for each header they come with."""
    folder = entry.landing_dir(manifest.landing_base_path)
    paths = [f"{folder}/{name}" for name in sorted(children(spark, folder)) if fnmatchcase(name, entry.file_pattern)]
    parts = []
    for columns, files in group_by_header(spark, paths, entry.delimiter).items():
        with listed_on_driver(spark, len(files)):
            rows = read_text_csv(spark, files, columns, entry.delimiter, True, entry.multiline)
        found = profile_files(rows, columns)
        # A file of nothing but its header has no rows to be grouped, yet is a delivered file.
        name = delivered_name(F.col("_source_file")).alias("file")
        landed = spark.createDataFrame([(p, p.rsplit("/", 1)[1]) for p in files], "source_file string, file string")
        empty = F.array_repeat(F.lit("string"), len(columns))
        parts.append(
            landed.join(found.select(name, *found.columns[1:]), "file", "left").select(
                F.lit(entry.bronze_table).alias("table_name"),
                "source_file",
                *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("total_rows", "duplicate_rows", "null_cells")],
                F.coalesce("inferred_types", empty).alias("inferred_types"),
            )
        )
    return parts


def profile_landing_files(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """One row for each landing file of the manifest's CSV datasets with a header line.

    ``table_name, source_file``; ``total_rows``, records without the header; ``duplicate_rows``,
    how many of them repeat another of the same file; ``null_cells``; and ``inferred_types``, what a
    reader would infer for each column from this file alone, in header order.
    """
    entries = [e for e in manifest.datasets if e.format == "csv" and e.has_header]
    parts = [part for entry in entries for part in profile_dataset_files(spark, manifest, entry)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], PROFILE)
