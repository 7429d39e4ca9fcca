"""Reading delivered CSV files as text, binding values to columns by header name.

Spark binds a given CSV schema to columns by position, so files whose header gained a
column or changed order would silently swap values. Here each file's header is read
first (one short line per file), files are grouped by header, each group is read with an
all-text schema built from its own header, and the groups are stacked by column name.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# RFC 4180 quoting: a quote inside a quoted value is doubled. Values keep their blanks.
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def parse_header(line: str, delimiter: str) -> tuple[str, ...]:
    line = line.lstrip("﻿").rstrip("\r\n")
    return tuple(next(csv.reader(io.StringIO(line), delimiter=delimiter, quotechar='"')))


def first_line_reader(spark: SparkSession) -> Callable[[str], str]:
    """Function that reads a file's first line through the Hadoop file system that holds it.

    Classes and settings are looked up once, as each look-up costs as much as opening a file.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path_of, buffered, decoded = jvm.org.apache.hadoop.fs.Path, jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader

    def read(path: str) -> str:
        hpath = path_of(path)
        reader = buffered(decoded(hpath.getFileSystem(conf).open(hpath), "UTF-8"))
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    return read


def read_first_line(spark: SparkSession, path: str) -> str:
    return first_line_reader(spark)(path)


def group_by_header(
    spark: SparkSession, paths: Iterable[str], delimiter: str, threads: int = 16
) -> dict[tuple[str, ...], list[str]]:
    """Files grouped by their header, groups in first-seen order of ``paths``.

    Only the first line of each file is read; the reads are independent storage calls, so
    they run on a small thread pool.
    """
    paths = list(paths)
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(paths)))) as pool:
        firsts = list(pool.map(first_line_reader(spark), paths))
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for p, line in zip(paths, firsts):
        groups[parse_header(line, delimiter)].append(p)
    return dict(groups)


def read_text_csv(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    delimiter: str = ",",
    has_header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read files sharing one header as all-text columns, with the file path of each row."""
    reader = (
        spark.read.schema(text_schema(columns))
        .options(**CSV_READ_OPTIONS)
        .option("header", str(has_header).lower())
        .option("sep", delimiter)
        .option("multiLine", str(multiline).lower())
    )
    df = reader.csv(list(paths))
    return df.withColumn("_source_file", F.col("_metadata.file_path"))


LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@contextmanager
def listed_on_driver(spark: SparkSession, paths: int):
    """Resolve an explicit list of file paths on the driver instead of with a Spark job.

    Spark lists more than a threshold of input paths with a parallel job, which suits
    folder trees; for a known list of files it only adds one task per file.
    """
    before = spark.conf.get(LISTING_THRESHOLD)
    spark.conf.set(LISTING_THRESHOLD, str(max(int(before), paths + 1)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_THRESHOLD, before)


def read_by_header(
    spark: SparkSession,
    groups: dict[tuple[str, ...], list[str]],
    delimiter: str = ",",
    multiline: bool = False,
) -> DataFrame | None:
    """Files grouped by header (see ``group_by_header``) stacked by column name."""
    parts = [
        read_text_csv(spark, files, header, delimiter, True, multiline) for header, files in groups.items()
    ]
    if not parts:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
