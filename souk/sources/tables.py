"""Parquet tables of one environment, laid out as ``<root>/<env>/<layer>/<name>``.

Environments (dev, prod, ...) never share a folder, so their tables, stream checkpoints and
audit logs stay apart. Writes report the rows they wrote through an ``Observation``, which
Spark fills while writing, so no second pass over the data is needed to count it.
"""

from __future__ import annotations

import os
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from souk.session import ensure_checkpoint_dir

# A file stream skips unseen files that are this much older than the newest one it has seen
# (a week unless set), so late deliveries would never load. The price is that a checkpoint
# remembers every file it has read: about a path's length each.
NEVER_TOO_OLD = "36500d"


def scratch_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to one under the warehouse if unset.

    The warehouse folder is where the cluster keeps managed tables, so it is shared by all
    executors, unlike a machine-local temporary folder.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return ensure_checkpoint_dir(spark, os.path.join(warehouse, "_souk_checkpoints"))


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = scratch_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


class TableStore:
    """Parquet tables of one environment under ``root``.

    Each overwrite goes to a new version folder of the table. Readers take the newest version
    that Spark has marked complete, so a write that fails midway leaves the old rows in place,
    and the new rows may be computed from the table they replace. With ``named`` every
    overwritten table can also be read by name, as ``<env>_<layer>.<table>``.
    """

    def __init__(self, spark: SparkSession, root: str, env: str = "dev", named: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.env = env
        self.named = named
        self._own_versions: dict[str, list[str]] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{self.env}/{layer}/{name}"

    def state_path(self, purpose: str, name: str) -> str:
        """Folder for load state (stream checkpoints) of one dataset in this environment."""
        return f"{self.root}/{self.env}/_state/{purpose}/{name}"

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder that holds the table's rows; None if no write of it was ever completed.

        Tables that are only appended to lie in the table's own folder.
        """
        table = self.path(layer, name)
        versions = _versions(self.spark, table)
        for version in reversed(versions):
            if path_exists(self.spark, f"{table}/{version}/_SUCCESS"):
                return f"{table}/{version}"
        return table if not versions and path_exists(self.spark, table) else None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str, merge_schema: bool = False) -> DataFrame:
        reader = self.spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(self.current_path(layer, name) or self.path(layer, name))

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        merge_schema: bool = False,
        partition_by: list[str] | None = None,
    ) -> int:
        """Replace a table in full and return the number of rows written.

        With ``merge_schema`` the existing table's columns survive: a column missing from
        ``df`` is written as a NULL of its old type, in its old position, and new columns
        follow. The version just replaced stays for those who still read it; older ones are
        removed if this store wrote them.
        """
        if merge_schema and self.exists(layer, name):
            df = align_to(df, self.read(layer, name))
        table = self.path(layer, name)
        latest = _versions(self.spark, table)[-1:]
        target = f"{table}/v{int(latest[0][1:]) + 1 if latest else 1:08d}"
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        own = self._own_versions.setdefault(table, [])
        own.append(target)
        if self.named:
            self.publish(layer, name)
        while len(own) > 2:
            remove_own_folder(self.spark, own.pop(0))
        return int(obs.get.get("rows", 0))

    def table_name(self, layer: str, name: str) -> str:
        return f"`{self.env}_{layer}`.`{name}`"

    def publish(self, layer: str, name: str) -> None:
        """Let the table's name stand for its present version."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.env}_{layer}`")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.table_name(layer, name)} AS "
            f"SELECT * FROM parquet.`{self.current_path(layer, name)}`"
        )

    def append(self, df: DataFrame, layer: str, name: str) -> int:
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
            self.current_path(layer, name) or self.path(layer, name)
        )
        return int(obs.get.get("rows", 0))


def log_rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A few rows for a log table. As an Arrow table they need no Python worker, unlike a list of rows."""
    return spark.createDataFrame(pa.table(dict(zip(schema.names, map(list, zip(*rows))))), schema)


def children(spark: SparkSession, path: str) -> dict[str, int]:
    """Names in a folder with their sizes (0 for a folder); none if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    return {status.getPath().getName(): status.getLen() for status in files.listStatus(folder)}


def _versions(spark: SparkSession, table: str) -> list[str]:
    """Names of a table's version folders, complete or not, oldest first."""
    return sorted(n for n in children(spark, table) if re.fullmatch(r"v\d{8}", n))


def align_to(df: DataFrame, existing: DataFrame) -> DataFrame:
    """``df`` with the existing table's columns first (typed NULL where missing), then its own."""
    have = set(df.columns)
    old = [
        F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
        for f in existing.schema.fields
    ]
    old_names = {f.name for f in existing.schema.fields}
    return df.select(*old, *[F.col(c) for c in df.columns if c not in old_names])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
    except AttributeError:
        try:
            spark.read.parquet(path).schema
            return True
        except AnalysisException:
            return False


def on_local_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies in a folder of the machine, mounted ones included, not in a remote store."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created in the same run (never a table path)."""
    sc = spark.sparkContext
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hpath, True)
