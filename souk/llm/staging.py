"""Intermediate tables under the session's shared checkpoint folder.

Iterative operators write each round's rows and read them back: that cuts the lineage, gives
the optimizer true sizes, and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from souk.sources.tables import new_scratch_folder, remove_own_folder


class Stages:
    """Tables written by one operator call; each can be dropped once a later one replaced it."""

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.purpose = purpose
        self._folders: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        folder = new_scratch_folder(self.spark, self.purpose)
        df.write.parquet(folder)
        table = self.spark.read.schema(df.schema).parquet(folder)
        self._folders[id(table)] = folder
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table that ``write`` of this very object made."""
        folder = self._folders.pop(id(table), None)
        if folder is not None:
            remove_own_folder(self.spark, folder)
