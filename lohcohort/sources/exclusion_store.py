"""A stored, append-only set of reviewer exclusion entries.

Entries are written in batches, one Parquet folder per batch id. An entry whose
``entry_id`` is already stored (in another batch) is ignored, and rewriting a batch
id replaces that batch, so replaying a batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.operators.review import merged_exclusions

ENTRY_COLUMNS = ["entry_id", "pair_id", "locus", "reviewer", "excluded_at"]


class ExclusionStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.entries_path = os.path.join(folder, "entries")
        self.merged_path = os.path.join(folder, "merged")

    def _stored_batches(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.entries_path)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        return sorted(n.split("=", 1)[1] for n in names if n.startswith("batch="))

    def applied(self, except_batch: str | None = None) -> DataFrame | None:
        """Stored entries, optionally leaving one batch out; None when nothing is stored."""
        batches = [b for b in self._stored_batches() if b != except_batch]
        if not batches:
            return None
        paths = [os.path.join(self.entries_path, f"batch={b}") for b in batches]
        return self.spark.read.option("basePath", self.entries_path).parquet(*paths).select(*ENTRY_COLUMNS)

    def append(self, entries: DataFrame, batch_id: str) -> DataFrame:
        """Store the entries of one batch not already stored; returns the merged set."""
        fresh = entries.select(*ENTRY_COLUMNS).dropDuplicates(["entry_id"])
        previous = self.applied(except_batch=batch_id)
        if previous is not None:
            fresh = fresh.join(previous.select("entry_id"), "entry_id", "left_anti")
        fresh.write.mode("overwrite").parquet(os.path.join(self.entries_path, f"batch={batch_id}"))
        return self.write_merged()

    def write_merged(self) -> DataFrame:
        """Rewrite and return the merged set: one row per pair and locus."""
        stored = self.applied()
        if stored is None:
            stored = self.spark.createDataFrame([], "entry_id bigint, pair_id string, locus string, "
                                                "reviewer string, excluded_at timestamp")
        merged = merged_exclusions(stored).select(
            "pair_id",
            "locus",
            "first_excluded_at",
            "last_excluded_at",
            F.col("n_entries").cast("long"),
            "reviewers",
        )
        merged.write.mode("overwrite").parquet(self.merged_path)
        return self.spark.read.parquet(self.merged_path)
