"""Input tables of a cohort: the manifest, the export lines and the reviewer logs.

Each table is one Parquet dataset under a folder, named after the table. Reading is
lazy; Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("sample_manifest", "variant_calls", "locus_exclusions", "gene_picks", "variant_picks")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class CohortTables:
    """Lazily read input tables of one cohort folder."""

    spark: SparkSession
    folder: str

    @property
    def manifest(self) -> DataFrame:
        return read_table(self.spark, self.folder, "sample_manifest")

    @property
    def calls(self) -> DataFrame:
        return read_table(self.spark, self.folder, "variant_calls")

    @property
    def exclusions(self) -> DataFrame:
        return read_table(self.spark, self.folder, "locus_exclusions")

    @property
    def gene_picks(self) -> DataFrame:
        return read_table(self.spark, self.folder, "gene_picks")

    @property
    def variant_picks(self) -> DataFrame:
        return read_table(self.spark, self.folder, "variant_picks")


def input_files(spark: SparkSession, folder: str, names: tuple[str, ...] = TABLE_NAMES) -> list[str]:
    """The files behind the named tables, each with its size and modification time."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            status = files.next()
            if status.getPath().getName().startswith(("_", ".")):
                continue  # write markers, no data
            entries.append(f"{name}|{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return sorted(entries)


def fingerprint(spark: SparkSession, folder: str, names: tuple[str, ...] = TABLE_NAMES) -> str:
    """A digest of the files behind the named tables: any rewrite of a table changes it."""
    return hashlib.sha1("\n".join(input_files(spark, folder, names)).encode()).hexdigest()[:16]
