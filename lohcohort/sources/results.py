"""Storing and reloading result tables as Parquet under one folder.

Every write makes a new version of the tables and publishes it once all of them are
complete; readers get the newest published version. So a run replaces what an earlier one
wrote, whichever process that was, and a run that stops halfway changes nothing that is
read. No files of other runs are removed: superseded versions stay until the owner of the
folder clears them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.session import path_exists, write_table

RESULT_TABLES = ("paired", "candidates", "analyzed")


def new_version(folder: str) -> str:
    """A folder for the next version of the tables of ``folder``."""
    return os.path.join(folder, "versions", uuid.uuid4().hex)


def newest_version(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and name of the newest published version; 0 and None before the first."""
    marks = os.path.join(folder, "published")
    if not path_exists(spark, marks):
        return 0, None
    number, name = spark.read.schema("number long, name string").parquet(marks).agg(F.max(F.struct("number", "name"))).first()[0] or (0, None)
    return number, name


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version (see :func:`new_version`) the one that is read."""
    folder, name = os.path.dirname(os.path.dirname(version)), os.path.basename(version)
    number = newest_version(spark, folder)[0] + 1
    mark = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(name).alias("name"))
    mark.write.mode("append").parquet(os.path.join(folder, "published"))


def write_results(results: dict[str, DataFrame], folder: str) -> None:
    """Replace the tables of ``folder`` by those of ``results``, all at once."""
    version = new_version(folder)
    written = [write_table(df, os.path.join(version, name)) for name, df in results.items()]
    publish(written[0].sparkSession, version)


def read_results(spark: SparkSession, folder: str, names: tuple[str, ...] = RESULT_TABLES) -> dict[str, DataFrame]:
    """The newest complete tables of ``folder`` by name."""
    version = newest_version(spark, folder)[1]
    if version is None:
        raise FileNotFoundError(f"{folder} holds no complete results")
    return {name: spark.read.parquet(os.path.join(folder, "versions", version, name)) for name in names}
