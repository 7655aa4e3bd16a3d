"""Intermediate tables of multi-pass operators, kept in the session's shared folder.

Operators that read a derived table more than once write it as Parquet below
``spark.checkpoint.dir`` instead of recomputing it; every executor can read the files, so
a lost executor costs a rerun of its tasks only. ``drop`` removes a table as soon as no
later step reads it, ``release`` removes what results still read, once they are consumed.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from lohcohort.session import checkpoint_root

_kept: dict[int, tuple[DataFrame, str]] = {}


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder of its own and return the table read back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/text-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _kept[id(table)] = (table, path)
    return table


def drop(*tables: DataFrame) -> None:
    """Delete the files of tables made by ``keep`` in this process."""
    for table in tables:
        _, path = _kept.pop(id(table))
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so once the driver's garbage collector finds their plans unused, which may
    otherwise be long after the disks are full.
    """
    gc.collect()
    spark._jvm.System.gc()


def release() -> None:
    """Delete every table still kept by this process; results reading them end with this."""
    drop(*[table for table, _ in _kept.values()])
