"""Session helpers: a configured session for local runs and the shared work folder.

On a cluster the session already names a shared checkpoint folder in
``spark.checkpoint.dir``; results that must survive lost executors are written
there. Only a local session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Whole-stage code for the parsing and rounding expressions gets long; methods over
    # the JVM's 8 KB compile limit would run interpreted, so longer ones are split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lohcohort") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    builder = builder.config("spark.driver.extraJavaOptions", "-XX:-DontCompileHugeMethods")
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` or the context's checkpoint folder. When neither is
    set, a local session gets a fresh folder; on a cluster, where each machine would
    write to its own disk, this is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="lohcohort-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for a job's written tables."""
    return os.path.join(checkpoint_root(spark), "lohcohort", *parts)


def fresh_work_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared checkpoint root."""
    return work_folder(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


_written: set[str] = set()


def write_table(df, path: str):
    """Write ``df`` to ``path`` and return the table read back from disk.

    A table that this process wrote there before is replaced; anything else found there
    is left alone and raises ``FileExistsError``.
    """
    spark = df.sparkSession
    if path not in _written and path_exists(spark, path):
        raise FileExistsError(f"{path} was not written by this run; choose another folder")
    _written.add(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored(spark: SparkSession, path: str, build):
    """The table at ``path``; when it was never completely written, ``build()`` writes it first.

    The table is written to a private folder next to ``path`` and then renamed into
    place, so concurrent jobs building the same table never see or clobber each
    other's files: the first rename wins, and a later writer drops its own copy. An
    unfinished table found at ``path`` stays there, and the private folder is used.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    finished = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(finished):
        return spark.read.parquet(path)
    private = f"{path}.writing-{uuid.uuid4().hex}"
    build().write.parquet(private)
    source = jvm.org.apache.hadoop.fs.Path(private)
    fs.mkdirs(target.getParent())
    # Renaming onto a finished folder would move this one inside it.
    if not fs.exists(target) and fs.rename(source, target):
        return spark.read.parquet(path)
    if not fs.exists(finished):
        return spark.read.parquet(private)
    fs.delete(source, True)
    return spark.read.parquet(path)


def materialize(df, *parts: str):
    """Write ``df`` once as Parquet to a fresh folder under the checkpoint root; read it back.

    This cuts the lineage like a checkpoint, computes the plan a single time, and
    lets later steps prune columns and push filters into the stored files.
    """
    path = fresh_work_folder(df.sparkSession, "stages", *parts)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
