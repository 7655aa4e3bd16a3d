"""Keeping per-pair results current as inputs arrive, in batches or as streams.

The pattern is the same everywhere: arrivals are appended to a log (one folder
per batch id, rewritten whole if the batch runs again), the pairs an arrival can
change are found, those pairs alone are recomputed from the logged inputs with the
batch plans, and their rows replace the old ones in a pair-keyed table.

Because every step is a pure function of the logged inputs, a batch that runs
twice (a restart before its progress was committed, or a replay) writes the same
files, and arrival order does not matter: a tumor line that arrives before its
normal line is a candidate only until the normal line's batch recomputes the pair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lohcohort.operators import review
from lohcohort.operators.variants import CALL_COLUMNS
from lohcohort.plans import history
from lohcohort.plans.pipelines import Cohort
from lohcohort.streaming.pair_table import PairTable, path_exists

SUMMARY_SCHEMA = (
    "pair_id string, purity_pct double, n_sites bigint, n_cis bigint, n_trans bigint, n_candidates bigint"
)
CANDIDATE_SCHEMA = "pair_id string, locus string, gene string, hgvs_c string, vaf_tumor double"
CHANGE_SCHEMA = (
    "pair_id string, changed_at timestamp, change string, locus string, gene string, hgvs_c string, vaf_tumor double"
)
CURATED_SCHEMA = "pair_id string, purity_pct double, n_informative bigint, n_removed bigint"


FILE_BUCKETS = 64


def file_bucket(column: str = "file_path", buckets: int = FILE_BUCKETS):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


class ArrivalLog:
    """Rows received so far, one Parquet folder per batch id.

    With ``bucket_column`` the rows of each batch are also partitioned by a hash
    bucket of that column, so reading the rows of a few keys touches only their
    buckets' files.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str, bucket_column: str | None = None):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.bucket_column = bucket_column

    def write(self, rows: DataFrame, batch_id: str | int) -> None:
        path = os.path.join(self.folder, f"batch={batch_id}")
        if self.bucket_column is None:
            rows.write.mode("overwrite").parquet(path)
        else:
            rows.withColumn("key_bucket", file_bucket(self.bucket_column)).write.mode("overwrite").partitionBy(
                "key_bucket"
            ).parquet(path)

    def _logged(self) -> DataFrame:
        """All batches; the stated schema also reads batches that brought no rows."""
        schema = StructType([*self.schema.fields, StructField("batch", StringType())])
        if self.bucket_column is not None:
            schema = schema.add("key_bucket", IntegerType())
        return self.spark.read.schema(schema).option("basePath", self.folder).parquet(self.folder)

    def read(self) -> DataFrame:
        return self.read_batches().drop("batch", "key_bucket")

    def read_batches(self) -> DataFrame:
        """All logged rows with the ``batch`` id they were written under, as text."""
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], StructType([*self.schema.fields, StructField("batch", StringType())]))
        return self._logged()

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Logged rows of the buckets that hold any of ``keys`` (a one-column frame), other keys included.

        Nothing moves: whoever needs only the rows of ``keys`` joins them once what moves is narrow.
        """
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], self.schema)
        logged = self._logged()
        column = self.bucket_column
        wanted = keys.select(F.col(keys.columns[0]).alias(column)).distinct()
        buckets = sorted({r[0] for r in wanted.select(file_bucket(column)).distinct().collect()})
        return logged.filter(F.col("key_bucket").isin(buckets)).drop("batch", "key_bucket")


def _recompute(manifest_rows: DataFrame, calls: DataFrame, output: str) -> DataFrame:
    if output == "changes":
        return history.candidate_changes(manifest_rows, calls)
    cohort = Cohort(manifest_rows, calls, keep_calls=True)
    if output == "summary":
        return cohort.summary
    return cohort.candidate_rows


class PairResultsUpdater:
    """Per-pair summary kept current as manifest batches arrive; lines are a fixed table."""

    def __init__(self, spark: SparkSession, folder: str, calls: DataFrame, manifest_schema: StructType):
        self.spark = spark
        self.calls = calls
        self.manifest_log = ArrivalLog(spark, os.path.join(folder, "manifest"), manifest_schema)
        self.table = PairTable(spark, os.path.join(folder, "summary"), SUMMARY_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: str | int) -> None:
        self.manifest_log.write(batch, batch_id)
        changed = batch.select("pair_id").distinct()
        manifest_rows = self.manifest_log.read().join(changed, "pair_id", "left_semi")
        self.table.upsert(_recompute(manifest_rows, self.calls, "summary"), changed)

    def result(self) -> DataFrame:
        return self.table.read()


def _typed_nulls(df: DataFrame, schema) -> list:
    present = set(df.columns)
    return [F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]


class ExportStreamProcessor:
    """Per-pair results kept current from streams of manifest rows and export lines.

    ``output`` is ``summary`` (one row per pair, as the cohort run gives),
    ``candidates`` (a pair's tumor-only calls, withdrawn once a normal line at the
    same position arrives) or ``changes`` (when each of them entered and left the list).
    """

    def __init__(self, spark: SparkSession, folder: str, manifest_schema, calls_schema, output: str = "summary"):
        self.spark = spark
        self.folder = folder
        self.output = output
        self.manifest_schema = manifest_schema
        # Only what the results need is read and logged; the other export fields are most of a line.
        self.calls_schema = StructType([f for f in calls_schema if f.name in CALL_COLUMNS])
        self.manifest_log = ArrivalLog(spark, os.path.join(folder, "manifest"), manifest_schema)
        self.lines_log = ArrivalLog(spark, os.path.join(folder, "lines"), self.calls_schema, bucket_column="file_path")
        schemas = {"summary": SUMMARY_SCHEMA, "candidates": CANDIDATE_SCHEMA, "changes": CHANGE_SCHEMA}
        self.table = PairTable(spark, os.path.join(folder, output), schemas[output])

    def tagged(self, manifest_stream: DataFrame, calls_stream: DataFrame) -> DataFrame:
        """One stream of both inputs: a ``kind`` tag and the union of their columns."""
        names = list(dict.fromkeys([f.name for f in self.manifest_schema] + [f.name for f in self.calls_schema]))
        fields = {f.name: f for f in list(self.manifest_schema) + list(self.calls_schema)}
        union_fields = [fields[n] for n in names]
        m = manifest_stream.select(F.lit("manifest").alias("kind"), *_typed_nulls(manifest_stream, union_fields))
        c = calls_stream.select(F.lit("lines").alias("kind"), *_typed_nulls(calls_stream, union_fields))
        return m.unionByName(c)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        manifest = batch.filter(F.col("kind") == "manifest").select(*[f.name for f in self.manifest_schema])
        lines = batch.filter(F.col("kind") == "lines").select(*[f.name for f in self.calls_schema])
        self.manifest_log.write(manifest, batch_id)
        self.lines_log.write(lines, batch_id)
        logged_manifest = self.manifest_log.read()
        new_files = lines.select("file_path").distinct()
        changed = (
            manifest.select("pair_id")
            .unionByName(logged_manifest.join(new_files, "file_path", "left_semi").select("pair_id"))
            .distinct()
        )
        manifest_rows = logged_manifest.join(changed, "pair_id", "left_semi")
        lines_needed = self.lines_log.read_near(manifest_rows.select("file_path"))
        rows = _recompute(manifest_rows, lines_needed, self.output)
        self.table.upsert(rows, changed)

    def start(self, manifest_stream: DataFrame, calls_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (
            self.tagged(manifest_stream, calls_stream)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", os.path.join(self.folder, "progress"))
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def result(self) -> DataFrame:
        return self.table.read()


class CuratedPurityStream:
    """Curated purity per pair kept current as reviewer exclusions stream in."""

    def __init__(self, spark: SparkSession, folder: str, analyzed: DataFrame, pairs: DataFrame, exclusion_schema):
        self.spark = spark
        self.folder = folder
        self.analyzed = analyzed
        self.pairs = pairs
        self.log = ArrivalLog(spark, os.path.join(folder, "exclusions"), exclusion_schema)
        self.table = PairTable(spark, os.path.join(folder, "curated"), CURATED_SCHEMA)

    def initialize(self) -> None:
        """Before the first exclusion: every pair's purity with nothing removed."""
        if not self.table.exists():
            empty = self.spark.createDataFrame([], "pair_id string, locus string")
            self.table.replace_all(review.curated_purity(self.analyzed, empty, self.pairs))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.log.write(batch, batch_id)
        changed = batch.select("pair_id").distinct()
        exclusions = self.log.read().join(changed, "pair_id", "left_semi")
        sites = self.analyzed.join(changed, "pair_id", "left_semi")
        pairs = self.pairs.join(changed, "pair_id", "left_semi")
        self.table.upsert(review.curated_purity(sites, exclusions, pairs), changed)

    def start(self, exclusion_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        self.initialize()
        writer = exclusion_stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", os.path.join(self.folder, "progress")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def result(self) -> DataFrame:
        return self.table.read()


def file_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of table ``name`` in ``folder`` (``name*.parquet``)."""
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))
