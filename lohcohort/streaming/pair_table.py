"""A Parquet table keyed by ``pair_id`` that is updated pair by pair.

Rows are stored in hash buckets of ``pair_id`` (a partition column). An upsert
rewrites only the buckets holding changed pairs, with dynamic partition
overwrite: the bucket's other pairs are carried over, the changed pairs' rows are
replaced. The new bucket contents are stored once before the write, so the job
never reads the files it is replacing, and a rerun of the same upsert writes the
same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.session import checkpoint_root, materialize, path_exists

BUCKET = "bucket"


def bucket_of(key: str = "pair_id", buckets: int = 16):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class PairTable:
    """Rows of a fixed schema, keyed by ``pair_id``; a pair may own many rows."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, buckets: int = 16):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.buckets = buckets

    @property
    def columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in self.schema.split(",")]

    def exists(self) -> bool:
        """Whether the table was written. Dynamic partition overwrite commits buckets
        from a staging folder, so the folder appears only with committed data."""
        return path_exists(self.spark, self.folder)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(f"{self.schema}, {BUCKET} int").parquet(self.folder)
        return stored.filter(F.col("pair_id").isNotNull()).select(*self.columns)

    def _markers(self, buckets: DataFrame) -> DataFrame:
        """One all-null row per bucket, so a bucket left without pairs is still rewritten."""
        fields = self.spark.createDataFrame([], self.schema).schema.fields
        return buckets.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields], BUCKET)

    def replace_all(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``rows``."""
        rows.select(*self.columns).withColumn(BUCKET, bucket_of(buckets=self.buckets)).filter(
            F.col("pair_id").isNotNull()
        ).write.mode(
            "overwrite"
        ).partitionBy(BUCKET).parquet(self.folder)
        return self.read()

    def upsert(self, rows: DataFrame, pairs: DataFrame) -> None:
        """Replace every row of the pairs in ``pairs`` with ``rows`` (rows of those pairs).

        Pairs absent from ``rows`` lose their rows. Other pairs are untouched.
        """
        checkpoint_root(self.spark)
        changed = pairs.select("pair_id").distinct().withColumn(BUCKET, bucket_of(buckets=self.buckets))
        touched_buckets = changed.select(BUCKET).distinct()
        fresh = rows.select(*self.columns).withColumn(BUCKET, bucket_of(buckets=self.buckets))
        new_buckets = fresh.unionByName(self._markers(touched_buckets))
        if self.exists():
            stored = self.spark.read.schema(f"{self.schema}, {BUCKET} int").parquet(self.folder).filter(F.col("pair_id").isNotNull())
            touched = stored.join(touched_buckets, BUCKET, "left_semi")
            kept = touched.join(changed.select("pair_id"), "pair_id", "left_anti").select(*self.columns, BUCKET)
            new_buckets = kept.unionByName(new_buckets)
        materialized = materialize(new_buckets, "pair_table")
        (
            materialized.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.folder)
        )
