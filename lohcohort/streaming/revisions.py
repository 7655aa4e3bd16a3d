"""Every revision of each pair's purity, in a table that uploads only ever extend."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lohcohort.plans import history
from lohcohort.streaming.incremental import ArrivalLog

REVISION_SCHEMA = (
    "pair_id string, valid_from timestamp, normal_file string, tumor_file string, "
    "purity_pct double, n_sites bigint, n_cis bigint, n_trans bigint, n_candidates bigint"
)


class PurityRevisions:
    """Revisions stored one folder per batch of manifest rows; stored folders stay as they are.

    A batch computes the revisions from its earliest upload of each pair onwards. Where
    batches overlap, the one with the highest number holds for a pair and moment, so uploads
    that arrive late correct later revisions. A batch applied again writes the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str, calls: DataFrame, manifest_schema: StructType):
        self.calls = calls
        self.uploads = ArrivalLog(spark, os.path.join(folder, "uploads"), manifest_schema)
        self.revisions = ArrivalLog(spark, os.path.join(folder, "revisions"), REVISION_SCHEMA)

    def apply(self, batch: DataFrame, number: int) -> None:
        self.uploads.write(batch, number)
        changed = batch.groupBy("pair_id").agg(F.min("uploaded_at").alias("since"))
        known = history.moments(self.uploads.read().join(changed, "pair_id", "left_semi"))
        fresh = known.join(changed, "pair_id").filter("valid_from >= since").drop("since")
        self.revisions.write(history.purity_revisions(fresh, self.calls), number)

    def result(self) -> DataFrame:
        rows = self.revisions.read_batches()
        moment = ["pair_id", "valid_from"]
        newest = Window.partitionBy(*moment).orderBy(F.col("batch").cast("long").desc())
        kept = rows.withColumn("place", F.row_number().over(newest)).filter("place = 1")
        until = F.lead("valid_from").over(Window.partitionBy("pair_id").orderBy("valid_from"))
        return kept.withColumn("valid_to", until).select(*moment, "valid_to", "normal_file", "tumor_file", *history.RESULTS)
