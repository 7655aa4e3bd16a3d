"""Results as they stood after each upload of a pair.

A pair's moments are its distinct upload times. Each moment is analyzed as if it were a
pair of its own, whose manifest holds the files in use at that time; all moments of all
pairs go through the batch plans in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lohcohort.operators.exports import missing_headers
from lohcohort.operators.variants import CANDIDATE_COLUMNS
from lohcohort.plans.pipelines import Cohort

ROLES = ("normal", "tumor")
RESULTS = ["purity_pct", "n_sites", "n_cis", "n_trans", "n_candidates"]


def moments(manifest: DataFrame) -> DataFrame:
    """One row per pair and upload time, with the latest ``normal`` and ``tumor`` upload by then.

    ``number`` counts a pair's moments from 1; ``next_at`` is the following one, null for the
    last. ``moment_id`` names the moment where a plan expects a pair. One pass over a pair's
    uploads in time order finds the latest ones, however many there are.
    """
    upload = F.struct("uploaded_at", "file_path", "header_line")
    at_once = manifest.groupBy("pair_id", "uploaded_at").agg(*[F.max(F.when(F.col("role") == role, upload)).alias(role) for role in ROLES])
    in_time = Window.partitionBy("pair_id").orderBy("uploaded_at")
    return at_once.select(
        "pair_id",
        F.col("uploaded_at").alias("valid_from"),
        F.lead("uploaded_at").over(in_time).alias("next_at"),
        F.row_number().over(in_time).alias("number"),
        *[F.max(role).over(in_time).alias(role) for role in ROLES],
    ).withColumn("moment_id", F.concat_ws("@", "pair_id", "number"))


def manifest_of(moments: DataFrame) -> DataFrame:
    """A manifest in which every moment is a pair with the files in use at that time."""
    used = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("upload")) for role in ROLES]))
    return moments.select(F.col("moment_id").alias("pair_id"), used.alias("u")).select("pair_id", "u.role", "u.upload.*").filter("file_path is not null")


def purity_revisions(moments: DataFrame, calls: DataFrame) -> DataFrame:
    """The cohort summary at each moment, with the files behind it; null for quarantined files."""
    results = Cohort(manifest_of(moments), calls, keep_calls=True).summary.withColumnRenamed("pair_id", "moment_id")
    files = [F.when(F.size(missing_headers(F.col(f"{role}.header_line"))) == 0, F.col(f"{role}.file_path")).alias(f"{role}_file") for role in ROLES]
    return moments.join(results, "moment_id", "left").select("pair_id", "valid_from", *files, *RESULTS)


def candidate_changes(manifest: DataFrame, calls: DataFrame) -> DataFrame:
    """When each tumor-only candidate entered its pair's list (``added``) and left it (``withdrawn``).

    An entry is compared with itself at the moments before and after, by their numbers.
    """
    known = moments(manifest)
    listed = Cohort(manifest_of(known), calls, keep_calls=True).candidate_rows.withColumnRenamed("pair_id", "moment_id")
    entry = Window.partitionBy(*CANDIDATE_COLUMNS).orderBy("number")
    rows = known.select("moment_id", "pair_id", "number", "valid_from", "next_at").join(listed, "moment_id")
    near = rows.withColumns({"before": F.lag("number").over(entry), "after": F.lead("number").over(entry)})
    added = F.when(F.col("before").isNull() | (F.col("before") < F.col("number") - 1), F.col("valid_from"))
    withdrawn = F.when(F.col("after").isNull() | (F.col("after") > F.col("number") + 1), F.col("next_at"))
    change = lambda name, at: F.struct(at.alias("changed_at"), F.lit(name).alias("change"))
    changes = near.withColumn("c", F.explode(F.array(change("added", added), change("withdrawn", withdrawn))))
    return changes.select("pair_id", "c.*", *CANDIDATE_COLUMNS[1:]).filter("changed_at is not null")
