"""Learning reviewers' LOH calls on picked variants.

A reviewer sets a picked variant's frequency beside the frequencies expected with
and without allele loss at the pair's purity and calls it ``LOH`` or ``no LOH``.
This fits a logistic regression (Spark ML, trained on the executors) on those
numbers for the decided picks and predicts a call for every pick.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = {"LOH": 1.0, "no LOH": 0.0}
FEATURES = ["vaf_f", "purity_f", "gap_loh", "gap_no_loh", "gap_margin", "from_candidates", "has_vaf"]


def pick_features(picks: DataFrame, candidates: DataFrame, analyzed: DataFrame, purity: DataFrame) -> DataFrame:
    """One row per pick: its matched frequency and the pair's expected frequencies."""
    unique = picks.dropDuplicates(["pick_id"])
    cand = candidates.groupBy("pair_id", "locus").agg(F.avg("vaf_tumor").alias("c_vaf"))
    sites = analyzed.groupBy("pair_id", "locus").agg(F.avg("vaf_tumor_norm").alias("a_vaf"))
    joined = (
        unique.join(cand, ["pair_id", "locus"], "left")
        .join(sites, ["pair_id", "locus"], "left")
        .join(purity.select("pair_id", "purity_pct"), "pair_id", "left")
    )
    m = F.col("purity_pct")
    vaf = F.when(F.col("source") == "candidates", F.col("c_vaf")).otherwise(F.col("a_vaf"))
    exp_loh = F.try_divide(m, m + (100 - m) * 2)
    exp_no_loh = F.try_divide(m, m * 2 + (100 - m) * 2)
    return joined.select(
        "pick_id",
        "pair_id",
        "locus",
        "source",
        "verdict",
        vaf.alias("vaf"),
        m.alias("purity_pct"),
        exp_loh.alias("vaf_exp_loh"),
        exp_no_loh.alias("vaf_exp_no_loh"),
    ).withColumns(
        {
            "vaf_f": F.coalesce(F.col("vaf"), F.lit(0.0)),
            "purity_f": F.coalesce(F.col("purity_pct"), F.lit(0.0)) / 100,
            "gap_loh": F.coalesce(F.abs(F.col("vaf") - F.col("vaf_exp_loh")), F.lit(0.0)),
            "gap_no_loh": F.coalesce(F.abs(F.col("vaf") - F.col("vaf_exp_no_loh")), F.lit(0.0)),
            "from_candidates": (F.col("source") == "candidates").cast("double"),
            "has_vaf": F.col("vaf").isNotNull().cast("double"),
            "label": F.when(F.col("verdict") == "LOH", F.lit(LABELS["LOH"])).when(
                F.col("verdict") == "no LOH", F.lit(LABELS["no LOH"])
            ),
        }
    )


def with_margin(features: DataFrame) -> DataFrame:
    """How much nearer the frequency lies to the LOH expectation than to the other one."""
    return features.withColumn("gap_margin", F.col("gap_no_loh") - F.col("gap_loh"))


def fit_verdict_model(features: DataFrame):
    """Fit the model on decided picks; None when both calls are not represented."""
    labeled = with_margin(features).filter(F.col("label").isNotNull())
    classes = labeled.select("label").distinct().count()
    if classes < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0)
    return Pipeline(stages=[assembler, model]).fit(labeled)


def predict_verdicts(features: DataFrame, model) -> DataFrame:
    """Predicted call and LOH probability per pick.

    Without a model (too few decided picks) the call goes to the nearer expected
    frequency, the reading a reviewer makes of the plot.
    """
    if model is None:
        p_loh = F.when(F.col("has_vaf") == 1.0, (F.col("gap_loh") < F.col("gap_no_loh")).cast("double"))
        scored = features.withColumn("p_loh", p_loh)
    else:
        scored = model.transform(with_margin(features)).withColumn("p_loh", vector_to_array("probability")[1])
    predicted = F.when(F.col("p_loh") >= 0.5, F.lit("LOH")).when(F.col("p_loh").isNotNull(), F.lit("no LOH"))
    return scored.select(
        "pick_id",
        "pair_id",
        "locus",
        "source",
        "verdict",
        "vaf",
        "purity_pct",
        "vaf_exp_loh",
        "vaf_exp_no_loh",
        F.col("p_loh").alias("p_loh"),
        predicted.alias("predicted_verdict"),
    )
