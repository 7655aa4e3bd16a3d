"""Prepares documents for training: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lohcohort.llm import line_dedup, ngram_join, packing, pii, quality_rules
from lohcohort.llm.storage import drop, keep

STAGES = [
    ("quality rules", quality_rules.keep_good),
    ("line dedup", line_dedup.cut_repeats),
    ("near duplicates", ngram_join.keep_first),
    ("personal data", pii.redact_all),
    ("packing", packing.pack_all),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written and read again."""
    docs = keep(STAGES[0][1](spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), sf_dir))
    for _, stage in STAGES[1:]:
        before, docs = docs, keep(stage(spark, docs, sf_dir))
        drop(before)
    return docs
