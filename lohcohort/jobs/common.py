"""Helpers shared by the jobs: the cohort of a tables folder and result folders."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from lohcohort.plans.pipelines import Cohort
from lohcohort.session import path_exists, work_folder
from lohcohort.sources.tables import CohortTables, fingerprint, input_files


def tables(spark: SparkSession, tables_dir: str) -> CohortTables:
    return CohortTables(spark, tables_dir)


def _code_digest() -> str:
    """A digest of this package's source, so stored stages never outlive a code change."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as source:
                digest.update(name.encode() + source.read())
    return digest.hexdigest()[:12]


CODE_DIGEST = _code_digest()
RUN = uuid.uuid4().hex


def stage_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the cohort's stage tables for these exact inputs and this code are kept."""
    key = f"{CODE_DIGEST}-{fingerprint(spark, tables_dir, ('sample_manifest', 'variant_calls'))}"
    return work_folder(spark, "stages", dataset_tag(tables_dir), key)


def cohort(spark: SparkSession, tables_dir: str) -> Cohort:
    """The cohort of a tables folder; its stage tables are built once and then reused."""
    return Cohort.from_tables(tables(spark, tables_dir), stage_folder(spark, tables_dir))


def dataset_tag(tables_dir: str) -> str:
    """A stable name for an input folder: its base name and a short hash of its path."""
    path = os.path.abspath(tables_dir)
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(path.rstrip('/')) or 'tables'}-{digest}"


def results_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where this process writes a job's tables for one input folder; other runs have their own."""
    return work_folder(spark, "results", dataset_tag(tables_dir), RUN, job)


def shared_results_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where every run of a job publishes its tables for one input folder (see ``sources.results``)."""
    return work_folder(spark, "results", dataset_tag(tables_dir), job)


def state_folder(spark: SparkSession, tables_dir: str, job: str, names: tuple[str, ...]) -> str:
    """Where a job keeps its progress over the named input tables.

    The files used so far are recorded. While all of them are unchanged, added files
    resume from the saved progress; once one has changed or gone, a new folder is begun.
    """
    base = work_folder(spark, "progress", dataset_tag(tables_dir), CODE_DIGEST, job)
    files, generation = set(input_files(spark, tables_dir, names)), 0
    while True:
        folder = f"{base}/{generation}"
        record = f"{folder}/inputs"
        used = {r[0] for r in spark.read.parquet(record).collect()} if path_exists(spark, record) else set()
        if used <= files:
            if files - used:
                spark.createDataFrame([(f,) for f in sorted(files - used)], "file string").coalesce(1).write.mode("append").parquet(record)
            return folder
        generation += 1
