"""The full cohort run as materialized stages.

Each stage writes its table under one output folder and the next stage reads it
back, so a lost executor never recomputes more than one stage. A rerun gives the same
tables; ``sources.results`` lets them replace those of an earlier run all at once.

Stages: cleaned lines and quarantined files -> paired sites and candidates ->
analyzed sites -> per-pair summary.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lohcohort.operators import exports, variants
from lohcohort.plans import pipelines
from lohcohort.session import write_table

LINE_COLUMNS = ["pair_id", "role", "file_path", "line_no", *exports.KEPT_FIELDS]


@dataclass(frozen=True)
class RunOutputs:
    folder: str

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)


def run_cohort(manifest: DataFrame, calls: DataFrame, folder: str, rescue: bool = False) -> dict[str, DataFrame]:
    """Run the whole analysis into ``folder``; returns the written tables, read back.

    Tables: ``lines``, ``quarantine``, ``paired``, ``candidates``, ``analyzed``,
    ``summary``.
    """
    out = RunOutputs(folder)
    quarantine = write_table(exports.quarantined_files(manifest), out.path("quarantine"))
    lines = write_table(exports.ingest_variant_exports(manifest, calls).select(*LINE_COLUMNS), out.path("lines"))
    clean = variants.clean_calls(lines)
    paired_all = variants.paired_join(clean)
    paired = write_table(paired_all.transform(variants.keep_heterozygous), out.path("paired"))
    candidates = write_table(
        pipelines.somatic_candidates(clean, rescue=rescue, paired_all=paired_all).select(
            *pipelines.CANDIDATE_RANKED_COLUMNS
        ),
        out.path("candidates"),
    )
    analyzed = write_table(pipelines.analyze_sites(paired).select(*pipelines.ANALYZED_COLUMNS), out.path("analyzed"))
    summary = write_table(
        pipelines.cohort_summary(analyzed, candidates, pipelines.pair_ids(manifest)), out.path("summary")
    )
    return {
        "quarantine": quarantine,
        "lines": lines,
        "paired": paired.drop("matched"),
        "candidates": candidates,
        "analyzed": analyzed,
        "summary": summary,
    }
