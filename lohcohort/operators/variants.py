"""Line-level operators: filters, parsed columns and the normal/tumor pairing joins.

All joins are equi-joins on ``pair_id`` plus the raw position text, with null
matching null, so Spark plans them as hash or sort-merge joins partitioned by the
pair and position; no pair ever sees another pair's lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lohcohort.functions.exprs import (
    chrom_num_of,
    clean_field,
    locus_of,
    pos_num_of,
    vaf_from_coverage,
)
from lohcohort.operators.exports import lines_of

# Pharmacogenes and genes with pseudogenes that the analysis leaves out by default.
EXCLUDED_GENES = ("CYP2D6", "CYP1A2", "CYP2C19", "CYP3A4", "CYP3A5", "PMS2", "SDHA")

# Normal allele frequencies that mark a heterozygous call, both bounds inclusive.
HETEROZYGOUS_RANGE = (0.45, 0.55)

PAIRED_COLUMNS = [
    "pair_id",
    "locus",
    "gene_normal",
    "hgvs_c_normal",
    "gene_tumor",
    "hgvs_c_tumor",
    "vaf_normal",
    "vaf_tumor",
    "chrom_num",
    "pos_num",
]

# Export line columns that pairing and candidate lists are made from.
CALL_COLUMNS = ["file_path", "line_no", "gene", "pos_raw", "hgvs_c", "coverage"]

CANDIDATE_COLUMNS = ["pair_id", "locus", "gene", "hgvs_c", "vaf_tumor"]


def exclude_genes(df: DataFrame, genes: Iterable[str] = EXCLUDED_GENES) -> DataFrame:
    """Drop lines of the given genes (exact, case-sensitive); lines without a gene stay."""
    gene = F.col("gene")
    return df.filter(gene.isNull() | ~gene.isin(list(genes)))


def drop_cnv(df: DataFrame) -> DataFrame:
    """Drop copy-number lines, whose coverage contains ``CNV``; null coverage stays."""
    coverage = F.col("coverage")
    return df.filter(coverage.isNull() | ~coverage.contains("CNV"))


def clean_calls(lines: DataFrame) -> DataFrame:
    """The gene and copy-number filters both sides pass before pairing."""
    return lines.transform(exclude_genes).transform(drop_cnv)


def add_locus(df: DataFrame, src: str = "pos_raw", dst: str = "locus") -> DataFrame:
    return df.withColumn(dst, locus_of(src))


def add_coordinates(df: DataFrame, locus: str = "locus") -> DataFrame:
    """Chromosome number (null for X, Y) and base position of the short locus."""
    return df.withColumns({"chrom_num": chrom_num_of(locus), "pos_num": pos_num_of(locus)})


def add_vaf(df: DataFrame, src: str = "coverage", dst: str = "vaf", default: float | None = None) -> DataFrame:
    """Allele frequency parsed from coverage text, optionally defaulting unparseable to a value."""
    vaf = vaf_from_coverage(src)
    if default is not None:
        vaf = F.coalesce(vaf, F.lit(float(default)))
    return df.withColumn(dst, vaf)


def measured(clean_lines: DataFrame) -> DataFrame:
    """Lines with their frequency as ``vaf``, parsed before they move: it is far shorter than the coverage text."""
    return clean_lines if "vaf" in clean_lines.columns else add_vaf(clean_lines)


def measured_calls(files: DataFrame, calls: DataFrame) -> DataFrame:
    """The cleaned calls of ``files`` with what pairing and candidate lists need of them.

    These are the lines ``clean_calls`` keeps of the ingested ones. Excluded lines and the
    other fields are dropped before anything moves.
    """
    cleaned = calls.select("file_path", "line_no", *[clean_field(name).alias(name) for name in CALL_COLUMNS[2:]])
    return lines_of(files, cleaned.transform(clean_calls).transform(add_vaf), ["gene", "pos_raw", "hgvs_c", "vaf"])


def _side(lines: DataFrame, role: str, suffix: str, columns: Iterable[str]) -> DataFrame:
    side = lines.filter(F.col("role") == role)
    return side.select(
        "pair_id",
        F.col("pos_raw").alias(f"pos_raw_{suffix}"),
        *[F.col(c).alias(f"{c}_{suffix}") for c in columns],
    )


def pair_variants(clean_lines: DataFrame, columns: Iterable[str] = ("gene", "hgvs_c", "coverage")) -> DataFrame:
    """Left-join each pair's normal lines to its tumor lines on the raw position text.

    Null positions match each other, repeated positions multiply rows and normal
    lines without a match keep null tumor fields. ``pos_raw`` is the normal side's.
    """
    columns = list(columns)
    normal = _side(clean_lines, "normal", "normal", columns)
    tumor = _side(clean_lines, "tumor", "tumor", columns).withColumnRenamed("pair_id", "pair_id_t")
    cond = (F.col("pair_id") == F.col("pair_id_t")) & F.col("pos_raw_normal").eqNullSafe(F.col("pos_raw_tumor"))
    joined = normal.join(tumor, cond, "left")
    return joined.select(
        "pair_id",
        F.col("pos_raw_normal").alias("pos_raw"),
        *[f"{c}_normal" for c in columns],
        *[f"{c}_tumor" for c in columns],
        F.col("pair_id_t").isNotNull().alias("matched"),
    )


def paired_join(clean_lines: DataFrame) -> DataFrame:
    """Paired sites before the heterozygous filter, with parsed frequencies and loci.

    Carries a ``matched`` flag telling whether the normal line found a tumor line.
    """
    pairs = pair_variants(measured(clean_lines), ("gene", "hgvs_c", "vaf")).transform(add_locus).transform(add_coordinates)
    return pairs.select(*PAIRED_COLUMNS, "matched")


def keep_heterozygous(df: DataFrame, lo: float = HETEROZYGOUS_RANGE[0], hi: float = HETEROZYGOUS_RANGE[1]) -> DataFrame:
    """Keep rows with ``lo <= vaf_normal <= hi``; null frequencies fail."""
    return df.filter(F.col("vaf_normal").between(F.lit(lo), F.lit(hi)))


def rescue_low_normal(paired: DataFrame, max_normal: float = 0.1, min_tumor: float = 0.1) -> DataFrame:
    """Calls faint in the normal (strictly below ``max_normal``) yet present in the tumor.

    Takes paired rows before the heterozygous filter and returns tumor-side fields.
    """
    found = paired.filter((F.col("vaf_normal") < max_normal) & (F.col("vaf_tumor") > min_tumor))
    return found.select(
        "pair_id",
        "locus",
        F.col("gene_tumor").alias("gene"),
        F.col("hgvs_c_tumor").alias("hgvs_c"),
        "vaf_tumor",
    )


def tumor_only_calls(clean_lines: DataFrame) -> DataFrame:
    """Tumor lines whose raw position is on no cleaned normal line of the same pair."""
    tumor = clean_lines.filter(F.col("role") == "tumor")
    normal = clean_lines.filter(F.col("role") == "normal").select(
        F.col("pair_id").alias("pair_id_n"), F.col("pos_raw").alias("pos_raw_n")
    )
    cond = (F.col("pair_id") == F.col("pair_id_n")) & F.col("pos_raw").eqNullSafe(F.col("pos_raw_n"))
    return tumor.join(normal, cond, "left_anti")


def tumor_only_candidates(clean_lines: DataFrame, *also: str) -> DataFrame:
    """Tumor-only calls as candidate rows: short locus and frequency, 0 when unparseable.

    Further columns of the lines are kept if named.
    """
    calls = tumor_only_calls(measured(clean_lines))
    return calls.select(
        "pair_id",
        locus_of("pos_raw").alias("locus"),
        "gene",
        "hgvs_c",
        F.coalesce("vaf", F.lit(0.0)).alias("vaf_tumor"),
        *also,
    )


def merge_candidates(tumor_only: DataFrame, rescued: DataFrame) -> DataFrame:
    """Union tumor-only and rescued calls by name and keep one row per distinct value."""
    return tumor_only.select(*CANDIDATE_COLUMNS).unionByName(rescued.select(*CANDIDATE_COLUMNS)).distinct()
