"""Reading variant exports: header checks, manifest resolution and field cleaning.

An export file is a tab-separated table with one header line. Its lines arrive as
rows of a line table (``file_path``, ``line_no`` and one string per export field),
and the manifest says which pair and role each file belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lohcohort.functions.exprs import clean_field

# The nine export columns the analysis keeps, as written in the export header, in the
# order the header check reports them missing.
REQUIRED_HEADERS = [
    "Gene",
    "Transcript",
    "Pos.",
    "Type",
    "Nuc Change",
    "Coverage",
    "AA Change",
    "c. HGVS",
    "p. HGVS",
]

# Export header name -> column name of the line table, for all 24 export fields.
EXPORT_FIELDS = {
    "Index": "idx",
    "Gene": "gene",
    "Transcript": "transcript",
    "Name": "target_name",
    "Location": "location",
    "Pos.": "pos_raw",
    "Type": "variant_type",
    "Nuc Change": "nuc_change",
    "Coverage": "coverage",
    "AA Change": "aa_change",
    "Condition": "condition_flag",
    "Annotation": "annotation",
    "Hint": "hint",
    "web Ref.": "web_ref",
    "c. HGVS": "hgvs_c",
    "p. HGVS": "hgvs_p",
    "mut Entry": "mut_entry",
    "mut Effect": "mut_effect",
    "TValidation": "t_validation",
    "MValidation": "m_validation",
    "Weighting": "weighting",
    "Filter Step": "filter_step",
    "MutDB:Classification": "mutdb_class",
    "gnomAD:AF": "gnomad_af",
}

KEPT_FIELDS = [EXPORT_FIELDS[h] for h in REQUIRED_HEADERS]
ALL_FIELDS = list(EXPORT_FIELDS.values())
LINE_KEY = ["pair_id", "role", "file_path", "line_no"]


def header_fields(header_line: str | Column = "header_line") -> Column:
    col = F.col(header_line) if isinstance(header_line, str) else header_line
    return F.split(col, "\t")


def missing_headers(header_line: str | Column = "header_line") -> Column:
    """Required header names absent from a header line, in the required order."""
    fields = header_fields(header_line)
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return F.filter(required, lambda name: ~F.array_contains(fields, name))


def normalize_headers(manifest: DataFrame) -> DataFrame:
    """One row per header field of each distinct (file, header line).

    ``name`` is the header with every space replaced by a dot, the identifier form
    of a header name (``c. HGVS`` -> ``c..HGVS``).
    """
    files = manifest.select("file_path", "header_line").distinct()
    exploded = files.select("file_path", F.posexplode(header_fields()).alias("pos0", "header"))
    return exploded.select(
        "file_path",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "header",
        F.replace(F.col("header"), F.lit(" "), F.lit(".")).alias("name"),
    )


def select_variant_columns(manifest: DataFrame) -> DataFrame:
    """Header check per file: the required names it lacks and whether it is usable."""
    files = manifest.select("file_path", "header_line").distinct()
    checked = files.select("file_path", missing_headers().alias("missing"))
    # A file listed with several header lines is checked against each; keep the worst.
    per_file = checked.groupBy("file_path").agg(F.max_by("missing", F.size("missing")).alias("missing"))
    return per_file.select("file_path", (F.size("missing") == 0).alias("valid"), "missing")


def resolve_manifest(manifest: DataFrame) -> DataFrame:
    """The file used for each (pair, role): latest upload, ties to the greatest path.

    Repeated manifest rows count once. Returns ``pair_id, role, file_path,
    uploaded_at, header_line, missing, valid``.
    """
    latest = manifest.groupBy("pair_id", "role").agg(
        F.max(F.struct("uploaded_at", "file_path", "header_line")).alias("_m")
    )
    used = latest.select("pair_id", "role", "_m.file_path", "_m.uploaded_at", "_m.header_line")
    return used.withColumn("missing", missing_headers()).withColumn("valid", F.size("missing") == 0)


def used_files(manifest: DataFrame) -> DataFrame:
    """``pair_id``, ``role`` and ``file_path`` of the used files with a complete header."""
    return resolve_manifest(manifest).filter(F.col("valid")).select("pair_id", "role", "file_path")


def quarantined_files(manifest: DataFrame) -> DataFrame:
    """Used files whose header lacks a required column; they contribute no lines."""
    return resolve_manifest(manifest).filter(~F.col("valid")).select(
        "pair_id", "role", "file_path", "uploaded_at", "missing"
    )


def unique_lines(calls: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Export lines with rows repeating (file_path, line_no) counted once.

    Such rows are exact copies, so a hash ``distinct`` over the needed columns
    removes them with map-side partial dedup and no sort.
    """
    columns = ["file_path", "line_no", *(fields if fields is not None else ALL_FIELDS)]
    return calls.select(*columns).distinct()


def lines_of(files: DataFrame, calls: DataFrame, fields: list[str]) -> DataFrame:
    """The export lines of ``files``, rows repeating (file_path, line_no) counted once.

    Lines move once, by file: those of one file resemble each other and so take little room
    on the way. Where ``files`` is small, lines of other files are dropped before. Repeats,
    which are exact copies, then go before a file that serves several pairs has its lines
    multiplied.
    """
    named = calls.select("file_path", "line_no", *fields).join(files.select("file_path"), "file_path", "left_semi")
    once = named.repartition("file_path").distinct()
    # The files of one part are few, so a hash table of them spares sorting the lines.
    return once.join(files.hint("shuffle_hash"), "file_path")


def ingest_variant_exports(manifest: DataFrame, calls: DataFrame) -> DataFrame:
    """Cleaned lines of every usable file the manifest assigns to a pair and role.

    Per (pair, role) only the latest upload is used; files lacking a required header
    are quarantined. Lines of files outside the manifest are ignored; a normal file
    serving several pairs appears once per pair. The nine kept fields are trimmed,
    unquoted and empty-to-null.
    """
    joined = lines_of(used_files(manifest), calls, KEPT_FIELDS)
    return joined.select(
        "pair_id",
        "role",
        "file_path",
        "line_no",
        *[clean_field(name).alias(name) for name in KEPT_FIELDS],
    )


def read_variant_exports(manifest: DataFrame, calls: DataFrame) -> DataFrame:
    """All lines of every file named in the manifest, all 24 fields cleaned.

    Unlike :func:`ingest_variant_exports`, re-uploads and files with incomplete
    headers are kept: one row per distinct (pair, role, file) and line.
    """
    files = manifest.select("pair_id", "role", "file_path").distinct()
    joined = lines_of(files, calls, ALL_FIELDS)
    return joined.select(
        "pair_id",
        "role",
        "file_path",
        "line_no",
        *[clean_field(name).alias(name) for name in ALL_FIELDS],
    )
