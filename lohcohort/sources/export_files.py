"""Raw variant export files (tab-separated text with one header line) as line tables.

Each file becomes rows shaped like the line table the jobs read: ``file_path``,
``line_no`` and one raw string per export field, matched to the file's own header
by name, so files with missing or reordered columns read correctly. A second
function lists the header line of each file, which the manifest carries.

A quoted field may hold tabs, line breaks and doubled quotes, so a line end inside quotes
does not end a record. Files are read whole, one file per row, and cut into records inside
the task, so line numbers follow the file; an export file is one sample's panel, small next
to a task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.functions.exprs import ASCII_WHITESPACE
from lohcohort.operators.exports import EXPORT_FIELDS

# A quoted field, or else everything up to the next tab or line end; a quote that never
# closes is plain text. Nothing is tried twice, so that long fields need no deep stack.
FIELD = r'(?>[ \x0B\f]*+"[^"]*+(?:""[^"]*+)*+"[^\t\n]*+|[^\t\n]*+)'
RECORD = rf"(?:{FIELD}\t)*+{FIELD}(?:\n|\z)"


def _plain_path(uri: Column) -> Column:
    """A file URI from Spark's metadata as the plain path a manifest names."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"^file:(//)?", "")


def _whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    raw = spark.read.text(list(paths), wholetext=True)
    return raw.select(_plain_path(F.col("_metadata.file_path")).alias("file_path"), F.col("value").alias("content"))


def _records(content: Column) -> Column:
    """The records of a file's text, the header first, without a byte order mark and empty lines."""
    text = F.regexp_replace(content, "^\ufeff", "")
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)), lambda record: F.rtrim(record, F.lit("\r\n")) != "")


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(record, F.lit(rf"({FIELD})(?:\t|\n|\z)"), F.lit(1))


def plain_field(raw: Column) -> Column:
    """A field's text without surrounding white space and enclosing quotes; empty becomes null."""
    trimmed = F.btrim(raw, F.lit(ASCII_WHITESPACE))
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) > 1)
    inside = F.replace(F.substring(trimmed, F.lit(2), F.length(trimmed) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inside).otherwise(trimmed), F.lit(""))


def split_exports(files: DataFrame) -> DataFrame:
    """Data records of whole export files as line-table rows, fields as written between tabs.

    ``files`` has ``file_path`` and ``content``; a repeated path counts once. ``line_no``
    counts records from 1, empty lines left out. Of columns with one name the first counts;
    missing and empty fields are null. A null or empty content, or a header alone, gives no
    rows.
    """
    once = files.groupBy("file_path").agg(F.min("content").alias("content"))
    records = once.select("file_path", _records(F.col("content")).alias("records")).filter(F.size("records") > 1)
    header = F.transform(_fields(F.get("records", F.lit(0))), plain_field)
    data = F.slice("records", F.lit(2), F.size("records"))
    rows = records.select("file_path", header.alias("header"), F.posexplode(data).alias("pos", "record"))
    split = rows.select("file_path", (F.col("pos") + 1).alias("line_no"), "header", _fields(F.col("record")).alias("fields"))

    def field(name: str) -> Column:
        """The value below the first column of that name; null when there is none."""
        place = F.nullif(F.array_position("header", name), F.lit(0)) - 1
        return F.nullif(F.get("fields", place.cast("int")), F.lit(""))

    return split.select("file_path", "line_no", *[field(header).alias(name) for header, name in EXPORT_FIELDS.items()])


def parse_exports(files: DataFrame) -> DataFrame:
    """:func:`split_exports` with every field's plain text, trimmed and unquoted."""
    return split_exports(files).withColumns({name: plain_field(F.col(name)) for name in EXPORT_FIELDS.values()})


def read_export_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``file_path, header_line`` of each export file."""
    header = F.get(_records(F.col("content")), F.lit(0))
    return _whole_files(spark, paths).select("file_path", F.rtrim(header, F.lit("\r\n")).alias("header_line"))


def read_export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Data lines of export files as line-table rows, fields as written between tabs.

    Fields are left raw; the ingest step trims and unquotes them.
    """
    return split_exports(_whole_files(spark, paths))
