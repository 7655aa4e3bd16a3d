"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space when an export field is cleaned:
# space, tab, line feed, carriage return, form feed and vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\x0b"

# A decimal number as the frequency parser accepts it: optional sign, digits with an
# optional point, optional exponent. NaN, Inf and hexadecimal forms are rejected.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The short genomic locus inside a raw position, such as chr2:g.1000. chrM has no match.
LOCUS_PATTERN = r"chr[XY0-9]+:g\.[0-9]+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_field(c: str | Column) -> Column:
    """Trim ASCII white space, drop one enclosing pair of double quotes, empty -> null.

    This is what a tab-separated reader with white-space trimming and quote handling
    produces for one field. The text ``NA`` is kept as text. The pattern runs only
    on fields that start with a quote.
    """
    trimmed = F.btrim(col_of(c), F.lit(ASCII_WHITESPACE))
    unquoted = F.when(
        trimmed.startswith('"'), F.regexp_replace(trimmed, r'(?s)^"(.*)"$', "$1")
    ).otherwise(trimmed)
    return F.nullif(unquoted, F.lit(""))


def round2(x: str | Column) -> Column:
    """Round to two decimals by picking the nearer of the two candidate doubles.

    ``lo = floor(100x)/100`` and ``hi = ceil(100x)/100``; on equal distance the
    candidate whose hundredths count is even wins, so 0.625 (stored just below
    0.625) gives 0.62, where half-up and half-even rounding of the decimal value
    give 0.63 and 0.62 at different inputs.
    """
    x = col_of(x)
    scaled = x * 100
    fl = F.floor(scaled)
    lo = fl / 100
    hi = F.ceil(scaled) / 100
    below = x - lo
    above = hi - x
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(below < above, lo)
        .when(below == above, F.when(fl % 2 == 0, lo).otherwise(hi))
        .otherwise(hi)
    )


def vaf_from_coverage(coverage: str | Column) -> Column:
    """Allele frequency from coverage text: the number before the first ``%``, over 100.

    Null when the coverage is null or the text before ``%`` is not a decimal number
    (``NA`` for instance). A copy-number line such as ``130% (CNV)`` parses to 1.3.
    """
    head = F.btrim(F.substring_index(col_of(coverage), "%", 1), F.lit(ASCII_WHITESPACE))
    number = F.when(head.rlike(DECIMAL_NUMBER), head.try_cast("double"))
    return number / 100


def locus_of(pos_raw: str | Column) -> Column:
    """First ``chr<N>:g.<start>`` inside a raw position; null when absent."""
    return F.regexp_substr(col_of(pos_raw), F.lit(LOCUS_PATTERN))


def chrom_num_of(locus: str | Column) -> Column:
    """Chromosome number of a short locus as an int; null for X, Y and null loci."""
    digits = F.regexp_extract(col_of(locus), r"^chr([0-9]+):", 1)
    return F.when(digits != "", digits.try_cast("int"))


def chromosome_of(locus: str | Column) -> Column:
    """Chromosome name of a short locus: the text between ``chr`` and ``:``."""
    name = F.regexp_extract(col_of(locus), r"^chr([^:]+):", 1)
    return F.when(name != "", name)


def pos_num_of(locus: str | Column) -> Column:
    """Base position after ``:g.`` of a short locus as a bigint."""
    digits = F.regexp_extract(col_of(locus), r":g\.([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def chromosome_order(locus: str | Column) -> Column:
    """Sort key for chromosomes 1..22, then X (23), Y (24); null for anything else."""
    name = chromosome_of(locus)
    return (
        F.when(name == "X", F.lit(23))
        .when(name == "Y", F.lit(24))
        .otherwise(chrom_num_of(locus))
    )


def shortest_decimal(x: str | Column) -> Column:
    """Write ``round2(x)`` in shortest decimal form: 68.0 -> ``68``, 45.80 -> ``45.8``."""
    fixed = F.format_string("%.2f", round2(x))
    no_zeros = F.regexp_replace(fixed, r"0+$", "")
    return F.regexp_replace(no_zeros, r"\.$", "")
