"""A made-up normal/tumor pair whose cases exercise every rule of the analysis.

Each case is one locus: normal and tumor allele percentages (``None`` for no line,
``"CNV"`` for a copy-number line, a list for repeated lines, ``"null"`` for a line
with no coverage). All values are invented for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

HEADER = (
    "Index\tGene\tTranscript\tName\tLocation\tPos.\tType\tNuc Change\tCoverage\tAA Change\tCondition\t"
    "Annotation\tHint\tweb Ref.\tc. HGVS\tp. HGVS\tmut Entry\tmut Effect\tTValidation\tMValidation\t"
    "Weighting\tFilter Step\tMutDB:Classification\tgnomAD:AF"
)

# case: (gene, locus, normal, tumor)
CASES = {
    1: ("G1", "chr1:g.100", 50, 25),
    2: ("G1", "chr1:g.20", 50, 75),
    3: ("G1", "chr2:g.300", 50, 50),
    4: ("G2", "chr2:g.400", 50, 40),
    5: ("G2", "chr2:g.500", 50, 60),
    6: ("G2", "chr10:g.600", 52, 65),
    7: ("G3", "chr10:g.700", 45, 100),
    8: ("G3", "chrX:g.800", 55, 30),
    9: ("G3", "chrY:g.900", 48, 0),
    10: ("G4", "chr3:g.1000", 50, None),
    11: ("G4", "chr3:g.1100", [44, 56], 20),
    12: ("G4", "chr4:g.1200", 50, [20, 80]),
    13: (None, "chr5:g.1300", 50, 30),
    14: ("PMS2", "chr7:g.1400", 50, 25),
    15: ("G5", "chr6:g.1500", "CNV", "CNV"),
    16: ("G5", "chr6:g.1600", "CNV", 35),
    17: ("G5", "chr11:g.1700", None, [31, 31]),
    18: ("G5", "chr1:g.1800", None, "null"),
    19: ("G6", "chr17:g.1900", 5.6, 53),
    20: ("G6", "chrM:g.73", None, 12),
}

NORMAL_FILE = "/exports/edge case/normal.txt"
TUMOR_FILE = "/exports/edge case/tumor.txt"
PAIR = "EDGE-1"


def _coverage(value):
    if value == "CNV":
        return "50% (CNV)"
    if value == "null":
        return None
    return f"{value}% (100)"


def _values(value):
    if value is None:
        return []
    return value if isinstance(value, list) else [value]


def line_rows() -> list[tuple]:
    rows = []
    counters = {NORMAL_FILE: 0, TUMOR_FILE: 0}
    for case, (gene, locus, normal, tumor) in CASES.items():
        for path, side in ((NORMAL_FILE, normal), (TUMOR_FILE, tumor)):
            for value in _values(side):
                counters[path] += 1
                rows.append(
                    {
                        "file_path": path,
                        "line_no": counters[path],
                        "gene": gene,
                        "pos_raw": f"1   [{locus} (hg19)]",
                        "coverage": _coverage(value),
                        "hgvs_c": f"c.{case}A>G",
                    }
                )
    return rows


CALL_FIELDS = [
    "idx", "gene", "transcript", "target_name", "location", "pos_raw", "variant_type", "nuc_change",
    "coverage", "aa_change", "condition_flag", "annotation", "hint", "web_ref", "hgvs_c", "hgvs_p",
    "mut_entry", "mut_effect", "t_validation", "m_validation", "weighting", "filter_step", "mutdb_class",
    "gnomad_af",
]
CALLS_SCHEMA = "file_path string, line_no int, " + ", ".join(f"{c} string" for c in CALL_FIELDS)
MANIFEST_SCHEMA = "pair_id string, role string, file_path string, uploaded_at timestamp, header_line string"


def calls(spark: SparkSession) -> DataFrame:
    data = []
    for r in line_rows():
        data.append(tuple([r["file_path"], r["line_no"]] + [r.get(c) for c in CALL_FIELDS]))
    return spark.createDataFrame(data, CALLS_SCHEMA)


def manifest(spark: SparkSession) -> DataFrame:
    when = datetime(2025, 1, 1, 12, 0, 0)
    return spark.createDataFrame(
        [(PAIR, "normal", NORMAL_FILE, when, HEADER), (PAIR, "tumor", TUMOR_FILE, when, HEADER)], MANIFEST_SCHEMA
    )


def case_of(hgvs_c: str | None) -> int:
    return int(hgvs_c[2:-3])
