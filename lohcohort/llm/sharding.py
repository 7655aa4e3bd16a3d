"""Shards of bounded size by extendible hashing.

A row's place is the leading bits of its id's hash. The directory starts with the empty
prefix; a bucket that holds more than the byte limit is split on the next bit, and only
that bucket, until every bucket fits. Adding rows later splits the buckets that overflow
and leaves all other shards as they are. Sizes per prefix are summed on the executors;
the driver holds the single numbers it needs to choose the depth, never the directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lohcohort.llm.storage import keep

#: Levels summed at once below the depth at which an even spread would fit.
LEVELS = 8
BITS = 63


def prefix(place: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a place, as a number."""
    return F.call_function("shiftright", place, (F.lit(BITS) - depth).cast("int"))


def _split(sizes: DataFrame, limit: int, start: int, end: int) -> DataFrame:
    """Buckets of the shallowest depth in [start, end] that fit, from sizes per prefix at ``end``.

    At ``end`` a bucket that still does not fit is returned with ``fits`` false. Every
    prefix at ``end`` appears once, with the depth of the bucket that holds it.
    """
    levels = sizes.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(end))))
    of_level = F.call_function("shiftright", F.col("slot"), (F.lit(end) - F.col("depth")).cast("int"))
    buckets = levels.groupBy("depth", of_level.alias("bucket")).agg(F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
    fits = (F.col("bytes") <= limit) | (F.col("low") == F.col("high"))
    entry = levels.select("slot", "depth", of_level.alias("bucket")).join(buckets.withColumn("fits", fits), ["depth", "bucket"])
    # The shallowest bucket that fits, or the deepest one when none does.
    rank = F.when(F.col("fits"), F.col("depth")).otherwise(F.lit(1000) - F.col("depth"))
    chosen = entry.groupBy("slot").agg(F.min_by(F.struct("depth", "bucket", "bytes", "fits"), rank).alias("b"))
    return chosen.select("slot", "b.*")


def assign_shards(rows: DataFrame, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``rows``: id, ``n_bytes``, ``shard`` and the shard's ``depth`` and ``shard_bytes``.

    ``shard`` is the prefix with a leading one bit, so prefixes of different depths never
    clash. No shard exceeds ``limit`` bytes of UTF-8 text unless it holds a single id:
    rows that repeat an id stay together, as does one text longer than the limit. Null
    texts count zero bytes, null ids share one place; an empty table gives an empty result.
    """
    placed = keep(
        rows.select(
            F.col(id_column).alias("id"),
            F.coalesce(F.octet_length(F.col(text_column)), F.lit(0)).cast("long").alias("n_bytes"),
            F.call_function("shiftrightunsigned", F.xxhash64(F.col(id_column)), F.lit(1)).alias("place"),
        )
    )
    total = placed.agg(F.sum("n_bytes")).first()[0] or 0
    even = max(0, (total // limit).bit_length())
    start, end = 0, min(BITS, even + LEVELS // 2)
    left, found = placed, []
    while True:
        sizes = left.groupBy(prefix(F.col("place"), end).alias("slot")).agg(
            F.sum("n_bytes").alias("bytes"), F.min("place").alias("low"), F.max("place").alias("high")
        )
        directory = keep(_split(sizes, limit, start, end))
        slot = prefix(F.col("place"), end) == F.col("slot")
        done = directory.filter("fits")
        found.append((left, done, slot))
        open_slots = directory.filter("not fits")
        if end == BITS or open_slots.isEmpty():
            break
        left = left.join(open_slots.select("slot"), slot, "left_semi")
        start, end = end + 1, min(BITS, end + LEVELS)
    shard = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("depth").cast("int")) + F.col("bucket")
    parts = [
        part.join(directory, slot).select(
            F.col("id").alias(id_column), "n_bytes", shard.alias("shard"), "depth", F.col("bytes").alias("shard_bytes")
        )
        for part, directory, slot in found
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def write_shards(rows: DataFrame, path: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write ``rows`` below ``path``, one folder ``shard=<n>`` for each shard, overwriting nothing.

    Ids must be unique and not null, and no column may be named ``shard``, as the folders are. The rows of a shard meet in one task, whose size the
    limit bounds, and so form one file.
    """
    shards = assign_shards(rows, limit, id_column, text_column).select(F.col(id_column).alias("id"), "shard")
    joined = rows.select(F.col(id_column).alias("id"), F.struct(*rows.columns).alias("row")).join(shards, "id")
    joined.repartition("shard").select("row.*", "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, at most 16 MiB of text each."""
    return assign_shards(spark.read.parquet(f"{tables}/documents.parquet"), 16 * 2**20)
