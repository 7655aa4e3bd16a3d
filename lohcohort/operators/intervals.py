"""Bootstrap intervals of purity, which also hold for pairs with few or scattered sites."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lohcohort.functions.stats import hundredths
from lohcohort.operators.loh import is_informative

#: Resamples of each pair. The share of means below a bound is then within 0.01 of the stated one in all but one of ten thousand pairs.
RESAMPLES = 4000
#: Numbers a block of resamples may hold.
CELLS = 1 << 20


def resampled_totals(values: np.ndarray, counts: np.ndarray, seed: int, resamples: int = RESAMPLES) -> np.ndarray:
    """Sorted totals of resamples as large as the original, which has each value as often as ``counts`` says.

    How often a value is drawn is drawn itself, so the work does not grow with the counts.
    """
    random = np.random.default_rng(seed)
    shares = counts / counts.sum()
    block = max(CELLS // len(values), 1)
    sizes = [min(block, resamples - start) for start in range(0, resamples, block)]
    return np.sort(np.concatenate([random.multinomial(counts.sum(), shares, size) @ values for size in sizes]))


def purity_bootstrap(analyzed: DataFrame, pairs: DataFrame, coverage: float = 0.95) -> DataFrame:
    """Each pair's purity with the bounds that hold ``coverage`` of its resampled means.

    The CIS and TRANS site purities of a pair are drawn from with replacement. Draws depend
    on the pair's id and values alone, so neither a rerun nor other pairs change a row.
    Without a value, ``n_used`` is 0 and the rest null.
    """
    values = analyzed.filter(is_informative()).groupBy("pair_id", hundredths("purity_pct").alias("value")).count()
    # Equal values are one row, so a pair has at most a few thousand.
    by_pair = values.groupBy("pair_id").agg(F.sort_array(F.collect_list(F.struct("value", "count"))).alias("found"))
    columns = by_pair.select("pair_id", F.col("found.value").alias("values"), F.col("found.count").alias("counts"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for pair_id, values, counts in frame.itertuples(index=False):
                totals = resampled_totals(values, counts, zlib.crc32(pair_id.encode()))
                outside = (1 - coverage) / 2
                lower, upper = (totals[int(np.ceil(share * len(totals))) - 1] for share in (outside, 1 - outside))
                n = counts.sum()
                rows.append((pair_id, n, *(total / (100 * n) for total in (values @ counts, lower, upper))))
            yield pd.DataFrame(rows, columns=["pair_id", "n_used", "purity_pct", "lower_pct", "upper_pct"])

    bounds = columns.mapInPandas(run, "pair_id string, n_used long, purity_pct double, lower_pct double, upper_pct double")
    return pairs.join(bounds, "pair_id", "left").fillna(0, ["n_used"])
