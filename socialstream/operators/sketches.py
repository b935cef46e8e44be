"""Approximate aggregates with bounded error and bounded memory per group.

- Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): a sketch
  stays a short list while a group has few values and never grows past
  ``2**lg_k`` registers, it aggregates partially on the map side, and
  sketches of finer windows can be unioned into coarser ones.
- Quantiles use ``percentile_approx``, whose result is an actual input value
  whose rank is within ``rows / accuracy`` of the requested one.
- Heavy hitters use frequent-items sketches (``approx_top_k``): a sketch
  tracks a bounded number of items per group, aggregates partially on the map
  side, and its counts are off by at most ``epsilon`` of the group's rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Approximate distinct count (HLL; relative standard error about ``1.04 / 2**(lg_k/2)``)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(col: Column | str, quantiles: Sequence[float], accuracy: int = 10000) -> Column:
    """Array of approximate quantiles; each is an input value within ``1/accuracy`` of the rank."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def approx_top_k(df: DataFrame, group: str, item: str, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    """Up to ``k`` heavy hitters per group: ``group, item, estimate``.

    A sketch with room for ``m`` items errs by at most ``3.5 / m`` of the rows.
    """
    tracked = max(k, math.ceil(3.5 / epsilon))
    top = F.call_function("approx_top_k", F.col(item), F.lit(k), F.lit(tracked))
    return (
        df.where(F.col(item).isNotNull())
        .groupBy(group)
        .agg(top.alias("top"))
        .select(group, F.inline("top").alias(item, "estimate"))
    )
