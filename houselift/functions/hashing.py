"""Seeded, partition-independent random assignment of rows.

``DataFrame.randomSplit`` draws per partition, so the same rows land in other
splits when the input is partitioned differently or recomputed after an
executor loss. Hashing the row's own values with a seed gives every row a
fixed uniform number instead: reruns, retries and repartitioning never move a
row to another split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def uniform(seed: int, cols: Sequence[str | Column]) -> Column:
    """A number in [0, 1) that depends only on the seed and the given values."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def assign_split(seed: int, cols: Sequence[str | Column], weights: Sequence[float],
                 names: Sequence[str]) -> Column:
    """Name of the split a row falls in, by cumulative normalised weights."""
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must be non-empty and of equal length")
    total = float(sum(weights))
    u = uniform(seed, cols)
    expr = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = F.when(u < F.lit(edge), F.lit(name)) if expr is None else expr.when(u < F.lit(edge), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)
