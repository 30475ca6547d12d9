"""Seeded, partition-independent pseudo-random numbers.

``rand()`` depends on how rows fall into partitions.  These draws depend only
on a seed and the row's own key, so reruns and repartitioned inputs give the
same result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def seeded_uniform(seed: int, *keys: Column) -> Column:
    """A uniform double in [0, 1) drawn from ``xxhash64(seed, keys...)``."""
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return h.bitwiseAND(F.lit(_MASK_53)).cast("double") / F.lit(float(1 << 53))
