"""Deterministic Gaussian noise from column values.

``randn`` depends on how rows are partitioned, so reruns and retries could
differ. Here two uniform numbers come from 64-bit hashes of a seed and the row's
key columns, and the Box-Muller transform turns them into a standard normal
value: the same key always gets the same noise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def _uniform(seed: int, salt: int, keys: list[Column]) -> Column:
    """A uniform value in (0, 1) from the hash of the seed, a salt and the keys."""
    bits = F.shiftright(F.xxhash64(F.lit(seed), F.lit(salt), *keys), 11)
    positive = F.when(bits < 0, bits + F.lit(1 << 53)).otherwise(bits)
    return (positive.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def standard_normal(seed: int, *keys: Column) -> Column:
    """N(0, 1) noise that depends only on ``seed`` and the key columns."""
    u1 = _uniform(seed, 1, list(keys))
    u2 = _uniform(seed, 2, list(keys))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
