"""Portable, seeded hash of a row key.

``H(salt, key)`` is the first 15 hex digits of ``md5(salt + ':' + key)`` read
as a non-negative ``bigint`` below 2**60. It is the same in Spark and in any
SQL engine with ``md5``, so samples, splits and folds are reproducible from
the key alone: they do not depend on partitioning, row order or engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SPACE = 1 << HASH_BITS


def salt(seed: int | str, purpose: str) -> str:
    """Salt naming both seed and purpose, for example ``42:split``."""
    return f"{seed}:{purpose}"


def key_hash(salt_text: str, key: Column | str) -> Column:
    """``H(salt_text, key)`` as a bigint in ``[0, 2**60)``; null for a null key."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt_text + ":"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
