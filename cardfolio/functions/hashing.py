"""Deterministic hashes and pseudo-random values.

Every value is a function of a seed and the row's key, so it does not change
with partitioning, task retries or reruns, as ``rand()`` and ``uuid()`` would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, pmod, substring, xxhash64

DEFAULT_SEED = 42


def _digest(salt: str, key: Column, seed: int) -> Column:
    return md5(concat(lit(f"{seed}|{salt}|"), key.cast("string")))


def text_hash(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return an unsigned 32-bit hash that any system with MD5 can reproduce, or null for a null key."""
    return conv(substring(_digest("hash", key, seed), 1, 8), 16, 10).cast("bigint")


def stable_uuid(salt: str, key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Generate a deterministic UUID in version 4 format from a salt and key."""
    digest = _digest(salt, key, seed)
    return concat(
        substring(digest, 1, 8),
        lit("-"),
        substring(digest, 9, 4),
        lit("-4"),
        substring(digest, 14, 3),
        lit("-8"),
        substring(digest, 18, 3),
        lit("-"),
        substring(digest, 21, 12),
    )


def stable_random_int(
    salt: str, key: Column, upper_bound: Column | int, seed: int = DEFAULT_SEED
) -> Column:
    """Generate a deterministic uniform integer in ``[0, upper_bound)``. Different salts give independent values."""
    return pmod(xxhash64(lit(f"{seed}|{salt}"), key), lit(upper_bound))
