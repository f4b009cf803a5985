"""Row fingerprints and deterministic pseudorandom numbers, computed by hashing row values.

Unlike ``rand``, the results are independent of partitioning and reproducible across task
retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcast.functions.columns import quoted


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the given columns as two longs."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, "a") from ("a", null).
    hash_args = ", ".join(
        f"{column} is null, {column}" for column in map(quoted, columns)
    )
    return [F.expr(f"xxhash64({seed}, {hash_args})") for seed in (1, 2)]


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a deterministic uniform value in ``[0, 1)`` per key. Different salts give independent draws."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}/{seed}"), *keys), 11) / float(
        2**53
    )


def uniform_below(
    bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a deterministic uniform integer in ``[0, bound)`` per key."""
    return F.floor(uniform(seed, salt, *keys) * bound)
