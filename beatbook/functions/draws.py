"""Deterministic pseudo-random numbers derived from a key hash, independent of row order."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

SEED = 42


def hash_uniform(key: Column, salt: str, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniform value in [0, 1), reproducible in any engine that supports MD5.

    Uses the first 32 bits of the digest of ``seed:salt:key``. Different salts give independent values.
    """
    digest = md5(concat(lit(f"{seed}:{salt}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32
