"""Deterministic row IDs and pseudo-random sort keys, derived only from a row's key."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_uuid(table: str, name: Column | str, timestamp: Column | str) -> Column:
    """Return a UUID (version 8, from SHA-256) for the row of ``table`` keyed by name and timestamp.

    The value is stable across task retries and batch replays, so an alert's UUID always matches
    the stored row.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(table), F.unix_micros(timestamp), name), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def random_key(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit hash. Sorting by it gives a reproducible random order.

    Keys with different salts are independent even if they use the same seed.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)
