"""Skew-resistant joins on words and texts, where a single key can account for much of the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 2**20

_BYTES_PER_ROW = 64
# These limits keep the broadcast hot keys and their lookup rows to a few megabytes at most.
_FREQUENT_KEYS = 10_000
_LONGEST_FREQUENT_KEY = 128
_EXACT_TYPES = ("string", "int", "bigint", "timestamp")


def join_lookup_table(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table of any size that has one row of numeric values per word.

    A small table is broadcast in full. For a large table, only the entries for hot keys are
    broadcast, since those would skew a shuffle. The remaining keys use a shuffle join.
    """
    key, key_bytes = list(key), F.octet_length(F.concat_ws("", *key))
    if (
        table.agg(F.sum(key_bytes + _BYTES_PER_ROW)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), key, "left")

    key_counts = rows.filter(key_bytes <= _LONGEST_FREQUENT_KEY).groupBy(key).count()
    hot_keys = F.broadcast(
        key_counts.orderBy(F.desc("count"), *key).limit(_FREQUENT_KEYS).select(key)
    )
    hot_entries = F.broadcast(table.join(hot_keys, key, "semi"))
    hot_rows = rows.join(hot_keys, key, "semi").join(hot_entries, key, "left")
    return hot_rows.unionByName(
        rows.join(hot_keys, key, "anti").join(table, key, "left")
    )


def salted_text_key(rows: DataFrame, text: Column | str) -> Column:
    """Build a join key from a hash of ``text``, salted with the row's ids, names and timestamps.

    Only equal texts share a key. The salt lets results be joined back without sending every copy
    of a frequent text to the same task.
    """
    salt = F.xxhash64(
        *(name for name, dtype in rows.dtypes if dtype in _EXACT_TYPES), text
    )
    return F.concat_ws(":", salt, F.sha2(text, 256))
