"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.session import SKEW_JOIN_CONF, defaults_while
from tonewatch.workspace import materialize

# A hash table of this many ids takes about 50 MB.
MAX_BROADCAST_IDS = 1_000_000


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a table in the shared directory, with skew join handling enabled.

    Spark cannot split a skewed key if the other side of the join was just aggregated by that key,
    which is another reason to materialize that side first.
    """
    with defaults_while(rows.sparkSession, SKEW_JOIN_CONF):
        return materialize(rows, label)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``ids`` has at most ``MAX_BROADCAST_IDS`` rows.

    Expects a materialized DataFrame with a few fixed-width columns.
    """
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def filter_by_ids(docs: DataFrame, ids: DataFrame, join_type: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) documents whose ``doc_id`` is in the materialized ``ids``.

    A small id table is broadcast to avoid shuffling the text. A large one uses a shuffle join.
    """
    join_key = unique_column_name(docs, "listed")
    ids = broadcast_if_small(ids.select(F.col("doc_id").alias(join_key)))
    return docs.join(ids, F.col("doc_id") == F.col(join_key), join_type)
