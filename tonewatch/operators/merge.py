"""Upsert new row versions into a keyed table and report the action taken for each key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.ranking import latest_per_key
from tonewatch.sources.store import KeyedTable, new_batch_name
from tonewatch.workspace import materialize

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def merge_into(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Upsert the updates that are newer than the table's rows and return a per-key report.

    The report holds the merged table's rows, the ``action`` taken, and for updated keys the
    replaced row as the struct ``previous``. The merge is idempotent: repeating it writes nothing
    to the table.
    """
    key_cols = list(table.key)
    value_cols = [column for column in table.schema if column not in key_cols]
    target = table.read(updates.sparkSession).select(
        *key_cols, F.struct(*value_cols).alias("stored")
    )
    latest_updates = latest_per_key(updates, key_cols, table.version)
    source = latest_updates.select(*key_cols, F.struct(*value_cols).alias("offered"))

    target_version, source_version = (
        F.struct(*(f"{side}.{name}" for name in table.version))
        for side in ("stored", "offered")
    )
    is_newer = F.col("offered").isNotNull() & (source_version > target_version)
    action = (
        F.when(F.col("stored").isNull(), INSERTED)
        .when(is_newer, UPDATED)
        .otherwise(KEPT)
    )
    merged_values = F.when(action == KEPT, F.col("stored")).otherwise(F.col("offered"))
    merged = target.join(source, key_cols, "full").select(
        *key_cols,
        merged_values.alias("winner"),
        action.alias("action"),
        F.when(action == UPDATED, F.col("stored")).alias("previous"),
    )
    report = materialize(
        merged.select(*key_cols, "winner.*", "action", "previous"), "merge"
    )
    changes = report.filter(F.col("action") != KEPT)
    if not changes.isEmpty():
        table.write(changes, new_batch_name("merge"))
    return report
