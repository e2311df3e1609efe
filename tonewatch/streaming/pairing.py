"""Stateful join of a message stream with the toxicity service's reply stream.

Spark's stream-stream outer join delays an unmatched message until new data advances the watermark,
drops replies that arrive after that, and keeps even matched rows in state. This join emits each
message immediately and keeps only unmatched rows in state.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tonewatch.functions import verdicts
from tonewatch.schemas import IS_CORRECTION, to_ddl
from tonewatch.sources.tables import TABLE_SCHEMAS
from tonewatch.sources.topics import read_parquet_stream
from tonewatch.streaming.state import apply_watermark

# Serialize these functions with the task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bucket up to 1,024 consecutive message IDs into one state row. A batch then touches few state
# rows and joins each bucket's messages in a single vectorised step.
_BUCKET_BITS = 10
_REPLY_FIELDS = {"replied_at": "timestamp", "verdict": "string"}


def stream_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``message_id``, ``replied_at`` and ``verdict`` from the replies in a folder.

    Replies are deduplicated within each Arrow batch to avoid shuffling a burst of duplicates.
    """
    verdict = verdicts.verdict(verdicts.top_prediction("scores")).alias("verdict")
    replies = read_parquet_stream(spark, path, TABLE_SCHEMAS["classifier_replies"])
    reply_verdicts = replies.select("message_id", "replied_at", verdict)
    return reply_verdicts.mapInArrow(
        _deduplicate_arrow_batches, to_ddl({"message_id": "bigint", **_REPLY_FIELDS})
    )


def join_with_replies(
    messages: DataFrame,
    replies: DataFrame,
    max_disorder: int | None = None,
    timeout_seconds: int = 0,
    by_reading: bool = False,
) -> DataFrame:
    """Emit each message immediately, with ``replied_at`` and ``verdict`` if already known.

    If a reply is read after its message, the message is emitted again with ``is_correction`` set.
    Unmatched rows stay in state indefinitely unless ``max_disorder`` is set, in which case they are
    kept for at least ``timeout_seconds`` of event time. ``by_reading`` uses processing time
    instead, so no row is ever late and an idle stream does not hold back the watermark.
    """
    value_dtypes = dict(messages.drop("message_id").dtypes) | _REPLY_FIELDS

    def with_watermark(stream: DataFrame, timestamp: Column) -> DataFrame:
        time_cols = {"clock": timestamp, "millis": F.unix_millis(timestamp)}
        return apply_watermark(stream.withColumns(time_cols), "clock", max_disorder)

    def prepare_join_side(
        stream: DataFrame, time_col: str, is_reply: bool
    ) -> DataFrame:
        # Cast to strings so nullable numbers and timestamps pass through pandas unchanged.
        string_cols = {
            name: _cast_to_string(name, dtype)
            for name, dtype in stream.drop("message_id").dtypes
        }
        df = stream if by_reading else with_watermark(stream, F.col(time_col))
        return df.withColumns(string_cols | {"is_reply": F.lit(is_reply)})

    combined = prepare_join_side(messages, "sent_at", False).unionByName(
        prepare_join_side(replies, "replied_at", True), allowMissingColumns=True
    )
    if by_reading:
        combined = with_watermark(combined, F.current_timestamp())
    has_timeout = max_disorder is not None
    output_schema = {
        "message_id": "bigint",
        **dict.fromkeys(value_dtypes, "string"),
        IS_CORRECTION: "boolean",
    }
    bucketed = combined.withColumn(
        "neighbours", F.shiftright("message_id", _BUCKET_BITS)
    )
    joined = bucketed.groupBy("neighbours").applyInPandasWithState(
        partial(
            _join_with_state,
            list(output_schema),
            timeout_seconds * 1000 if has_timeout else None,
        ),
        to_ddl(output_schema),
        "waiting binary",
        "append",
        (
            GroupStateTimeout.EventTimeTimeout
            if has_timeout
            else GroupStateTimeout.NoTimeout
        ),
    )
    return joined.withColumns(
        {name: _cast_from_string(name, dtype) for name, dtype in value_dtypes.items()}
    )


def _cast_to_string(name: str, dtype: str) -> Column:
    return (F.unix_micros(name) if dtype == "timestamp" else F.col(name)).cast("string")


def _cast_from_string(name: str, dtype: str) -> Column:
    column = F.col(name)
    return (
        F.timestamp_micros(column.cast("bigint"))
        if dtype == "timestamp"
        else column.cast(dtype)
    )


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(batch.column_names, False).aggregate(
            []
        ).to_batches()


def _join_with_state(
    columns: list[str],
    patience_millis: int | None,
    _: tuple,
    arrivals: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    pdfs = (
        [pa.ipc.deserialize_pandas(state.get[0]).assign(waited=True)]
        if state.exists
        else []
    )
    pdfs += [pdf.assign(waited=False) for pdf in arrivals]
    rows = pd.concat(pdfs, ignore_index=True)
    rows = rows[~(rows["is_reply"] & rows.duplicated(["message_id", "is_reply"]))]
    messages = rows[~rows["is_reply"]]
    replies = rows[rows["is_reply"]]

    ids = rows["message_id"]
    unmatched = rows[
        ~(ids.isin(messages["message_id"]) & ids.isin(replies["message_id"]))
    ]
    if len(unmatched):
        state.update(
            (pa.ipc.serialize_pandas(unmatched, preserve_index=False).to_pybytes(),)
        )
        if patience_millis is not None:
            deadline = int(unmatched["millis"].max()) + patience_millis
            state.setTimeoutTimestamp(max(deadline, state.getCurrentWatermarkMs() + 1))
    elif state.exists:
        state.remove()

    reply_verdicts = replies[["message_id", *_REPLY_FIELDS]]
    joined = messages.drop(columns=list(_REPLY_FIELDS)).merge(
        reply_verdicts, "left", "message_id"
    )
    new_or_corrected = joined[~joined["waited"] | joined["verdict"].notna()]
    yield new_or_corrected.rename(columns={"waited": IS_CORRECTION})[columns]
