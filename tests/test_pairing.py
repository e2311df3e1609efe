"""Tests for memory usage when matching comments to classifier replies, using synthetic data."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import functions as F

from tests.builders import comment, write_input_file, reply, values
from tonewatch.streaming.moderation import comment_moderation_by_replies


def test_matched_comment_backlog_is_processed_in_small_arrow_batches(
    spark, scorer, site, inbox, tmp_path
):
    @F.arrow_udf("int")
    def batch_size(ids: pa.Array) -> pa.Array:
        return pa.array([len(ids)] * len(ids), pa.int32())

    def moderate(comments_df):
        return job.moderate(comments_df.withColumn("upvotes", batch_size("message_id")))

    message_ids = range(3000)
    write_input_file(inbox.path, map(comment, message_ids))
    replies_path = write_input_file(
        tmp_path / "replies", map(reply, message_ids[::2]), "classifier_replies"
    )
    job = comment_moderation_by_replies(
        scorer, site.outputs(site.comments), replies_path
    )
    replace(job, moderate=moderate).start(
        spark, inbox, site.schedule()
    ).awaitTermination()

    stored_rows = values(site.comments.read(spark), "id", "is_toxic", "upvotes")
    assert [row[:2] for row in stored_rows] == sorted(
        (f"c{n}", n % 2 == 0) for n in message_ids
    )
    assert max(size for *_, size in stored_rows) <= 1000
