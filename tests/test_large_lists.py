"""Lexicons and word lists that are too large to ship change the plan, and nothing else."""

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import LEXICON, STOP_WORDS, comment, write_input_file, create_df
from tests.comparison import assert_same_table
from tonewatch.operators import lookup
from tonewatch.operators.sentiment import MAX_BROADCAST_ENTRIES, SentimentScorer
from tonewatch.operators.stop_words import StopWords
from tonewatch.plans import corpus
from tonewatch.session import defaults_while
from tonewatch.streaming import averages
from tonewatch.streaming.applications import Site, run_comment_application
from tonewatch.streaming.moderation import comment_moderation
from tonewatch.streaming.runner import await_all

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def unbroadcastable(spark, monkeypatch):
    """No list is small enough to broadcast, and Spark may not rearrange a skewed plan."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "_FREQUENT_KEYS", 2)
    with defaults_while(spark, NO_AQE_OR_BROADCAST_CONF):
        yield


def largest_partition_fraction(rows) -> float:
    sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_a_third_of_the_texts_alike_overloads_no_task(
    spark, scorer, stop_words, unbroadcastable
):
    own_text = F.concat(
        F.lit("not good w"),
        "id",
        F.when(F.col("id") % 50 == 0, " a sick").otherwise(""),
    )
    texts = spark.range(3000).withColumn(
        "raw", F.when(F.col("id") % 3 == 0, "the bad").otherwise(own_text)
    )
    joining_scorer = SentimentScorer(
        create_df(spark, "lexicon", LEXICON), max_shipped=3
    )
    joining_words = StopWords(create_df(spark, "stop_words", STOP_WORDS), max_inline=2)
    for joined, shipped in (
        (joining_scorer.score(texts, F.col("raw")), scorer.score(texts, F.col("raw"))),
        (joining_words.prepare(texts, "raw"), stop_words.prepare(texts, "raw")),
    ):
        placed = joined.withColumn("task", F.spark_partition_id()).toArrow()
        assert_same_table(placed.drop_columns("task"), shipped.toArrow())
        assert (
            max(placed["task"].value_counts().field("counts").to_pylist()) < 0.16 * 3000
        )


def test_a_frequent_word_is_not_shuffled(spark, unbroadcastable):
    word = (
        F.when(F.col("id") % 3 == 0, "the")
        .otherwise(F.col("id").cast("string"))
        .alias("word")
    )
    entries = spark.range(100).select(word, F.lit(1).alias("n")).distinct()
    found = lookup.join_lookup_table(
        spark.range(0, 3000, 1, 8).select(word), entries, ["word"]
    )
    assert found.agg(F.count("*"), F.sum("n")).first() == (3000, 1000 + 66)
    assert largest_partition_fraction(found.filter(F.zeroifnull("n") >= 0)) < 0.16


def test_phrases_need_no_shuffle_by_corpus_alone(spark, sample_dir, request, capsys):
    expected = corpus.word_cloud_phrases(spark, sample_dir).toArrow()
    request.getfixturevalue("unbroadcastable")
    phrases = corpus.word_cloud_phrases(spark, sample_dir)
    phrases.explain()
    joins = [
        line for line in capsys.readouterr().out.splitlines() if "SortMergeJoin" in line
    ]
    assert joins and all("word#" in join or "next#" in join for join in joins)
    assert_same_table(phrases.toArrow(), expected)


def test_all_averages_are_the_same_with_a_huge_lexicon_and_a_restart(
    spark, scorer, inbox, tmp_path
):
    small = create_df(spark, "lexicon", LEXICON)
    unused = spark.range(MAX_BROADCAST_ENTRIES).selectExpr(
        "concat('unused', id)", "'word'", "1", "1", "1"
    )
    huge = SentimentScorer(small.union(unused))

    def catch_up(scorer: SentimentScorer, name: str) -> list:
        site = Site(str(tmp_path / name))
        kinds = (
            averages.window_table,
            averages.hourly_table,
            averages.negative_share_table,
        )
        windows, hours, shares = (
            kind(f"{site.root}/{kind.__name__}") for kind in kinds
        )
        running = Site(f"{site.root}/alone").averages
        schedule = site.schedule()
        streams = [
            averages.start_running_averages(spark, inbox, scorer, running, schedule),
            averages.start_window_averages(spark, inbox, scorer, windows, schedule),
            averages.start_hourly_averages(
                spark, inbox, scorer, hours, site.quarantine, schedule
            ),
            averages.start_negative_share(spark, inbox, scorer, shares, schedule),
        ]
        job = comment_moderation(scorer, site.outputs(site.comments))
        run_comment_application(spark, inbox, job, site.averages, schedule)
        await_all(streams)
        last = [
            averages.get_latest_averages(table.read(spark))
            for table in (running, site.averages)
        ]
        return [*last, *(table.read(spark) for table in (windows, hours, shares))]

    draw = random.Random(4)
    bodies = ["not good", "very BAD day", "good but sick", "", None]
    messages = [
        comment(n, draw.choice(bodies), 20 * n, subreddit=draw.choice("ab"))
        for n in range(40)
    ]
    write_input_file(inbox.path, messages[:21])
    catch_up(huge, "huge")
    write_input_file(inbox.path, messages[21:])
    for resumed, plain in zip(catch_up(huge, "huge"), catch_up(scorer, "small")):
        assert not plain.isEmpty()
        assert_same_table(resumed.toArrow(), plain.toArrow())
