"""Summary reports for moderators and pipeline operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.numbers import sign
from tonewatch.functions.time import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    to_utc_date,
)
from tonewatch.functions.verdicts import top_prediction
from tonewatch.operators.alerts import MOSTLY_NEGATIVE_THRESHOLD
from tonewatch.operators.averages import LATE_AFTER_SECONDS, is_late_arrival
from tonewatch.operators.profiles import compute_category_shares
from tonewatch.operators.ranking import top_per_group
from tonewatch.schemas import COMPOUND, POLARITY, POST_KEY, POST_VERSION_FIELDS

# Differences below this tolerance are floating-point summation error.
_EPSILON = 1e-9


def _is_negative() -> Column:
    return F.col(COMPOUND) < 0


def daily_summary(comments: DataFrame) -> DataFrame:
    """Aggregate volume, negativity and toxicity of stored comments per community and UTC day."""
    return comments.groupBy("subreddit", to_utc_date("api_timestamp").alias("day")).agg(
        F.count("*").alias("n_comments"),
        F.count_distinct("author").alias("n_authors"),
        F.count_if(_is_negative()).alias("n_negative"),
        F.count_if("is_toxic").alias("n_toxic"),
        F.count_if(_is_negative() & F.col("is_toxic")).alias("n_both"),
        F.avg(COMPOUND).alias("compound_avg"),
    )


def most_toxic_authors(comments: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` authors per community, ranked by toxic then negative comment count."""
    authors = (
        comments.dropna(subset=["subreddit", "author"])
        .groupBy("subreddit", "author")
        .agg(
            F.count("*").alias("n_comments"),
            F.count_if("is_toxic").alias("n_toxic"),
            F.count_if(_is_negative()).alias("n_negative"),
            F.max(F.when(F.col("is_toxic"), F.col("api_timestamp"))).alias(
                "last_toxic_at"
            ),
        )
        .filter(F.col("n_toxic") > 0)
    )
    sort_keys = [F.desc("n_toxic"), F.desc("n_negative"), F.asc("author")]
    top_authors = top_per_group(authors, ["subreddit"], sort_keys, k, "author_rank")
    return top_authors.select("subreddit", "author_rank", *authors.columns[1:])


def agreement_table(scored: DataFrame) -> DataFrame:
    """Cross-tabulate the signs of the two sentiment scores with the toxicity ``verdict``."""
    signs = scored.filter(F.col(COMPOUND).isNotNull()).select(
        sign(F.col(COMPOUND)).alias("compound_sign"),
        sign(F.col(POLARITY), zero_below=_EPSILON).alias("polarity_sign"),
        "verdict",
    )
    return compute_category_shares(signs, signs.columns, "n_messages")


def compare_title_and_comment_sentiment(submissions: DataFrame) -> DataFrame:
    """Compare the title sentiment of stored submissions with their comments', per community.

    The correlation is null when it would not be meaningful: with fewer than three submissions, or
    when either score is constant.
    """
    title_score = F.col(COMPOUND)
    comments_score = F.col(f"{COMPOUND}_of_comments")
    min_range = F.least(
        *(F.max(score) - F.min(score) for score in (title_score, comments_score))
    )
    # Spark's built-in corr raises an error for a constant column in ANSI mode.
    stddev_product = F.stddev_pop(title_score) * F.stddev_pop(comments_score)
    pearson = F.try_divide(F.covar_pop(title_score, comments_score), stddev_product)
    is_mostly_negative = F.col("negative_comment_rate") >= MOSTLY_NEGATIVE_THRESHOLD
    return (
        submissions.filter(
            F.isnotnull("subreddit")
            & title_score.isNotNull()
            & comments_score.isNotNull()
        )
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_submissions"),
            F.count_if(is_mostly_negative).alias("n_mostly_negative"),
            F.avg(title_score).alias("title_avg"),
            F.avg(comments_score).alias("comments_avg"),
            F.when((F.count("*") >= 3) & (min_range >= _EPSILON), pearson).alias(
                "correlation"
            ),
        )
    )


def lateness_by_topic(
    comments: DataFrame, allowed_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Summarise lag, late arrivals and duplicates of parsed comment messages per topic."""
    lag_seconds = micros_between("api_timestamp", "sent_at") / MICROS_PER_SECOND
    return comments.groupBy("topic").agg(
        F.count("*").alias("n_messages"),
        (F.count("*") - F.count_distinct(*POST_KEY)).alias("n_repeats"),
        F.count_if(is_late_arrival(allowed_seconds)).alias("n_late"),
        F.avg(lag_seconds).alias("mean_lag_seconds"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )


def find_outdated_alerts(scored: DataFrame) -> DataFrame:
    """Return comments that triggered negative alerts but whose latest version is not negative.

    Alerts cannot be retracted, so moderators can use this to dismiss them from their reports.
    """
    latest = F.max_by(
        F.struct("subreddit", "sent_at", COMPOUND), F.struct(*POST_VERSION_FIELDS)
    )
    return (
        scored.groupBy(*POST_KEY)
        .agg(
            latest["subreddit"].alias("subreddit"),
            F.count_if(_is_negative()).alias("n_alerts"),
            F.min(COMPOUND).alias("lowest_compound"),
            latest[COMPOUND].alias("last_compound"),
            latest["sent_at"].alias("last_sent_at"),
        )
        .filter((F.col("n_alerts") > 0) & (F.zeroifnull("last_compound") >= 0))
    )


def service_health(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Summarise the toxicity service's reply coverage and latency per hour of ``sent_at``.

    A comment without a usable reply defaults to non-toxic, so outages are only visible here.
    """
    is_usable = top_prediction("scores").isNotNull().alias("usable")
    distinct_replies = replies.select("message_id", "replied_at", is_usable).distinct()
    latency_seconds = micros_between("sent_at", "replied_at") / MICROS_PER_SECOND
    return (
        messages.join(distinct_replies, "message_id", "left")
        .groupBy(period_start("sent_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.isnull("usable")).alias("n_unanswered"),
            F.count_if(~F.col("usable")).alias("n_unusable"),
            (F.count_if("usable") / F.count("*")).alias("checked_share"),
            F.avg(latency_seconds).alias("mean_latency_seconds"),
            F.max(latency_seconds).alias("max_latency_seconds"),
        )
    )
