"""End-to-end CLI tests, from argument parsing to written outputs, using synthetic posts."""

import re
from pathlib import Path

import pytest

from tests.builders import (
    EPOCH,
    alert,
    comment,
    write_input_file,
    fetched_post,
    reply,
    submission,
    values,
)
from tonewatch.cli import batches, build_parser, main, streams
from tonewatch.sources.store import comments_table
from tonewatch.sources.topics import FolderTopics


@pytest.fixture
def run(spark, site, inbox, odd_dir, tmp_path):
    """Run a CLI command, replacing each ``{name}`` with a directory or input table path."""
    paths = {path.stem: path for path in Path(odd_dir).iterdir()}
    paths |= {"site": site.root, "inbox": inbox.path, "tmp": tmp_path, "data": odd_dir}
    return lambda command: main([arg.format(**paths) for arg in command.split()])


RUN_ONCE_ARGS = "--topics {inbox} --output {site} --once"


def test_moderate_comments_uses_output_and_threshold_options(
    spark, run, inbox, tmp_path
):
    write_input_file(inbox.path, [comment(1, "good"), comment(2, "great")])
    write_input_file(tmp_path / "replies", [reply(2)], "classifier_replies")
    run(
        "moderate-comments --lexicon {lexicon} --replies {tmp}/replies --threshold 0.5"
        " --table {tmp}/table --alerts {tmp}/alerts " + RUN_ONCE_ARGS
    )
    assert values(comments_table(f"{tmp_path}/table").read(spark), "id") == ["c1", "c2"]
    alerts = values(
        FolderTopics(f"{tmp_path}/alerts").read(spark), "topic", "message_id"
    )
    assert alerts == [("Negative_Comments", 1), ("Toxic_Comments", 2)]


def test_panels_read_compacted_application_averages(spark, run, inbox, tmp_path):
    write_input_file(inbox.path, [comment(1, "good")])
    run("comment-application --lexicon {lexicon} " + RUN_ONCE_ARGS)
    run("compact averages --table {site}/averages --output {tmp}/compacted")
    run(
        "panels --averages {tmp}/compacted --communities {communities} --start 2024-01-01"
        " --end 9999-01-01 --metrics polarity --groups countries --legend --output {tmp}/legend"
    )
    legend_df = spark.read.parquet(f"{tmp_path}/legend")
    assert values(legend_df, "metric", "subreddit", "series_mean") == [
        ("polarity", "cats", 0.7)
    ]


def test_flag_toxic_uses_model_trained_from_csv(spark, run, site, inbox, tmp_path):
    (tmp_path / "corpus.csv").write_text(
        "comment,label\n" + "You idiot,1\nNice cat,0\n" * 30
    )
    run(
        "train toxicity --corpus {tmp}/corpus.csv --format csv --stop-words {stop_words}"
        " --seed 7 --output {tmp}/run"
    )
    write_input_file(inbox.path, [comment(1, "idiot!"), comment(2, "nice")])
    run("flag-toxic --model {tmp}/run/model --stop-words {stop_words} " + RUN_ONCE_ARGS)
    assert values(site.alerts.read(spark), "message_id") == [1]


def test_report_uses_period_option(run, site, inbox):
    write_input_file(inbox.path, [alert(1)])
    run("report --period 60 " + RUN_ONCE_ARGS)
    assert Path(site.reports, f"report_epoch={EPOCH + 60}", "sheet=Comments").is_dir()


def test_replay_with_console_output_still_writes_all_rows(
    spark, run, site, inbox, capsys
):
    write_input_file(
        inbox.path, [comment(message_id, "long " * 100) for message_id in range(30)]
    )
    run("replay --topic Subreddit_Comments_cats --console " + RUN_ONCE_ARGS)
    assert "long " * 100 in capsys.readouterr().out
    assert spark.read.parquet(f"{site.root}/replayed").count() == 30


def test_trace_accepts_alerts_or_uuids(spark, run, site, inbox, tmp_path):
    write_input_file(
        inbox.path, [comment(1, "bad"), comment(2, "good", id="c1"), comment(3)]
    )
    run("moderate-comments --lexicon {lexicon} " + RUN_ONCE_ARGS)
    (key,) = values(site.alerts.read(spark), "alert_key")
    trace_command = "trace --comments {site}/comments --submissions {site}/submissions"
    run(trace_command + " --alerts {site}/topics/alerts --output {tmp}/all")
    run(trace_command + " --output {tmp}/one --uuids " + key)
    for output in ("all", "one"):
        assert values(spark.read.parquet(f"{tmp_path}/{output}"), "uuid", "text") == [
            (key, "good")
        ]


def test_from_latest_skips_backlog_only_on_first_start(spark, run, site, inbox):
    common_args = "--comments {inbox} --submissions {inbox} --output {site} --once"
    for i in (1, 2):
        write_input_file(inbox.path, [comment(i, sent=i), submission(10 + i, sent=i)])
        run(f"intake --from-latest --tolerate-loss {common_args}")
    assert values(
        spark.read.parquet(f"{site.root}/intake/comments/parsed"), "message_id"
    ) == [2]
    run("live-discussions --from-latest --lexicon {lexicon} " + common_args)
    assert values(spark.read.parquet(f"{site.root}/discussions"), "id") == ["s12"]


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        ("replay --topic Subreddit_Comments_cats", "replayed", 2),
        (
            "moderate-submissions --lexicon {lexicon} --threshold 0.25",
            "topics/alerts",
            2,
        ),
        ("running-averages --lexicon {lexicon}", "averages", 1),
        ("window-averages --lexicon {lexicon} --max-disorder 0", "window_averages", 1),
        ("hourly-averages --lexicon {lexicon} --max-disorder 60", "hourly_averages", 1),
        ("negative-share --lexicon {lexicon}", "negative_share", 6),
        (
            "match-replies --replies {classifier_replies} --patience 5",
            "matched_replies",
            2,
        ),
        ("dedup-submissions --remember 60", "passed_submissions", 1),
        ("digest --topic-option maxFilesPerTrigger=1", "digests", 1),
        ("mail", "outbox", 1),
    ],
)
def test_streaming_command_writes_output_table(
    spark, run, site, inbox, command, table, n_rows
):
    submissions = [
        submission(message_id, ["bad", "", "", ""], id="s") for message_id in (3, 4)
    ]
    write_input_file(
        inbox.path, [comment(1), comment(2, sent=120), *submissions, alert(5)]
    )
    run(f"{command} {RUN_ONCE_ARGS}")
    assert spark.read.parquet(f"{site.root}/{table}").count() == n_rows


def test_fetched_posts_can_be_published_merged_and_processed_end_to_end(
    spark, run, site, tmp_path
):
    write_input_file(
        tmp_path / "comments",
        [fetched_post("a", body="bad"), fetched_post("a", 1)],
        "api_comments",
    )
    write_input_file(tmp_path / "submissions", [], "api_submissions")
    run(
        "publish comments --fetched {tmp}/comments --topics {tmp}/sent --output {tmp}/own --once"
    )
    assert FolderTopics(f"{tmp_path}/sent").read(spark).count() == 2
    run("merge-fetches comments --fetched {tmp}/comments --table {tmp}/merged")
    assert values(spark.read.parquet(f"{tmp_path}/merged"), "body") == ["plain"]
    run(
        "whole-chain --comments {tmp}/comments --submissions {tmp}/submissions"
        " --lexicon {lexicon} --output {site} --once"
    )
    assert len(list(Path(site.reports).glob("*/sheet=Comments/*.csv"))) == 1


def test_query_accepts_only_supported_options(spark, run, tmp_path):
    run("query newest_averages --data {data} --option k=2 --output {tmp}/newest")
    assert set(values(spark.read.parquet(f"{tmp_path}/newest"), "recency")) == {1, 2}
    with pytest.raises(SystemExit, match="2"):
        run("query newest_averages --data {data} --option colour=red")


def test_prints_results_when_output_is_omitted(run, tmp_path, capsys):
    (tmp_path / "lines.json").write_text('{"id": "from-a-file"}')
    run("load-comments --files {tmp}/lines.json --quarantine {tmp}/broken")
    run("query sentiment_class_counts --data {data}")
    run("create-store --data {data} --namespace by_command --location {tmp}/store")
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("from-a-file", "n_examples", "subreddit_sentiment_avg")
    )


@pytest.mark.parametrize(
    "command",
    [
        "flag-toxic",
        "flag-toxic --model {tmp}/model",
        "moderate-comments --lexicon {lexicon} --replies {tmp}/replies --model {tmp}/model",
        "mail --smtp-host mail.example",
        "digest --topic-option no-value",
    ],
)
def test_rejects_invalid_option_combinations(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(f"{command} {RUN_ONCE_ARGS}")


def test_every_streaming_command_prints_help(capsys):
    for command in streams.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([command.name, "--help"])
        assert "--once" in capsys.readouterr().out


def test_every_command_and_query_is_documented():
    def read_documented_names(doc_path: str) -> set[str]:
        text = (Path(__file__).parents[1] / doc_path).read_text(encoding="utf-8")
        return set(re.findall(r"^\| `(\S+)` \|", text, re.MULTILINE))

    assert read_documented_names("docs/queries.md") == set(batches.QUERIES)
    assert read_documented_names("README.md") >= {
        command.name for command in streams.COMMANDS + batches.COMMANDS
    }
