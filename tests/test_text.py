"""Tests for the text cleaning functions, using synthetic text."""

from pyspark.sql import functions as F

from tests.builders import evaluate_expression
from tonewatch.functions import text


def assert_expression_results(spark, expression, cases: dict):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_clean_stream_text(spark):
    cases = {
        None: None,
        "": "",
        "PARTY, RRTT!": "PAY RT ",
        "R#T R:T": " RT",
        "see http://x.example/a\xa0now": "see now",
        "http and httpd": "http and ",
        "@ann_1, @ #tag": " @ tag",
        "@élan": "",
        '<a\nhref="x">': "x >",
        "don't\r\nstop\t:)": "don t stop )",
        "café 👍 ok": "caf ok",
        "a\x1cb _@$%^*()<>/|{}~": "a\x1cb _@$%^*()<>/|{}~",
    }
    assert_expression_results(spark, text.clean_stream_text("x"), cases)


def test_clean_stream_text_can_keep_rt_inside_words(spark):
    assert_expression_results(
        spark,
        text.clean_stream_text("x", keep_rt_in_words=True),
        {"RT PARTY": " PARTY"},
    )


def test_clean_training_text_is_idempotent(spark):
    cases = {
        None: None,
        "Don't STOP": "dont stop",
        "two\nlines\rhere": "twolines\rhere",
        "a www.x.example b https://y c": "a b c",
        "HTTP://LOUD www.": "httploud www",
        " snake_case \t 42 ": " snakecase 42 ",
        "İstanbul 👍": "stanbul ",
    }
    assert_expression_results(spark, text.clean_training_text("x"), cases)
    assert_expression_results(
        spark, text.clean_training_text(text.clean_training_text("x")), cases
    )


def test_words_splits_on_whitespace(spark):
    assert_expression_results(
        spark,
        text.words("x"),
        {None: None, "": [], " a\rb\x1fc  d ": ["a", "b", "c", "d"]},
    )


def test_strip_emoji_preserves_non_ascii_scripts(spark):
    cases = {None: None, "a👩‍💻b": "ab", "3️⃣": "3", "क्‍ष é": "क्‍ष é"}
    assert_expression_results(spark, text.strip_emoji("x"), cases)
    assert evaluate_expression(spark, text.has_emoji("x"), cases) == [
        None,
        True,
        True,
        False,
    ]


def test_clean_title(spark):
    cases = {
        "Ann's $4.50 café👍": "Ann  café",
        "http 'x http://y": "x http://y",
        "$ ' é": "$ ' é",
    }
    assert_expression_results(spark, text.clean_title("x"), cases)


def test_comment_round_trip_drops_nulls_and_splits_on_embedded_separators(spark):
    comment_lists = [
        ["a", "", "b|c"],
        ["a", None],
        [f"a{text.COMMENT_SEPARATOR}b"],
        [],
        None,
    ]
    round_trip = text.split_comments(text.join_comments(F.col("x")))
    expected = [["a", "", "b|c"], ["a"], ["a", "b"], [""], [""]]
    assert (
        evaluate_expression(spark, round_trip, comment_lists, "array<string>")
        == expected
    )
