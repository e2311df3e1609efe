"""Tests for splitting, shuffling, sampling and encoding examples."""

import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import collect_sorted, values
from tests.comparison import run_sql
from tonewatch.operators import splits, vocabulary
from tonewatch.operators.corpus import sample_rows
from tonewatch.operators.ranking import with_sorted_positions
from tonewatch.plans import corpus, corpus_sql


@pytest.fixture(scope="module")
def examples(spark):
    """Return an imbalanced dataset with three classes of 1000, 7 and 1 examples."""
    class_index = (F.col("id") >= 1000).cast("int") + (F.col("id") >= 1007).cast("int")
    return spark.range(1008).select(
        F.col("id").alias("row_id"), class_index.alias("class_index")
    )


def read_prepared_texts(data_dir: str, corpus_name: str) -> dict[int, str]:
    table = run_sql(
        f"{corpus_sql.TEXTS_WITHOUT_STOP_WORDS} WHERE corpus = '{corpus_name}'",
        data_dir,
    )
    return dict(zip(table["row_id"].to_pylist(), table["text"].to_pylist()))


def test_split_sizes_are_exact_per_class(examples):
    assigned_df = splits.stratified_split(examples, used=Fraction(1, 2))
    assert Counter(values(assigned_df, "class_index", "split")) == {
        **{
            (0, "holdout"): 500,
            (0, "train"): 400,
            (0, "validation"): 50,
            (0, "test"): 50,
        },
        **{(1, "holdout"): 4, (1, "train"): 2, (1, "test"): 1, (2, "holdout"): 1},
    }


def test_split_depends_on_seed_not_row_order(examples):
    def get_train_ids(df, seed):
        return values(
            splits.stratified_split(df, seed).filter("split = 'train'"), "row_id"
        )

    train_ids = get_train_ids(examples, 42)
    assert train_ids == get_train_ids(
        examples.repartition(3).sortWithinPartitions(F.rand(1)), 42
    )
    assert train_ids != get_train_ids(examples, 43)
    assert statistics.mean(train_ids) == pytest.approx(503, abs=20)


@pytest.mark.parametrize("name", ["toxicity", "sentiment"])
def test_saved_splits_contain_each_example_once(spark, data_dir, tmp_path, name):
    output_dir = tmp_path / "splits"
    saved_df = getattr(corpus, f"{name}_stratified_split")(
        spark, data_dir, str(output_dir)
    )
    rows = collect_sorted(saved_df.withColumnRenamed("label", "class_index"))
    texts = read_prepared_texts(data_dir, name)
    assert all(row["text"] == texts.pop(row["row_id"]) for row in rows)
    sizes = run_sql(
        f"{corpus_sql.SPLIT_BALANCE} AND corpus = '{name}'", data_dir
    ).to_pylist()
    expected = {
        (size["split"], size["class_index"]): size["n_examples"] for size in sizes
    }
    assert Counter((row["split"], row["class_index"]) for row in rows) == expected
    assert all((output_dir / f"split={split}").is_dir() for split, _ in expected)


def test_split_balance_raises_on_missing_or_duplicate_example(examples):
    assigned_df = examples.withColumn("split", F.lit("train"))
    for invalid_df in (
        assigned_df.filter("row_id <> 5"),
        assigned_df.union(assigned_df.filter("row_id = 5")),
    ):
        with pytest.raises(PySparkException, match="exactly once: 5"):
            splits.split_balance(examples, invalid_df).collect()


def test_shuffle_seed_changes_order_but_not_splits(spark, odd_dir):
    shuffled_df = corpus.shuffle_examples(spark, odd_dir)
    reshuffled_df = corpus.shuffle_examples(spark, odd_dir, seed=1)
    assert values(shuffled_df, "row_id", "split") == values(
        reshuffled_df, "row_id", "split"
    )
    assert values(shuffled_df, "row_id", "position") != values(
        reshuffled_df, "row_id", "position"
    )
    sizes = Counter(values(shuffled_df, "split"))
    expected_positions = [
        (split, position) for split in sorted(sizes) for position in range(sizes[split])
    ]
    assert values(shuffled_df, "split", "position") == expected_positions
    (row,) = collect_sorted(corpus.shuffle_examples(spark, odd_dir, at=("test", 3)))
    assert (row["split"], row["position"]) == ("test", 3) and row in collect_sorted(
        shuffled_df
    )


def test_sorted_positions_handle_clustered_keys_and_large_gaps(spark):
    keys = [-(2**62), *range(500), *range(2**62, 2**62 + 5)]
    keys_df = spark.createDataFrame([(key,) for key in reversed(keys)], "key bigint")
    numbered_df = with_sorted_positions(keys_df, [], "key")
    assert values(numbered_df, "position", "key") == list(enumerate(keys))


def test_sample_depends_on_seed_not_row_order(examples):
    def draw_sample(df, seed, size=5):
        return values(sample_rows(df, size, seed), "draw", "row_id")

    assert (
        draw_sample(examples, 1)
        == draw_sample(examples.repartition(3), 1)
        != draw_sample(examples, 2)
    )
    assert [draw for draw, _ in draw_sample(examples.filter("row_id < 3"), 1)] == [
        1,
        2,
        3,
    ]
    assert statistics.mean(
        row_id for _, row_id in draw_sample(examples, 1, 500)
    ) == pytest.approx(503, abs=40)


def test_sampled_examples_are_subset_of_cleaned_corpus(spark, data_dir):
    cleaned = run_sql(
        f"{corpus_sql.CLEAN_TEXTS} WHERE corpus = 'sentiment'", data_dir
    ).to_pylist()
    sampled = set(
        values(corpus.sample_examples(spark, data_dir), "row_id", "clean_comment")
    )
    assert len(sampled) == 5
    assert sampled <= {(row["row_id"], row["clean_comment"]) for row in cleaned}


def test_saved_vocabulary_decodes_token_ids_to_texts(spark, data_dir, tmp_path):
    encoded = collect_sorted(
        corpus.encode_examples(spark, data_dir, str(tmp_path / "words"))
    )
    id_to_word = dict(
        values(spark.read.parquet(str(tmp_path / "words")), "token_id", "word")
    )
    assert list(id_to_word) == list(range(len(set(id_to_word.values()))))
    decoded = {
        row["row_id"]: " ".join(map(id_to_word.get, row["token_ids"]))
        for row in encoded
    }
    assert decoded == read_prepared_texts(data_dir, "sentiment")
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in encoded)


def test_rare_and_frequent_words_are_encoded_identically(spark):
    texts = [(1, "hot rare hot", 0), (2, "", 1), (3, f"hot {'x' * 100} hot hot", 2)]
    texts_df = spark.createDataFrame(
        texts, "row_id bigint, text string, class_index int"
    )
    vocab_df = vocabulary.build_vocabulary(texts_df)
    mostly_rare_df, mostly_frequent_df = (
        vocabulary.encode(texts_df, vocab_df, n) for n in (2, 1000)
    )
    assert collect_sorted(mostly_rare_df, "row_id") == collect_sorted(
        mostly_frequent_df, "row_id"
    )
