"""Tests for pretrained toxicity models. The remote service, URL, token and responses are fake."""

import json

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.builders import comment, write_input_file, values
from tests.crashes import CrashAfterWriting, expect_crash
from tests.tiny_model import export_tiny_model
from tonewatch.models.pretrained import (
    OnnxToxicityModel,
    RemoteToxicityModel,
    score_windows,
)
from tonewatch.streaming.toxicity import (
    build_model_toxicity_check,
    flag_table,
    toxicity_flagging,
)


def make_remote_model(url: str) -> RemoteToxicityModel:
    def fake_post(url, headers, body, timeout):
        assert headers == {"Authorization": "Bearer made-up"}
        text = json.loads(body)["inputs"]
        if text == "slow":
            raise TimeoutError
        if text == "busy":
            return b'{"error": "the model is loading"}'
        toxic_score = 0.75 if text == "you idiot" else 0.25
        predictions = [
            {"label": "LABEL_0", "score": 1 - toxic_score},
            {"label": "LABEL_1", "score": toxic_score},
        ]
        return json.dumps([predictions]).encode()

    return RemoteToxicityModel(url, {"Authorization": "Bearer made-up"}, post=fake_post)


def test_failed_calls_are_not_flagged_and_restart_is_idempotent(
    spark, stop_words, site, inbox
):
    bodies = ["You, the IDIOT!", "fine", "slow", "busy", None]
    write_input_file(
        inbox.path,
        [comment(message_id, body) for message_id, body in enumerate(bodies)],
    )
    table = flag_table(f"{site.root}/flags")
    schedule = site.schedule()

    def run_job(sink):
        toxicity_check = build_model_toxicity_check(
            spark, make_remote_model("https://tox.example"), stop_words, schedule
        )
        job = toxicity_flagging(toxicity_check, site.outputs(sink))
        job.start(spark, inbox, schedule).awaitTermination()

    with expect_crash():
        run_job(CrashAfterWriting(table))
    run_job(table)
    flags = values(table.read(spark), "message_id", "toxic_score", "is_toxic")
    assert flags == [
        (0, 0.75, True),
        (1, 0.25, False),
        *((n, None, False) for n in (2, 3, 4)),
    ]
    assert values(site.alerts.read(spark), "topic", "message_id") == [
        ("Toxic_Comments", 0)
    ]


def test_resuming_with_different_model_raises(spark, stop_words, site):
    build_model_toxicity_check(
        spark, make_remote_model("https://tox.example"), stop_words, site.schedule()
    )
    with pytest.raises(ValueError, match="another model"):
        build_model_toxicity_check(
            spark,
            make_remote_model("https://other.example"),
            stop_words,
            site.schedule(),
        )


@pytest.fixture
def tokenizer():
    wordpiece = Tokenizer(
        models.WordPiece({"?": 0, "id": 1, "##iot": 2, "fails": 3}, unk_token="?")
    )
    wordpiece.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    wordpiece.enable_truncation(8, stride=1)
    return wordpiece


def classify(ids: np.ndarray) -> np.ndarray:
    if (ids == 3).any():
        raise RuntimeError("made-up failure")
    return np.where((ids == 2).any(axis=1, keepdims=True), [0, 3], [3, 0])


def test_long_text_is_scored_without_truncation(tokenizer):
    scores = score_windows(
        ["calm " * 500, "calm " * 500 + "idiot"], tokenizer, classify
    )
    assert list(scores > 0.5) == [False, True]


def test_inference_failure_does_not_affect_other_texts(tokenizer):
    scores = score_windows(["fails", "idiot", "calm"], tokenizer, classify)
    assert list(np.isnan(scores)) == [True, False, False]


def test_onnx_model_detects_insult_at_end_of_long_text(spark, tmp_path):
    texts = ["calm " * 2000, "calm " * 2000 + "idiot", "", None]
    texts_df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    model = OnnxToxicityModel(spark, export_tiny_model(tmp_path), max_tokens=64)
    low, high = (pytest.approx(score, abs=1e-3) for score in (0.119, 0.953))
    scores = values(model.with_toxic_score(texts_df), "n", "toxic_score")
    assert scores == list(enumerate([low, high, low, None]))
