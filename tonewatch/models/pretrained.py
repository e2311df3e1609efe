"""Toxicity scoring with a pretrained language model, run on the executors or called over HTTP.

Both models implement :class:`tonewatch.operators.toxicity.ToxicityModel`. A failed call
produces a null score, which is treated as non-toxic and remains visible in the stored rows.
"""

import hashlib
import http.client
import json
import logging
import sys
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.verdicts import LABEL_SCORES_TYPE, top_prediction, is_toxic

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
MAX_MODEL_BYTES = 1500 * 2**20

_WINDOWS_PER_CALL = 32
# Supported model inputs, each mapped to the function that builds it from the token IDs.
_INPUT_BUILDERS = {
    "input_ids": np.asarray,
    "attention_mask": np.ones_like,
    "token_type_ids": np.zeros_like,
}


class OnnxToxicityModel:
    """A binary sequence classifier in ONNX format, with its subword tokenizer.

    ``model_dir`` contains ``model.onnx`` and ``tokenizer.json``. The model takes ``input_ids``,
    and optionally ``attention_mask`` and ``token_type_ids``, and returns logits for "not toxic" and
    "toxic". Texts longer than ``max_tokens`` are split into overlapping windows and get the maximum
    window score. Executors need the ``onnxruntime`` and ``tokenizers`` packages.
    """

    def __init__(self, spark: SparkSession, model_dir: str, max_tokens: int = 512):
        model_bytes = _read_file(spark, f"{model_dir}/{MODEL_FILE}")
        tokenizer_json = _read_file(spark, f"{model_dir}/{TOKENIZER_FILE}")
        self.identity = (
            f"onnx-{hashlib.sha256(model_bytes + tokenizer_json).hexdigest()[:16]}"
        )
        self._files = spark.sparkContext.broadcast((model_bytes, tokenizer_json))
        self._max_tokens = max_tokens

    def with_toxic_score(self, df: DataFrame) -> DataFrame:
        """Add ``toxic_score`` for the ``text`` column. Each task loads the model once."""
        broadcast_files = self._files
        max_tokens = self._max_tokens

        def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokenizer, classify = _load_model(*broadcast_files.value, max_tokens)
            for texts in batches:
                unique_texts = texts.dropna().unique().tolist()
                yield texts.map(
                    dict(
                        zip(
                            unique_texts,
                            score_windows(unique_texts, tokenizer, classify),
                        )
                    )
                )

        return df.withColumn(
            "toxic_score", F.pandas_udf(score_batches, "double")("text")
        )


def score_windows(
    texts: Sequence[str], tokenizer, classify: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each text's maximum toxic probability across its windows, or NaN if none was scored.

    Windows are batched by length to avoid padding.
    """
    windows_by_length = defaultdict(list)
    for text_index, encoding in enumerate(tokenizer.encode_batch(texts)):
        for window in (encoding, *encoding.overflowing):
            windows_by_length[len(window)].append((text_index, window.ids))
    scores = np.full(len(texts), np.nan)
    for windows in windows_by_length.values():
        for start in range(0, len(windows), _WINDOWS_PER_CALL):
            text_indices, ids = zip(*windows[start : start + _WINDOWS_PER_CALL])
            np.fmax.at(
                scores,
                list(text_indices),
                _predict_probabilities(np.array(ids, np.int64), classify),
            )
    return scores


def _predict_probabilities(
    ids: np.ndarray, classify: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Score a batch of windows, retrying them individually on error to isolate failures."""
    try:
        logits = classify(ids).astype(np.float64)
    except Exception:
        if len(ids) > 1:
            return np.concatenate(
                [_predict_probabilities(window[None], classify) for window in ids]
            )
        logging.getLogger(__name__).exception("the model failed on a window")
        return np.array([np.nan])
    return np.exp(logits[:, 1] - np.logaddexp(logits[:, 0], logits[:, 1]))


def _read_file(spark: SparkSession, path: str) -> bytes:
    file_df = (
        spark.read.format("binaryFile")
        .load(path)
        .where(F.col("length") <= MAX_MODEL_BYTES)
    )
    row = file_df.select("content").first()
    if row is None:
        raise ValueError(
            f"{path} is empty or too large to ship; serve the model over HTTP instead"
        )
    return bytes(row.content)


def _load_model(model_bytes: bytes, tokenizer_json: bytes, max_tokens: int):
    import onnxruntime
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_tokens, stride=max_tokens // 8)
    # Use a single thread, since Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )
    builders = {spec.name: _INPUT_BUILDERS[spec.name] for spec in session.get_inputs()}

    def classify(ids: np.ndarray) -> np.ndarray:
        return session.run(
            None, {name: build(ids) for name, build in builders.items()}
        )[0]

    return tokenizer, classify


def post_json(
    url: str, headers: Mapping[str, str], body: bytes, timeout: float
) -> bytes:
    """POST a JSON request and return the response body."""
    request = urllib.request.Request(
        url, body, {"Content-Type": "application/json", **headers}
    )
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class RemoteToxicityModel:
    """A client for a service that takes ``{"inputs": text}`` and returns lists of labels and scores.

    Each task makes up to ``calls_per_task`` concurrent requests and deduplicates texts within each
    batch. ``headers`` carry the caller's credentials.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 10.0
    calls_per_task: int = 8
    post: Callable[[str, Mapping[str, str], bytes, float], bytes] = post_json

    @property
    def identity(self) -> str:
        """An ID derived from the service URL."""
        return f"remote-{hashlib.sha256(self.url.encode()).hexdigest()[:16]}"

    def with_toxic_score(self, df: DataFrame) -> DataFrame:
        """Add ``toxic_score`` for the ``text`` column, based on the response's top prediction."""
        url = self.url
        headers = dict(self.headers)
        timeout = self.timeout
        post = self.post
        calls_per_task = self.calls_per_task

        def fetch_response(text: str) -> str | None:
            try:
                return post(
                    url, headers, json.dumps({"inputs": text}).encode(), timeout
                ).decode()
            except (OSError, http.client.HTTPException, UnicodeDecodeError):
                return None

        def fetch_responses(texts: pd.Series) -> pd.Series:
            unique_texts = texts.dropna().unique().tolist()
            with ThreadPoolExecutor(calls_per_task) as pool:
                responses = dict(
                    zip(unique_texts, pool.map(fetch_response, unique_texts))
                )
            return pd.Series([responses.get(text) for text in texts], dtype=object)

        response = F.pandas_udf(fetch_responses, "string").asNondeterministic()("text")
        prediction = top_prediction("_scores")
        score = F.when(is_toxic(prediction), prediction["score"]).otherwise(
            1 - prediction["score"]
        )
        scored_df = df.withColumn("_scores", F.from_json(response, LABEL_SCORES_TYPE))
        return scored_df.select(*df.columns, score.alias("toxic_score"))
