"""A synthetic three-token model in the exported model format, for testing the ONNX adapter."""

import struct
from pathlib import Path

from tokenizers import Tokenizer, models, pre_tokenizers, processors

from tonewatch.models.pretrained import MODEL_FILE, TOKENIZER_FILE

LOG_ODDS = {"[CLS]": -2.0, "[UNK]": 0.0, "idiot": 5.0}
_FLOAT, _INT64 = 1, 7


def export_tiny_model(model_dir: Path) -> str:
    """Write a tokenizer and an ONNX graph that sums the log-odds of the input tokens."""
    token_ids = {token: token_id for token_id, token in enumerate(LOG_ODDS)}
    tokenizer = Tokenizer(models.WordPiece(token_ids, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 0)]
    )
    (model_dir / TOKENIZER_FILE).write_text(tokenizer.to_str())
    (model_dir / MODEL_FILE).write_bytes(_build_sum_graph(list(LOG_ODDS.values())))
    return str(model_dir)


def _build_sum_graph(log_odds: list[float]) -> bytes:
    """Serialize an ONNX model that computes ``logits = ReduceSum(Gather(table, input_ids))``.

    Field numbers are from onnx.proto.
    """
    raw_data = b"".join(struct.pack("<ff", 0.0, weight) for weight in log_odds)
    table = _message(
        (1, len(log_odds)), (1, 2), (2, _FLOAT), (8, "table"), (9, raw_data)
    )
    gather = _message((1, "table"), (1, "input_ids"), (2, "rows"), (4, "Gather"))
    axes = _message((1, "axes"), (8, 1), (20, 7))
    keepdims = _message((1, "keepdims"), (3, 0), (20, 2))
    reduce_sum = _message(
        (1, "rows"), (2, "logits"), (4, "ReduceSum"), (5, axes), (5, keepdims)
    )

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _message((1, name), (2, _message((1, _message((1, element_type))))))

    io_fields = (11, encode_value_info("input_ids", _INT64)), (
        12,
        encode_value_info("logits", _FLOAT),
    )
    graph = _message(
        (1, gather), (1, reduce_sum), (2, "bag_of_subwords"), (5, table), *io_fields
    )
    return _message((1, 7), (7, graph), (8, _message((2, 11))))


def _message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode a protobuf message manually, since the ``onnx`` package is not installed."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
