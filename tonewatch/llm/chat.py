"""Format conversations as training text with a loss mask."""

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm.tasks import slice_batch, with_batch_columns
from tonewatch.llm.templates import Template
from tonewatch.schemas import to_ddl

TURNS_PER_PART = 1024

_DIGEST_FIELDS = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over ``messages`` (``role`` and ``content``) and its control strings.

    The template's ``escape`` filter inserts a backslash after the first character of each control
    string and doubles existing backslashes, so content cannot be mistaken for a turn delimiter.
    """

    template: str
    control_strings: tuple[str, ...] = ()
    constants: Mapping[str, object] = field(default_factory=dict)

    def compile(self) -> Template:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        start_patterns = [
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in self.control_strings
        ]
        escape_pattern = re.compile("|".join([r"\\", *start_patterns]))
        filters = {"escape": lambda text: escape_pattern.sub(r"\g<0>\\", text or "")}
        return Template(self.template, self.constants, filters)


def unescape(text: str) -> str:
    """Undo a template's ``escape`` filter."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCT = ChatFormat(
    template="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- set content = message.content | escape -%}
            {%- if message.role == 'user' -%}
                {{ '[INST] ' ~ content ~ ' [/INST]' }}
            {%- elif message.role == 'assistant' -%}
                [REPLY] {% generation %}{{ content }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                [ROLE]{{ message.role | escape }}[/ROLE] {{ content ~ eos_token }}
            {%- endif -%}
        {%- endfor -%}
        {{- '[REPLY] ' if add_generation_prompt -}}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)
_INSTRUCT_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[REPLY\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\] (?P<other>.*?)</s>",
    re.DOTALL,
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, the ``formatted`` text, and ``loss_spans``: the ``start`` and ``end`` code
    point offsets of the template's generation blocks. A typical conversation produces one row. Long
    ones are split into one row per ``turns_per_part`` turn numbers, each rendered independently.
    ``n_before`` and ``n_after`` count the turns in earlier and later parts; concatenating the parts
    in that order gives the full text. Conversations are left unsplit if the template references
    messages other than the current one.

    A null role or text is treated as empty, and text length is unlimited. Rows are ordered by turn
    with nulls last, then by role and text. Duplicates are kept, rows with a null ``conv_id`` are
    dropped, other columns are ignored, and empty input gives empty output.
    """
    template = chat_format.compile()
    part_number = (
        F.floor(F.col("turn") / turns_per_part)
        if template.renders_in_parts
        else F.lit(0)
    )
    role, content = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    is_null_turn = F.isnull("turn").alias("unnumbered")
    message = F.struct(
        is_null_turn, "turn", role.alias("role"), content.alias("content")
    )
    messages_df = turns.filter(F.col("conv_id").isNotNull()).select(
        F.struct("conv_id", part_number.alias("number")).alias("part"),
        message.alias("message"),
    )
    parts = _collect_part_messages(
        messages_df, turns_per_part if template.renders_in_parts else math.inf
    )

    def render_batch(batch: pa.StructArray) -> list[pa.Array]:
        renderings = [template.render(**part) for part in batch.to_pylist()]
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        texts = pa.array([rendering.text for rendering in renderings])
        return [
            texts,
            pa.array([rendering.generated for rendering in renderings], spans_type),
        ]

    fields = {
        "formatted": "string",
        "loss_spans": "array<struct<start: bigint, end: bigint>>",
    }
    template_messages = F.transform(
        "messages", lambda message: message.dropFields("unnumbered", "turn")
    )
    render_args = F.struct(template_messages.alias("messages"), "n_before", "n_after")
    return with_batch_columns(parts, render_args, render_batch, fields).drop("messages")


def parse_formatted_parts(parts: DataFrame) -> DataFrame:
    """Add the ``turns`` parsed from ``INSTRUCT`` text and the ``loss_text`` in its loss spans."""

    def parse_batch(batch: pa.StructArray) -> list[pa.Array]:
        texts, span_lists = (column.to_pylist() for column in batch.flatten())
        turns = [
            list(map(_parse_turn, _INSTRUCT_TURN.finditer(text))) for text in texts
        ]
        loss_texts = [
            "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
            for text, spans in zip(texts, span_lists)
        ]
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        return [pa.array(turns, pa.list_(turn_type)), pa.array(loss_texts)]

    fields = {
        "turns": "array<struct<role: string, text: string>>",
        "loss_text": "string",
    }
    return with_batch_columns(
        parts, F.struct("formatted", "loss_spans"), parse_batch, fields
    )


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of :func:`parse_formatted_parts` output.

    Each turn is hashed as its role and text, each followed by a newline. SHA-256 is sequential, so
    the parts of a long conversation are streamed through one task in constant memory. Single-part
    conversations are hashed before the shuffle.
    """
    is_single_part = (F.col("n_before") == 0) & (F.col("n_after") == 0)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )

    def hash_if_single_part(text: Column) -> Column:
        return F.when(is_single_part, F.sha2(text, 256)).otherwise(text)

    summaries = parse_formatted_parts(parts).select(
        F.col("conv_id").cast("bigint"),
        "n_before",
        is_single_part.alias("whole"),
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        hash_if_single_part(F.array_join(lines, "")).alias("turns_sha256"),
        hash_if_single_part(F.col("loss_text")).alias("loss_sha256"),
    )
    sorted_summaries = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "n_before"
    )
    return sorted_summaries.mapInArrow(_compute_digests, to_ddl(_DIGEST_FIELDS))


def _collect_part_messages(messages_df: DataFrame, max_turns: float) -> DataFrame:
    """Collect each part's ``messages`` and count the conversation's turns before and after them.

    Parts that exceed ``max_turns`` due to duplicate turn numbers are split further by row number.
    """
    part_window = Window.partitionBy("part").orderBy("message")
    n_before = F.col("n_in_earlier_parts") + F.col("first")
    n_after = F.col("n_turns") - n_before - F.size("messages")
    messages = F.sort_array(F.collect_list("message"))
    return (
        messages_df.withColumn("place", F.row_number().over(part_window) - 1)
        .groupBy("part", F.floor(F.col("place") / max_turns))
        .agg(F.min("place").alias("first"), messages.alias("messages"))
        .join(_compute_part_offsets(messages_df), "part")
        .select(
            "part.conv_id",
            n_before.alias("n_before"),
            n_after.alias("n_after"),
            "messages",
        )
    )


def _compute_part_offsets(messages_df: DataFrame) -> DataFrame:
    conv_window = Window.partitionBy("part.conv_id")
    running_total = F.sum("count").over(
        conv_window.orderBy(F.asc_nulls_last("part.number"))
    )
    offset_cols = {
        "n_in_earlier_parts": running_total - F.col("count"),
        "n_turns": F.sum("count").over(conv_window),
    }
    return messages_df.groupBy("part").count().withColumns(offset_cols)


def _parse_turn(match: re.Match) -> tuple[str, str]:
    role = match.lastgroup if match["role"] is None else unescape(match["role"])
    return role, unescape(match[match.lastgroup])


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for rows in slice_batch(batch)
        for part in rows.to_pylist()
    )
    conversations = (
        _merge_part_digests(group) for _, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(conversations, _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            {name: [row[name] for row in rows] for name in _DIGEST_FIELDS}
        )


def _merge_part_digests(parts: Iterable[dict]) -> dict:
    """Aggregate the sizes and digests of one conversation.

    Single-part conversations are already hashed. Otherwise, the digest fields hold the text to hash.
    """
    sizes = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    digests = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
    for part in parts:
        if part["whole"]:
            return part
        for name in sizes:
            sizes[name] += part[name]
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return part | sizes | {name: digest.hexdigest() for name, digest in digests.items()}
