"""Chat formatting by perspective rotation: render a conversation once per participant, with each as the assistant.

Messages are grouped into parts of bounded size, so no task has to hold all of a long conversation. Concatenating the
parts' texts in order gives the full conversation. Most conversations fit in a single part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtally.session import checkpointed

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", turns_per_part: int = 512
) -> DataFrame:
    """Render each conversation once per participant, with that one as the assistant and the others as named users.

    ``turns_df`` has ``conv_id``, ``turn``, ``text`` and ``speaker_col``. The speaker "system" keeps its role and is not
    a participant, so a conversation with only system messages yields no rows. Returns, per perspective and part:

    - ``conv_id``, ``perspective``, and the parts' sort keys ``first_turn`` and ``piece``;
    - ``messages``: ``role``, ``name``, ``content`` and the message's loss ``mask``, which is true for the assistant;
    - ``text``: the messages wrapped in start and end markers;
    - ``loss_spans``: the assistant's content and end markers in ``text``, as 0-based, end-exclusive code point offsets.

    A part is a range of ``turns_per_part`` turn numbers. If duplicate turn numbers give it over twice that many rows,
    each of its turns is split into pieces by message hash. Within a part, ties are ordered by speaker and text, and
    rows are deduplicated. Null turns sort first, null text is treated as empty, a null or blank speaker becomes
    "unknown", and rows with a null id form one conversation. Markers inside a text or name are sanitized. Other
    columns are ignored.
    """
    speaker = F.coalesce(
        F.nullif(F.trim(F.col(speaker_col).cast("string")), F.lit("")),
        F.lit(UNKNOWN_SPEAKER),
    )
    content = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>"
    )
    # Wrap the join key in a struct to make the joins null-safe.
    messages_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.expr(f"greatest(turn, 0) DIV {turns_per_part}").alias("stretch"),
        F.struct("turn", speaker.alias("speaker"), content.alias("content")).alias(
            "message"
        ),
    )
    speakers_df = messages_df.select(
        "conversation", F.col("message.speaker").alias("perspective")
    )
    # Checkpoint so Spark can broadcast based on the actual size, or else split a long conversation's skewed partition.
    participants_df = checkpointed(
        speakers_df.filter(F.col("perspective") != SYSTEM_ROLE).distinct()
    )

    joined_df = _split_conversations(messages_df, turns_per_part).join(
        participants_df, "conversation"
    )
    rotated_df = joined_df.select(
        "conversation.conv_id",
        "perspective",
        F.col("said")[0].turn.alias("first_turn"),
        "piece",
        F.transform(
            "said", lambda message: _apply_perspective(F.col("perspective"), message)
        ).alias("messages"),
    )
    lines = F.transform(
        "messages",
        lambda message: F.concat(
            _render_header(message), _render_body(message), F.lit("\n")
        ),
    )
    return rotated_df.withColumns(
        {
            "text": F.array_join(lines, ""),
            "loss_spans": _compute_loss_spans(F.col("messages")),
        }
    )


def _split_conversations(messages_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts and collect each part's sorted, distinct messages in ``said``."""
    keys = ["conversation", "stretch"]
    oversized_df = checkpointed(
        messages_df.groupBy(*keys).count().filter(F.col("count") > 2 * turns_per_part)
    )
    grouped = messages_df.join(oversized_df, keys, "left").groupBy(
        *keys,
        F.expr("nvl2(count, message.turn, NULL) AS crowded_turn"),
        F.expr(f"nvl(pmod(xxhash64(message), count DIV {turns_per_part}), 0) AS piece"),
    )
    return grouped.agg(F.sort_array(F.collect_set("message")).alias("said"))


def _apply_perspective(perspective: Column, message: Column) -> Column:
    is_assistant = message.speaker == perspective
    role = (
        F.when(is_assistant, "assistant")
        .when(message.speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise("user")
    )
    name = F.when(role == "user", F.regexp_replace(message.speaker, r"[\s<|>]+", "_"))
    return F.struct(
        role.alias("role"),
        name.alias("name"),
        message.content.alias("content"),
        is_assistant.alias("mask"),
    )


def _render_header(message: Column) -> Column:
    return F.concat(
        F.lit(MESSAGE_START),
        F.concat_ws(" name=", message.role, message["name"]),
        F.lit("\n"),
    )


def _render_body(message: Column) -> Column:
    return F.concat(message.content, F.lit(MESSAGE_END))


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate(acc: Column, message: Column) -> Column:
        start = acc.length + F.length(_render_header(message))
        end = start + F.length(_render_body(message))
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(message.mask, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial = F.expr(
        "named_struct('length', 0L, 'spans', CAST(array() AS array<struct<start:long, end:long>>))"
    )
    return F.aggregate(messages, initial, accumulate).spans
