"""Convert group conversations into chat training samples, one per participant's perspective."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.support.frames import (
    SPANS_TYPE,
    broadcast_or_salted_join,
    with_running_total,
    text_or_empty,
)
from adtally.llm.support.scratch import store
from adtally.operators.joins import join_summary


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as `opening + role + name + newline + content + closing + newline`.

    Only user messages have a name, which follows `name_prefix`. To prevent message injection, an
    opening or closing marker inside a text or name is escaped with a space after its first character.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    name_prefix: str = " name="
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"

    def defused(self, text: Column) -> Column:
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        name = self.defused(F.regexp_replace(message["name"], r"\s", "_"))
        label = F.concat(F.lit(self.name_prefix), name)
        return F.concat_ws("", F.lit(self.opening), message.role, label, F.lit("\n"))

    def body(self, message: Column) -> Column:
        return F.concat(self.defused(message.content), F.lit(self.closing))


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    speaker_col: str = "role",
    part_messages: int = 512,
) -> DataFrame:
    """Render each conversation in `turns` (conv_id, turn, `speaker_col`, text) once per participant.

    That participant's messages get the assistant role, other speakers become named users, and
    system messages keep their role. Each output row has `conv_id`, the participant as
    `perspective`, `part`, the `messages` (turn, role, name, content, trained), the rendered `text`,
    and `loss_spans`: the [start, end) code point offsets of the assistant's contents, including
    closing markers. Everything outside these spans is masked from the loss.

    A conversation of up to `part_messages` rows has a single part, numbered 0. Longer ones are split
    at turn boundaries into parts of roughly that size, so no task has to collect a whole long
    conversation. Concatenating a perspective's texts in `part` order gives the full dialogue.

    Messages are sorted by turn (nulls last), speaker and text, except that a single turn spanning
    several parts is hash-distributed across them. Rows are deduplicated on all four columns. Null
    text is treated as empty, a null speaker becomes `unknown_speaker`, and rows with a null conv_id
    form one conversation. A conversation with only system messages is rendered once, with a null
    perspective. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    if part_messages < 1:
        raise ValueError("a part needs room for a message")
    turn = F.col("turn").cast("bigint")
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(turn.isNull().alias("unnumbered"), turn.alias("turn")).alias("place"),
        F.coalesce(
            F.col(speaker_col).cast("string"), F.lit(template.unknown_speaker)
        ).alias("speaker"),
        text_or_empty().alias("text"),
    )
    long_chats = (
        rows.groupBy("conversation").count().where(F.col("count") > part_messages)
    )
    long_chat_rows = broadcast_or_salted_join(
        rows, store(long_chats, "long-chats"), ["conversation"], "left_semi"
    )
    part_layout = store(_assign_parts(long_chat_rows, part_messages), "chat-parts")
    part = F.col("first_part") + F.pmod(F.xxhash64("speaker", "text"), F.col("n_parts"))
    parts = (
        broadcast_or_salted_join(rows, part_layout, ["conversation", "place"], "left")
        .groupBy("conversation", F.coalesce(part, F.lit(0)).alias("part"))
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "speaker", "text"))).alias(
                "said"
            )
        )
    )

    # Render every part of a long conversation for each participant, even parts they don't speak in.
    participants = long_chat_rows.where(F.col("speaker") != template.system_speaker)
    participants = store(
        participants.select(
            "conversation", F.col("speaker").alias("member")
        ).distinct(),
        "casts",
    )
    part_speakers = F.array_remove(
        F.array_distinct("said.speaker"), template.system_speaker
    )
    perspectives = F.when(F.col("member").isNull(), part_speakers).otherwise(
        F.array("member")
    )
    samples = broadcast_or_salted_join(
        parts, participants, ["conversation"], "left"
    ).select(
        "conversation.conv_id",
        F.explode_outer(perspectives).alias("perspective"),
        "part",
        "said",
    )
    messages = F.transform(
        "said",
        lambda message: _message_for_perspective(
            F.col("perspective"), message, template
        ),
    )
    return _render(samples.withColumn("messages", messages).drop("said"), template)


def _assign_parts(rows: DataFrame, part_messages: int) -> DataFrame:
    """Compute each turn's `first_part`, from its row offset, and the `n_parts` it spans."""
    sort_keys = [F.col("conversation"), F.col("place")]
    turns = with_running_total(
        rows.groupBy(sort_keys).count(), sort_keys, F.col("count"), "offset"
    )
    start_offsets = turns.groupBy("conversation").agg(
        F.min("offset").alias("beginning")
    )
    relative_offset = F.col("offset") - F.col("beginning")
    return join_summary(turns, start_offsets, "conversation").select(
        "conversation",
        "place",
        F.floor(relative_offset / part_messages).alias("first_part"),
        F.greatest(F.floor(F.col("count") / part_messages), F.lit(1)).alias("n_parts"),
    )


def _message_for_perspective(
    perspective: Column, message: Column, template: ChatTemplate
) -> Column:
    is_assistant = message.speaker.eqNullSafe(perspective)
    is_system = message.speaker == template.system_speaker
    return F.struct(
        message.place.turn.alias("turn"),
        F.when(is_assistant, "assistant")
        .when(is_system, "system")
        .otherwise("user")
        .alias("role"),
        F.when(~is_assistant & ~is_system, message.speaker).alias("name"),
        message.text.alias("content"),
        is_assistant.alias("trained"),
    )


def _render(samples: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_message(message: Column) -> Column:
        return F.struct(
            template.header(message).alias("header"),
            template.body(message).alias("body"),
            message.trained.alias("trained"),
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.at + F.length(segment.header)
        end = start + F.length(segment.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment.trained, extended_spans).otherwise(acc.spans)
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    initial_acc = F.struct(F.lit(0), F.array()).cast(
        f"struct<at: bigint, spans: {SPANS_TYPE}>"
    )
    lines = F.transform(
        "pieces", lambda segment: F.concat(segment.header, segment.body, F.lit("\n"))
    )
    return (
        samples.withColumn("pieces", F.transform("messages", render_message))
        .withColumn("text", F.array_join(lines, ""))
        .withColumn(
            "loss_spans", F.aggregate("pieces", initial_acc, accumulate_spans).spans
        )
        .drop("pieces")
    )
