"""Converts multi-party conversations into chat training examples, one view per participant.

Uses only DataFrame functions. By default a view contains the entire conversation, regardless of
length. To bound row size, callers can split conversations into parts, which are numbered using a
distributed sort.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import number_rows, top_per_group

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. The format is ``opening``, header, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"


def render_speaker_views(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
    context_turns: int = 64,
) -> DataFrame:
    """Render each conversation of ``(conv_id, turn, text)`` rows once per ``speaker_col`` value.

    In a participant's view, their own messages have the header ``assistant`` and other speakers'
    have ``user name=<speaker>``. The ``system`` speaker keeps its header and is not a participant,
    so a system-only conversation has no view. The output columns are ``conv_id``, ``participant``,
    ``part``, ``n_turns``, ``n_context_turns``, ``text``, ``loss_mask`` and ``n_trained_chars``. The
    mask lists the ``(start, end)`` spans to train on as 0-based, end-exclusive code point offsets.
    Each span covers the text of one of the participant's messages and its closing marker.

    By default each view contains all turns of its conversation, as part 0 with no context turns. If
    ``turns_per_part`` is set, conversations are split into parts numbered from 0, each rendered for
    the participants who speak in it. A part is prefixed with the preceding ``context_turns`` turns,
    and before those with any of the conversation's first ``context_turns`` system messages that
    occur earlier. This context is masked out, so every message is trained on exactly once and no
    mask is empty.

    Messages are ordered by turn (nulls last), then by speaker and text. Duplicate rows are dropped.
    Null text is treated as empty, a null or blank speaker becomes ``unknown``, and rows with a null
    ``conv_id`` form one conversation. Markers within a text or name are escaped with a space to
    prevent message injection. Texts are never truncated, other columns are ignored, and empty input
    produces an empty result.
    """
    speaker_name = F.trim(
        F.regexp_replace(F.col(speaker_col).cast("string"), r"\s+", " ")
    )
    message = F.struct(
        F.isnull("turn").alias("unplaced"),
        "turn",
        F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    messages = turns.select("conv_id", message.alias("message"))
    if turns_per_part is None:
        views = _full_conversation_views(messages)
    else:
        views = _chunked_conversation_views(messages, turns_per_part, context_turns)
    return _render_views(views.filter(F.col("participant") != SYSTEM), template)


def _collect_sorted_messages() -> Column:
    return F.sort_array(F.collect_set("message")).alias("messages")


def _full_conversation_views(messages: DataFrame) -> DataFrame:
    """Return ``(conv_id, part, messages, n_context, participant)`` for entire conversations."""
    parts = messages.groupBy("conv_id", F.lit(0).cast("long").alias("part")).agg(
        _collect_sorted_messages()
    )
    speakers = F.explode(F.array_distinct("messages.speaker"))
    return parts.withColumns({"n_context": F.lit(0), "participant": speakers})


def _chunked_conversation_views(
    messages: DataFrame, turns_per_part: int, context_turns: int
) -> DataFrame:
    """Return ``(conv_id, part, messages, n_context, participant)`` for conversation parts."""
    numbered = number_rows(messages.distinct(), ["conv_id", "message"], "number")
    conv_offsets = checkpoint_lookup_table(
        numbered.groupBy("conv_id").agg(F.min("number").alias("first"))
    )
    primary_part = F.expr(f"(number - first) DIV {turns_per_part}")
    last_part = F.expr(f"(number - first + {context_turns}) DIV {turns_per_part}")
    assigned = join_lookup(numbered, conv_offsets, "conv_id", match_nulls=True)
    assigned = assigned.withColumn(
        "part", F.explode(F.sequence(primary_part, last_part))
    )
    n_new = F.count_if(F.col("part") == primary_part).cast("int").alias("n_new")
    parts = (
        assigned.groupBy("conv_id", "part")
        .agg(_collect_sorted_messages(), n_new)
        .filter("n_new > 0")
    )

    prompts = numbered.filter(F.col("message.speaker") == SYSTEM)
    prompts = top_per_group(prompts, "conv_id", ["number"], max(context_turns, 1))
    prompts = prompts.groupBy("conv_id").agg(
        _collect_sorted_messages().alias("prompts")
    )
    earlier_prompts = F.filter(
        F.coalesce("prompts", F.array()), lambda prompt: prompt < F.col("messages")[0]
    )
    parts = join_lookup(parts, prompts, "conv_id", "left", match_nulls=True)
    return parts.withColumn(
        "messages", F.concat(earlier_prompts, "messages")
    ).selectExpr(
        "conv_id",
        "part",
        "messages",
        "size(messages) - n_new AS n_context",
        "explode(array_distinct(slice(messages.speaker, -n_new, n_new))) AS participant",
    )


def _render_views(views: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(text: Column) -> Column:
        for marker in (template.opening, template.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def render_message(message: Column, index: Column) -> Column:
        is_assistant = message.speaker == F.col("participant")
        header = F.when(is_assistant, "assistant").when(
            message.speaker == SYSTEM, SYSTEM
        )
        header = header.otherwise(
            F.concat(F.lit("user name="), escape_markers(message.speaker))
        )
        return F.struct(
            (is_assistant & (index >= F.col("n_context"))).alias("trained"),
            F.concat(F.lit(template.opening), header, F.lit("\n")).alias("head"),
            F.concat(escape_markers(message.text), F.lit(template.closing)).alias(
                "body"
            ),
        )

    def accumulate_spans(acc: Column, block: Column) -> Column:
        start = acc.at + F.length(block.head)
        end = start + F.length(block.body)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(block.trained, appended).otherwise(acc.spans)
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    mask = F.aggregate(
        "blocks",
        F.struct(F.lit(0).alias("at"), empty_spans.alias("spans")),
        accumulate_spans,
    )
    lines = F.transform(
        "blocks", lambda block: F.concat(block.head, block.body, F.lit("\n"))
    )
    rendered = views.withColumn(
        "blocks", F.transform("messages", render_message)
    ).select(
        "conv_id",
        "participant",
        "part",
        F.size("blocks").alias("n_turns"),
        F.col("n_context").alias("n_context_turns"),
        F.array_join(lines, "").alias("text"),
        mask.spans.alias("loss_mask"),
    )
    n_trained_chars = F.aggregate(
        "loss_mask", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return rendered.withColumn("n_trained_chars", n_trained_chars)
