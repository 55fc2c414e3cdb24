"""Format conversations as training text with a loss mask, using only native Spark expressions.

Each message consists of ``<|im_start|>role``, a newline, its turns, ``<|im_end|>`` and a newline.
Consecutive turns with the same role are merged into one message, separated by ``<|im_sep|>``. In
turn text, ``<|`` is escaped as ``<\\|`` so that it cannot be parsed as a marker. Roles are
URL-encoded. Both encodings are reversible, so turns round-trip exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanfold.llm.corpus import bind_once, coalesce_empty, split_by_ids

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_SEGMENT = 512
MAX_TURN = 2**63 - 1

TURN_ORDER = ["turn", "role", "text"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as conversations.

    Each output row contains a conversation's ``text`` and ``loss_spans``: the zero-based ``start``
    and the ``length``, in code points, of every ``trained_role`` turn. Conversations with more than
    ``segment_turns`` turns are split into multiple rows, numbered by ``segment``, with ``is_last``
    set on the final one. Concatenating their texts yields the unsplit text. ``role_before`` is the
    role of the message that is still open at the start of a segment.

    Turns are ordered by turn number (nulls last), then by role and text. Null roles and texts are
    treated as empty strings, and duplicate rows count as separate turns. Text is never truncated.
    Rows with a null ``conv_id`` are dropped and extra columns are ignored. Empty input produces
    empty output.
    """
    normalized = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(MAX_TURN)).alias("turn"),
        coalesce_empty("role"),
        coalesce_empty("text"),
    )
    long_ids = (
        normalized.groupBy("conv_id").count().where(F.col("count") > segment_turns)
    )
    long_df, short_df = split_by_ids(normalized, long_ids.select("conv_id"))
    short_df = short_df.selectExpr(
        "*", "0L AS segment", "string(NULL) AS role_before", "true AS is_last"
    )
    segments = (
        short_df.unionByName(_assign_segments(long_df, segment_turns))
        .groupBy("conv_id", "segment")
        .agg(
            F.max("is_last").alias("is_last"),
            F.max("role_before").alias("role_before"),
            F.sort_array(F.collect_list(F.struct(*TURN_ORDER))).alias("turns"),
        )
    )
    marked_turns = bind_once(
        _merge_turns(F.col("turns")),
        lambda merged: _add_turn_markers(merged, F.col("role_before")),
    )
    rendered = bind_once(
        marked_turns,
        lambda marked: _render_segment(marked, trained_role, F.col("is_last")),
    )
    return segments.select("*", F.inline(F.array(rendered))).drop("turns")


def parse_turns(text: Column, role_before: Column) -> Column:
    """Parse a formatted conversation or segment into turns with ``role`` and ``text`` fields."""

    def parse_message(message: Column) -> Column:
        def build_turns(parts: Column) -> Column:
            role = F.url_decode(F.substr(parts[0], F.lit(len(START) + 1))).alias("role")
            bodies = F.split(parts[1], re.escape(SEPARATOR))
            return F.transform(
                bodies, lambda body: F.struct(role, unescape(body).alias("text"))
            )

        return bind_once(F.split(message, "\n", 2), build_turns)

    prefixed_text = F.concat_ws("", _role_header(role_before), text)
    messages = F.filter(
        F.split(prefixed_text, re.escape(END)), lambda message: message != ""
    )
    turns = F.flatten(F.transform(messages, parse_message))
    return F.filter(turns, lambda _, idx: (idx > 0) | role_before.isNull())


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss spans."""
    parts = F.transform(
        spans, lambda span: unescape(F.substr(text, span.start + 1, span.length))
    )
    return F.array_join(parts, "")


def _role_header(role: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Assign turns to segments, numbering by block so that no task sorts a whole conversation."""
    turns = turns.withColumn("block", F.expr(f"turn div {segment_turns}"))
    blocks = turns.groupBy("conv_id", "block").agg(
        F.count("*").alias("n"), F.max(F.struct("turn", "role")).role.alias("last_role")
    )
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.select(
        "conv_id",
        "block",
        "n",
        (F.sum("n").over(conv_window) - F.col("n")).alias("turns_before"),
        F.lag("last_role").over(conv_window).alias("role_before_block"),
        F.lead("block").over(conv_window).isNull().alias("is_last_block"),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(*TURN_ORDER)
    rank = F.row_number().over(block_window)
    numbered = turns.join(blocks, ["conv_id", "block"]).withColumns(
        {
            "number": F.col("turns_before") + rank - 1,
            "previous_role": F.coalesce(
                F.lag("role").over(block_window), "role_before_block"
            ),
            "is_last": F.col("is_last_block") & (rank == F.col("n")),
        }
    )
    return numbered.selectExpr(
        "conv_id",
        *TURN_ORDER,
        f"number div {segment_turns} AS segment",
        f"if(number % {segment_turns} = 0, previous_role, NULL) AS role_before",
        "is_last",
    )


def _merge_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a ``role`` and its turns' escaped ``bodies``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        body = F.array(escape(turn.text))

        def build_message(bodies: Column) -> Column:
            return F.array(F.struct(turn.role.alias("role"), bodies.alias("bodies")))

        preceding = F.slice(messages, 1, F.size(messages) - 1)
        merged = F.concat(preceding, build_message(F.concat(last.bodies, body)))
        return F.when(last.role == turn.role, merged).otherwise(
            F.concat(messages, build_message(body))
        )

    empty_messages = F.array().cast(
        "array<struct<role: string, bodies: array<string>>>"
    )
    return F.aggregate(turns, empty_messages, append_turn)


def _add_turn_markers(messages: Column, role_before: Column) -> Column:
    """Flatten messages into turns, each with its leading ``markers``, ``role`` and ``body``."""

    def mark_message(message: Column, message_idx: Column) -> Column:
        previous_role = F.coalesce(F.get(messages, message_idx - 1).role, role_before)
        header = _role_header(message.role)

        def mark_turn(body: Column, turn_idx: Column) -> Column:
            markers = (
                F.when((turn_idx > 0) | (previous_role == message.role), SEPARATOR)
                .when(previous_role.isNull(), header)
                .otherwise(F.concat(F.lit(END), header))
            )
            role = message.role.alias("role")
            return F.struct(markers.alias("markers"), role, body.alias("body"))

        return F.transform(message.bodies, mark_turn)

    return F.flatten(F.transform(messages, mark_message))


def _render_segment(marked_turns: Column, trained_role: str, is_last: Column) -> Column:
    def build_state(chars: Column, spans: Column) -> Column:
        return F.struct(chars.alias("chars"), spans.alias("spans"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.chars + F.length(turn.markers)
        length = F.length(turn.body)
        span = F.struct(start.alias("start"), length.alias("length"))
        updated_spans = F.when(
            turn.role == trained_role, F.concat(acc.spans, F.array(span))
        )
        return build_state(start + length, F.coalesce(updated_spans, acc.spans))

    initial_state = build_state(F.lit(0), F.array()).cast(
        "struct<chars: int, spans: array<struct<start: int, length: int>>>"
    )
    text = F.array_join(
        F.transform(marked_turns, lambda turn: F.concat(turn.markers, turn.body)), ""
    )
    return F.struct(
        F.concat(text, F.when(is_last, END).otherwise("")).alias("text"),
        F.aggregate(marked_turns, initial_state, accumulate_spans).spans.alias(
            "loss_spans"
        ),
    )
