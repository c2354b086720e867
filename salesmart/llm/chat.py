"""Chat formatting: one training example per assistant turn, with all earlier turns as context.

Each turn is serialized as ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by inserting a
backslash between ``<`` and ``|``, in addition to any already there. This prevents turn delimiter
injection and is fully reversible. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    ifnull,
    instr,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Escape ``<|``, the prefix of every control token, in ``text``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _format_turn(turn: Column) -> Column:
    role = url_encode(turn.role)
    return concat(lit(TURN_START), role, lit("\n"), escape(turn.text), lit(TURN_END))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted chat text into an array of ``role`` and ``text`` structs."""
    pattern = lit(rf"(?s){re.escape(TURN_START)}([^\n]*+)\n(.*?){re.escape(TURN_END)}")
    return zip_with(
        regexp_extract_all(formatted, pattern, 1),
        regexp_extract_all(formatted, pattern, 2),
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def _compute_segment_layout(turns: DataFrame) -> DataFrame:
    """Compute part and reply offsets and totals per segment (``stretch``) without reading text."""
    reply_counts = turns.groupBy("stretch").agg(
        count_if(col("role") == ASSISTANT).alias("replies")
    )
    conversation_window = Window.partitionBy("stretch.conv_id")
    ordered_window = conversation_window.orderBy(asc_nulls_last("stretch.number"))
    return reply_counts.select(
        "stretch",
        (row_number().over(ordered_window) - 1).alias("part"),
        count("*").over(conversation_window).alias("all_parts"),
        (F.sum("replies").over(ordered_window) - col("replies")).alias(
            "earlier_replies"
        ),
        F.sum("replies").over(conversation_window).alias("all_replies"),
    )


def _format_segments(turns: DataFrame) -> DataFrame:
    """Return each segment's ``formatted`` turns and its assistant turn indices (``replies``)."""
    turn_struct = struct(isnull("turn"), "turn", "role", "text")
    segments = turns.groupBy("stretch").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )
    reply_indices = transform(
        "turns", lambda turn, index: when(turn.role == ASSISTANT, index)
    )
    return segments.select(
        "stretch",
        transform("turns", _format_turn).alias("formatted"),
        array_compact(reply_indices).alias("replies"),
    )


def expand_conversations(
    turns: DataFrame, *, turns_per_part: int = 128, with_transcripts: bool = False
) -> DataFrame:
    """Build one example per assistant turn from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Returns ``conv_id``, ``example`` (zero-based), ``part``, ``is_last_part``, ``text``,
    ``loss_start`` and ``loss_end``. The loss span covers only the target reply's text, as
    zero-based, end-exclusive code point offsets. ``with_transcripts`` adds each full conversation
    as example -1, which has no loss span and includes any turns after the last reply.

    An example is a single row unless its turn numbers cross a multiple of ``turns_per_part``. In
    that case it is split into parts to be concatenated in order, with the loss span on the last
    part, so no single row or task has to hold a very long conversation.

    A null role or text is treated as an empty string. Null turn numbers sort last, and ties are
    broken by role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Empty input returns no rows, and extra columns are ignored.
    """
    turns = turns.selectExpr(
        f"struct(conv_id, turn div {turns_per_part} AS number) AS stretch",
        "turn",
        "ifnull(role, '') AS role",
        "ifnull(text, '') AS text",
    )
    segments = _format_segments(turns).join(
        _compute_segment_layout(turns).hint("shuffle_hash"), "stretch"
    )
    # A segment is the last part for its own replies, and context for later ones and the transcript.
    last_example = col("all_replies") - (0 if with_transcripts else 1)
    examples = segments.filter(col("earlier_replies") <= last_example).select(
        "*",
        posexplode(sequence("earlier_replies", last_example)).alias("nth", "example"),
    )
    reply_index = get("replies", col("nth"))
    included_turns = F.slice("formatted", 1, ifnull(reply_index + 1, size("formatted")))
    parts = examples.select(
        "stretch.conv_id",
        expr("if(example = all_replies, -1, example)").alias("example"),
        "part",
        (reply_index.isNotNull() | (col("part") + 1 == col("all_parts"))).alias(
            "is_last_part"
        ),
        array_join(included_turns, "").alias("text"),
        get("formatted", reply_index).alias("reply"),
    )
    reply_offset = length("text") - length("reply")
    loss_span = {
        "loss_start": reply_offset + instr("reply", "\n"),
        "loss_end": reply_offset + length("reply") - len(TURN_END),
    }
    return parts.withColumns(loss_span).drop("reply")
