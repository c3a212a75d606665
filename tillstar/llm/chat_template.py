"""Render conversations as ChatML training text with a loss mask, and parse them back.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. In roles and texts, ``<|`` is
escaped by inserting a backslash between its characters, in addition to any already there. This
prevents marker injection, and removing one backslash restores the original exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillstar.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    normalize_conversations,
    make_turn,
)
from tillstar.llm.expressions import let, running_sums, span, substrings

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# A line feed terminates the role, so line feeds within a role are replaced with this token.
_LINE_FEED_TOKEN = "<|lf|>"


def _escape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _unescape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def render_turns(turns: Column, loss_role: str = "assistant") -> Column:
    """Render turns as a struct of ``formatted`` text and ``loss_spans``. Each span is the code
    point range of the text of a ``loss_role`` turn, excluding the role and markers."""

    def escape_turn(turn: Column) -> Column:
        role = replace(_escape_markers(turn["role"]), lit("\n"), lit(_LINE_FEED_TOKEN))
        return make_turn(role, _escape_markers(turn["text"]))

    def format_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(TURN_END)
        )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return when(turn["role"] == loss_role, span(end - length(turn["text"]), end))

    def build_output(escaped_turns: Column) -> Column:
        rendered = transform(escaped_turns, format_turn)
        spans = zip_with(
            escaped_turns, running_sums(transform(rendered, length)), get_loss_span
        )
        return struct(
            array_join(rendered, "").alias("formatted"),
            F.filter(spans, isnotnull).alias("loss_spans"),
        )

    return let(transform(turns, escape_turn), build_output)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns."""

    def unescape_turn(parts: Column) -> Column:
        role = replace(parts[0], lit(_LINE_FEED_TOKEN), lit("\n"))
        return make_turn(_unescape_markers(role), _unescape_markers(parts[1]))

    turn_pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    bodies = regexp_extract_all(formatted, lit(turn_pattern), 1)
    return transform(bodies, lambda body: let(split(body, "\n", 2), unescape_turn))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    return array_join(
        transform(substrings(formatted, loss_spans), _unescape_markers), ""
    )


def format_chats(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    loss_role: str = "assistant",
) -> DataFrame:
    """Return ``conv_id``, ``fingerprint``, ``layout``, the ``formatted`` text and its
    ``loss_spans`` for each JSON ``record``. No shuffle is required.

    The last three columns are null for records that ``normalize_conversations`` cannot parse.
    """
    chats = normalize_conversations(records, layouts)
    return chats.withColumn("output", render_turns(col("turns"), loss_role)).select(
        "conv_id", "fingerprint", "layout", "output.*"
    )
