"""Parse records from CSV files that are too large for a single task.

Large files are read in blocks of lines. A task cannot know whether its block starts inside a
quoted value, so it tracks the quote state for both cases. The small per-block summaries are then
composed in file order to resolve each block's start state and assign every line to its record.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    row_number,
    struct,
    when,
)

from tillstar.functions.csv_text import ends_in_quotes, strip_byte_order_mark
from tillstar.operators.joins import lookup_join
from tillstar.operators.staging import stage_as_table

# Quote state at the start of a line or block, used as an index into two-element arrays.
_OUTSIDE, _INSIDE = _STATES = (0, 1)


def split_blocks_into_lines(blocks: DataFrame) -> DataFrame:
    """Explode line-aligned blocks into ``file_path``, ``block``, ``position`` and ``line``."""
    lines = regexp_extract_all(
        col("content").cast("string"), lit(r"(?!\z)([^\n]*+)\n?"), 1
    )
    return blocks.select(
        "file_path", "block", posexplode(lines).alias("position", "line")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _compose_state_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add each row's ``before`` and ``after`` states, indexed by the window's start state.

    ``step`` maps a row's input state to its output state: it preserves the state, flips it, or
    resets it to a constant. The state after a row is therefore the last reset value (or the start
    state if there was no reset), inverted once for each subsequent flip.
    """
    from_outside = col("step")[_OUTSIDE]
    from_inside = col("step")[_INSIDE]
    flip_count = count_if(from_outside > from_inside).over(_cumulative_window(window))
    reset_state = when(from_outside == from_inside, from_outside + col("flips"))
    last_reset = last(reset_state, ignorenulls=True).over(_cumulative_window(window))
    after = [(coalesce(last_reset, lit(state)) + col("flips")) % 2 for state in _STATES]
    return (
        transitions.withColumn("flips", flip_count)
        .withColumn("after", array(*after).cast("array<int>"))
        .withColumn("before", coalesce(lag("after").over(window), lit(list(_STATES))))
        .drop("step", "flips")
    )


def _track_quote_state(lines: DataFrame) -> DataFrame:
    """Add the ``before`` and ``after`` quote states and ``records_begun``, a running count of
    records started in the block. Each is an array indexed by the block's start state.
    """
    block_window = Window.partitionBy("file_path", "block").orderBy("position")
    line = col("line")
    is_first_line = (col("block") == 0) & (row_number().over(block_window) == 1)
    transition = array(
        *(ends_in_quotes(line, state == _INSIDE).cast("int") for state in _STATES)
    )
    transitions = lines.withColumn(
        "line", when(is_first_line, strip_byte_order_mark(line)).otherwise(line)
    ).withColumn("step", transition)
    counts = [
        count_if((col("before")[state] == _OUTSIDE) & ~line.isin("", "\r"))
        for state in _STATES
    ]
    totals = array(*(count.over(_cumulative_window(block_window)) for count in counts))
    return _compose_state_transitions(transitions, block_window).withColumn(
        "records_begun", totals
    )


def _resolve_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's actual ``start`` state and count of ``earlier_records`` in its file."""
    file_window = Window.partitionBy("file_path").orderBy("block")
    blocks = lines.groupBy("file_path", "block").agg(
        array(*(max_by(col("after")[state], "position") for state in _STATES)).alias(
            "step"
        ),
        array(*(F.max(col("records_begun")[state]) for state in _STATES)).alias(
            "begun"
        ),
    )
    start_state = col("before")[_OUTSIDE]
    count = get("begun", start_state)
    return _compose_state_transitions(blocks, file_window).select(
        "file_path",
        "block",
        start_state.alias("start"),
        (F.sum(count).over(_cumulative_window(file_window)) - count).alias(
            "earlier_records"
        ),
    )


def assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_number`` and ``is_whole`` (true for single-line records) to the output of
    ``split_blocks_into_lines``. Empty lines between records are dropped."""
    tracked_lines = stage_as_table(_track_quote_state(lines))
    start_states = {("file_path", "block"): _resolve_block_start_states(tracked_lines)}
    numbered_lines = lookup_join(
        tracked_lines, start_states, spread_by="position"
    ).selectExpr(
        *lines.columns,
        "earlier_records + records_begun[start] - 1 AS record_number",
        f"before[start] = {_OUTSIDE} AND after[start] = {_OUTSIDE} AS is_whole",
    )
    return numbered_lines.filter(~(col("is_whole") & col("line").isin("", "\r")))


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Build ``file_path``, ``record_number`` and ``record`` from ``assign_record_numbers`` output.

    Only the lines of multiline records are shuffled.
    """
    keys = ["file_path", "record_number"]
    ordered = array_sort(collect_list(struct("block", "position", "line")))
    multiline = (
        lines.filter("NOT is_whole")
        .groupBy(*keys)
        .agg(array_join(ordered["line"], "\n"))
    )
    records = lines.filter("is_whole").select(*keys, "line").union(multiline)
    line = col("line")
    without_line_end = when(
        line.endswith("\r"), left(line, length(line) - 1)
    ).otherwise(line)
    return records.select(*keys, without_line_end.alias("record"))
