"""Split CSV files with quoted line breaks into records, in parallel.

Spark reads such a file in a single task, because a task that starts mid-file can't know whether it
is inside quotes. However, a line can only preserve the quote state, toggle it, or reset it to a
fixed value. The same holds for a block of lines, so a running total over a file's few blocks gives
the initial state of each block.

Lines may end in LF, CRLF or CR. Line endings inside a field are normalized to LF.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.sql import aliased_columns
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.sources import files
from rosterlake.sources.scratch import materialize

IS_NON_BLANK = r"value RLIKE r'[^\x00-\x20]'"

# Matches complete fields followed by an unclosed quoted field. Quotes open only at a field's start.
_ENDS_IN_QUOTES = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
OPENS_QUOTED_FIELD = f"""(contains(value, '"') AND value RLIKE r'{_ENDS_IN_QUOTES}')"""
_CONTINUES_QUOTED_FIELD = (
    f"""(NOT contains(value, '"') OR '"' || value RLIKE r'{_ENDS_IN_QUOTES}')"""
)

_BLOCK_KEY = ["file", "block"]
_RUNNING_LINE_WINDOW = (
    "OVER (PARTITION BY file, block ORDER BY position ROWS UNBOUNDED PRECEDING)"
)
_BLOCK_WINDOW = "PARTITION BY file ORDER BY block"


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line as ``value``, with its ``file`` name, ``block`` and sortable ``position``."""
    block = "_metadata.file_block_start AS block"
    return spark.read.text([files.escape_globs(path) for path in paths]).selectExpr(
        "_metadata.file_name AS file",
        block,
        f"struct({block}, monotonically_increasing_id() AS line) AS position",
        "value",
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Combine lines into records, returning the ``file``, ``position`` and ``value`` of each.

    If a quote is never closed, the lines after it remain separate records.
    """
    lines_with_state = _with_quote_state(lines)
    fragments = _with_record_start(
        lines_with_state.filter("starts_inside OR ends_inside")
    )
    multi_line = (
        fragments.filter("is_closed")
        .groupBy("file", "record")
        .agg(
            *aliased_columns(lines="sort_array(collect_list(struct(position, value)))")
        )
        .selectExpr("file", "record", r"array_join(lines.value, '\n')")
    )
    single_line, unclosed = (
        df.select("file", "position", "value")
        for df in (
            lines_with_state.filter("NOT (starts_inside OR ends_inside)"),
            fragments.filter("!is_closed"),
        )
    )
    return single_line.union(unclosed).union(multi_line)


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag whether each line ``starts_inside`` and ``ends_inside`` a quoted field.

    The state after a line is the value of the latest reset, inverted once per subsequent toggle.
    """
    transitions = lines.select(
        "*", *aliased_columns(opens=OPENS_QUOTED_FIELD, stays=_CONTINUES_QUOTED_FIELD)
    )
    toggle_counts = transitions.selectExpr(
        "*", f"count_if(opens AND NOT stays) {_RUNNING_LINE_WINDOW} AS flips"
    )
    last_reset = f"last(if(opens = stays, int(opens) - flips, NULL), true) {_RUNNING_LINE_WINDOW}"
    running_state = toggle_counts.selectExpr(
        "*", f"struct({last_reset} AS settled, flips) AS after"
    )
    previous_state = "lag(after) OVER (PARTITION BY file, block ORDER BY position)"
    local_state = materialize(
        running_state.selectExpr(*lines.columns, "after", f"{previous_state} AS before")
    )

    preceding_blocks = (
        f"OVER ({_BLOCK_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    initial_state = (
        f"nvl(last(after.settled - flips, true) {preceding_blocks}, 0) + flips"
    )
    block_states = (
        local_state.groupBy(_BLOCK_KEY)
        .agg(*aliased_columns(after="max_by(after, position)"))
        .selectExpr("*", f"nvl(sum(after.flips) {preceding_blocks}, 0) AS flips")
        .selectExpr(*_BLOCK_KEY, f"{initial_state} AS start")
    )
    return local_state.join(
        broadcast_if_small(materialize(block_states)), _BLOCK_KEY
    ).selectExpr(
        *lines.columns,
        "pmod(nvl(before.settled, start) + nvl(before.flips, 0), 2) = 1 AS starts_inside",
        "pmod(nvl(after.settled, start) + after.flips, 2) = 1 AS ends_inside",
    )


def _with_record_start(fragments: DataFrame) -> DataFrame:
    """Add the start position of each line's ``record``, and whether that record ``is_closed``."""
    start_position = "if(starts_inside, NULL, position)"
    end_position = "if(ends_inside, NULL, position)"
    preceding_blocks = (
        f"OVER ({_BLOCK_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    blocks = (
        fragments.groupBy(_BLOCK_KEY)
        .agg(
            *aliased_columns(
                opener=f"max({start_position})", closer=f"max({end_position})"
            )
        )
        .selectExpr(
            *_BLOCK_KEY,
            f"max(opener) {preceding_blocks} AS carried",
            "max(closer) OVER (PARTITION BY file) AS last_closer",
        )
    )
    return fragments.join(
        broadcast_if_small(materialize(blocks)), _BLOCK_KEY
    ).selectExpr(
        *fragments.columns,
        f"nvl(max({start_position}) {_RUNNING_LINE_WINDOW}, carried) AS record",
        "(position <= last_closer) IS TRUE AS is_closed",
    )
