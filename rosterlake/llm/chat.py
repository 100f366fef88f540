"""Format conversations for fine-tuning, with a loss mask, using only Spark SQL expressions.

    [SYS]Be brief.[/SYS][INST]Hello[NEXT]Anyone there?[/INST]<s>Yes.</s>[ROLE]tool[SAYS]42[/ROLE]

Consecutive turns with the same role are grouped into one message. A control string inside a text is
escaped by inserting a backslash after its first character, in addition to any already there. This
prevents a text from injecting a turn, and lets every turn be parsed back losslessly.
"""

import re

from pyspark.sql import DataFrame

from rosterlake.functions.sql import literal, aliased_columns
from rosterlake.operators.joins import broadcast_if_small, hint_shuffle_join
from rosterlake.sources.scratch import materialize

MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# For any other role, the role name is written between ROLE_START and ROLE_SAYS.
ROLE_START = "[ROLE]"
ROLE_SAYS = "[SAYS]"
ROLE_END = "[/ROLE]"
NEXT_TURN = "[NEXT]"
TURNS_PER_PART = 1024
SAMPLE_KEY = ("conv_id", "part", "section")

_START_MARKERS = (*(start for start, _ in MARKERS.values()), ROLE_START)
_END_MARKERS = (*(end for _, end in MARKERS.values()), ROLE_END)
_CONTROL_STRINGS = (*_START_MARKERS, *_END_MARKERS, ROLE_SAYS, NEXT_TURN)
_BACKSLASH = re.escape("\\")


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build samples from rows of ``conv_id``, ``turn`` (0-based position), ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``section``, ``formatted`` and ``loss_spans``: the ``start`` and
    exclusive ``end``, in code points, of each text from ``trained_role``. A part covers
    ``turns_per_part`` positions. If null or duplicate positions push its row count over that limit,
    it is split into sections of at most that many rows. A very long conversation is therefore
    distributed across tasks, while a typical one is section 0 of part 0. Concatenating the samples
    in order gives the full conversation.

    A null text or role is treated as empty, and null ids form one conversation. Rows with a null
    turn form a final part with a null ``part``. Ties are broken by role, then text, and duplicate
    rows are kept. Empty input gives empty output, and other columns are ignored.
    """
    sorted_turns = "sort_array(collect_list(struct(turn, role, text)))"
    cleaned_cols = aliased_columns(
        part=f"turn DIV {turns_per_part}", role="nvl(role, '')", text="nvl(text, '')"
    )
    return (
        _with_sections(turns.select("conv_id", "turn", *cleaned_cols), turns_per_part)
        .groupBy(*SAMPLE_KEY)
        .agg(*aliased_columns(turns=sorted_turns))
        .selectExpr(*SAMPLE_KEY, f"{_group_into_messages('turns')} AS messages")
        .selectExpr(*SAMPLE_KEY, f"{_build_chunks('messages', trained_role)} AS chunks")
        .selectExpr(
            *SAMPLE_KEY,
            "array_join(transform(chunks, c -> c.before || c.text || c.after), '') AS formatted",
            f"{_loss_spans('chunks')} AS loss_spans",
        )
    )


def parse_turns(formatted: str) -> str:
    """Return SQL that parses a formatted text into each turn's ``role`` and original ``text``."""
    start_regex, end_regex = (
        "|".join(map(re.escape, markers)) for markers in (_START_MARKERS, _END_MARKERS)
    )
    messages = (
        f"filter(split({formatted}, {literal(end_regex)}), message -> message <> '')"
    )
    role_cases = " ".join(
        f"WHEN startswith(message, {literal(start)}) THEN {literal(role)}"
        for role, (start, _) in MARKERS.items()
    )
    custom_role = f"substring(split_part(message, {literal(ROLE_SAYS)}, 1), {len(ROLE_START) + 1})"
    body = f"element_at(split(message, {literal(f'{start_regex}|{re.escape(ROLE_SAYS)}')}), -1)"
    turn = f"struct(CASE {role_cases} ELSE {unescape(custom_role)} END AS role, {unescape('said')} AS text)"
    turns = f"transform(split({body}, {literal(re.escape(NEXT_TURN))}), said -> {turn})"
    return f"flatten(transform({messages}, message -> {turns}))"


def masked_text(formatted: str, loss_spans: str) -> str:
    """Return SQL that concatenates the unescaped text of all loss spans, with no separator."""
    span_text = f"substring({formatted}, span.start + 1, span.end - span.start)"
    return f"array_join(transform({loss_spans}, span -> {unescape(span_text)}), '')"


def escape(text: str) -> str:
    """Return SQL that escapes every control string in ``text``."""
    return f"regexp_replace({text}, {literal(_control_start_pattern())}, {literal('$1' + _BACKSLASH)})"


def unescape(text: str) -> str:
    """Return SQL that reverses :func:`escape`."""
    return f"regexp_replace({text}, {literal(_control_start_pattern() + _BACKSLASH)}, '$1')"


def _control_start_pattern() -> str:
    """Return a regex for a control string's first character, allowing backslashes after it."""
    patterns = (
        rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
        for control in _CONTROL_STRINGS
    )
    return rf"(?=[<\[])({'|'.join(patterns)})"


def _with_sections(turns: DataFrame, max_rows: int) -> DataFrame:
    """Add a ``section`` column. Only turns in oversized parts need to be ranked."""
    part_key = "struct(conv_id, part) AS place"
    part_sizes = turns.groupBy("conv_id", "part").count()
    oversized = materialize(
        part_sizes.filter(f"count > {max_rows}").selectExpr(part_key)
    )
    if oversized.isEmpty():
        return turns.selectExpr("*", "0L AS section")
    keyed = turns.selectExpr("*", part_key)
    oversized = broadcast_if_small(oversized)
    unsplit = keyed.join(oversized, "place", "anti").selectExpr(
        *turns.columns, "0L AS section"
    )
    ranked = _with_ranks(keyed.join(oversized, "place", "semi"))
    return unsplit.union(ranked.selectExpr(*turns.columns, f"rank DIV {max_rows}"))


def _with_ranks(turns: DataFrame) -> DataFrame:
    """Add each turn's ``rank`` within its ``place``, using cumulative sizes of sorted partitions.

    A unique row id acts as a tiebreaker, so identical rows can be split across range partitions.
    """
    sort_cols = ("place", "turn", "role", "text")
    partitioned = materialize(
        materialize(turns.selectExpr("*", "monotonically_increasing_id() AS copy"))
        .repartitionByRange(*sort_cols, "copy")
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*", "spark_partition_id() AS block", "monotonically_increasing_id() AS row"
        )
    )
    preceding_rows = "sum(size) OVER (PARTITION BY place ORDER BY block) - size"
    offsets = (
        partitioned.groupBy("place", "block")
        .agg(*aliased_columns(first_row="min(row)", size="count(*)"))
        .selectExpr("place", "block", f"{preceding_rows} - first_row AS shift")
    )
    with_offsets = partitioned.join(hint_shuffle_join(offsets), ["place", "block"])
    return with_offsets.selectExpr(*turns.columns, "row + shift AS rank")


def _group_into_messages(turns: str) -> str:
    """Return SQL that groups consecutive same-role turns into messages of role and escaped texts."""
    all_but_last = "slice(done, 1, size(done) - 1)"
    escaped = f"array({escape('turn.text')})"
    return f"""aggregate(
        {turns},
        CAST(array() AS ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>),
        (done, turn) -> if(
            try_element_at(done, -1).role = turn.role,
            {all_but_last} || array(struct(turn.role, element_at(done, -1).texts || {escaped} AS texts)),
            done || array(struct(turn.role, {escaped} AS texts))))"""


def _build_chunks(messages: str, trained_role: str) -> str:
    """Return SQL that pairs each text with its surrounding markers and an ``is_trained`` flag."""
    start_cases, end_cases = (
        " ".join(
            f"WHEN {literal(role)} THEN {literal(pair[n])}"
            for role, pair in MARKERS.items()
        )
        for n in (0, 1)
    )
    custom_start = (
        f"{literal(ROLE_START)} || {escape('message.role')} || {literal(ROLE_SAYS)}"
    )
    chunk = f"""struct(
        if(n > 0, {literal(NEXT_TURN)}, CASE message.role {start_cases} ELSE {custom_start} END) AS before,
        text AS text,
        if(n + 1 < size(message.texts), '', CASE message.role {end_cases} ELSE {literal(ROLE_END)} END)
            AS after,
        message.role = {literal(trained_role)} AS is_trained)"""
    chunks = f"transform(message.texts, (text, n) -> {chunk})"
    return f"flatten(transform({messages}, message -> {chunks}))"


def _loss_spans(chunks: str) -> str:
    start = "seen.length + length(chunk.before)"
    span = f"struct({start} AS start, {start} + length(chunk.text) AS end)"
    return f"""aggregate(
        {chunks},
        struct(0 AS length, CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>) AS spans),
        (seen, chunk) -> struct(
            {start} + length(chunk.text) + length(chunk.after) AS length,
            if(chunk.is_trained, seen.spans || array({span}), seen.spans) AS spans),
        seen -> seen.spans)"""
