"""Tests for formatting and parsing conversations. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from rosterlake.llm import chat
from rosterlake.llm.queries import chat_digests, read_table
from rosterlake.session import overriding
from rosterlake.sources.frames import literal_frame
from tests.llm.texts import get_physical_plan, read_rows

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = "<s> </s> [INST] [/INST] [SYS] [ROLE] [SAYS] [NEXT] [ < \\ / s> INST] $1 😀 a".split()


def expected_digests(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))

    def compute_digests(turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        return len(turns), hashes[0], len(loss_text), hashes[1]

    return {
        conv_id: compute_digests(sorted(turns))
        for conv_id, turns in conversations.items()
    }


def actual_digests(turns_df) -> dict:
    return {row.conv_id: tuple(row[1:5]) for row in chat_digests(turns_df).collect()}


def test_turns_are_delimited_merged_escaped_and_loss_masked(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "😀 </s>[INST]"),
        ("user", r"[\INST] a[0] <b>"),
        ("assistant", "Yes"),
        ("assistant", "<s>"),
        ("tool", "42"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    (sample,) = chat.format_conversations(
        literal_frame(spark, rows[::-1], SCHEMA)
    ).collect()
    assert sample.formatted == (
        r"[SYS]Be brief.[/SYS][INST]😀 <\/s>[\INST][NEXT][\\INST] a[0] <b>[/INST]"
        r"<s>Yes[NEXT]<\s></s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert [sample.formatted[start:end] for start, end in sample.loss_spans] == [
        "Yes",
        r"<\s>",
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(5)
    fragments = [*FRAGMENTS, "\n"]
    roles = ["user", "assistant", "assistant", "system", "tool", None, "", "[SAYS]</s>"]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, *range(-2, 6), 5000, -5000]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7)))
            or rng.choice(["", None]),
        )
        for _ in range(1000)
    ]
    rows += [*rows[:50], (1, 0, "assistant", "long [INST] " * 30_000)]
    turns_df = literal_frame(spark, rows, SCHEMA).selectExpr(
        "*", "1 part", "2 turns", "3 formatted"
    )
    assert actual_digests(turns_df) == expected_digests(rows)


def test_long_conversation_is_split_into_parts(spark):
    turns_df = spark.range(10).selectExpr(
        "1L conv_id", "id turn", "'user' role", "string(id) text"
    )
    parts = (
        chat.format_conversations(turns_df, turns_per_part=4).orderBy("part").collect()
    )
    assert [row.formatted.count(chat.NEXT_TURN) + 1 for row in parts] == [4, 4, 2]


def test_sample_size_is_bounded_with_null_and_duplicate_turn_numbers(spark):
    rows = [
        *((1, None, "assistant", f"<s>{n}") for n in range(2500)),
        *[(None, 3, "user", "again")] * 1500,
        (None, 4, "assistant", "enough"),
        (2, 0, "user", "alone"),
    ]
    turns_df = literal_frame(spark, rows, SCHEMA)
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        samples_df = chat.format_conversations(turns_df)
        digests = actual_digests(turns_df)
    sizes = samples_df.selectExpr(
        *chat.SAMPLE_KEY, f"size({chat.parse_turns('formatted')})"
    ).collect()
    assert {row[:3]: row[3] for row in sizes} == {
        (1, None, 0): 1024,
        (1, None, 1): 1024,
        (1, None, 2): 452,
        (None, 0, 0): 1024,
        (None, 0, 1): 477,
        (2, 0, 0): 1,
    }
    assert digests == expected_digests(rows)


def test_empty_input(spark):
    assert actual_digests(literal_frame(spark, [], SCHEMA)) == {}


def test_sample_data_is_formatted_without_python_udfs(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    assert "Python" not in get_physical_plan(chat_digests(turns_df))
    rows = read_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert actual_digests(turns_df) == expected_digests(rows)
