"""Tests for piecewise hash boundaries and the effect of edits on fingerprint similarity."""

import random
from collections import Counter

import pytest

from rosterlake.llm.piecewise_hash import (
    fingerprint_bytes,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.builders import columns, count_values
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose


def compare_fingerprints(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = columns(spark, a=[a for a, _ in pairs], b=[b for _, b in pairs])
    scores = pairs_df.selectExpr(
        fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
    ).collect()
    assert all(score_ab == score_ba for score_ab, score_ba in scores)
    return [score_ab for score_ab, _ in scores]


def compare_texts(spark, pairs) -> list[float]:
    return compare_fingerprints(
        spark, [[fingerprint_bytes(text.encode()) for text in pair] for pair in pairs]
    )


def test_similarity_uses_edit_distance_at_common_block_size(spark):
    cases = {
        ("3::", "3::"): 1,
        ("3::", "3:ABC:A"): 0,
        ("6:ABCDEFGH:WXYZ", "6:ABCDEFxH:qrst"): 7 / 8,
        ("6:ABCDEFGH:WXYZ", "6:ABCxxxxx:WXYz"): 3 / 4,
        ("6:ABCDEFGH:WXYZ", "12:WXYZZ:Q"): 4 / 5,
        ("6:ABCDEFGH:WXYZ", "24:ABCDEFGH:WXYZ"): 0,
        ("6:ABxCDxEF:W", "6:AByCDyEF:X"): 0,
        ("3::", None): None,
    }
    assert compare_fingerprints(spark, list(cases)) == pytest.approx(
        list(cases.values())
    )


def test_similarity_stays_high_after_small_insertion(spark):
    rng, pairs = random.Random(1), []
    for seed in range(60):
        text = prose(seed, rng.choice([100, 700, 5000]))
        pos = rng.choice([0, rng.randrange(len(text)), len(text)])
        pairs.append((text, f"{text[:pos]} a few new words {text[pos:]}"))
    scores = compare_texts(spark, pairs)
    assert min(scores) > 0.7 and sum(score < 1 for score in scores) > 55


def test_similarity_decreases_as_more_text_is_replaced(spark):
    texts = [(prose(seed, 600), prose(-seed - 100, 600)) for seed in range(40)]
    means = [
        sum(
            compare_texts(
                spark, [(a, a[:prefix_len] + b[prefix_len:]) for a, b in texts]
            )
        )
        / len(texts)
        for prefix_len in (3800, 2800, 1400, 0)
    ]
    assert means == sorted(means, reverse=True) and means[1] > 0.55 and means[-1] < 0.03


def test_fingerprints_remain_comparable_when_text_length_doubles(spark):
    pairs = [
        (prose(seed, 500), prose(seed, 500) + prose(seed + 99, 400))
        for seed in range(20)
    ]
    assert sum(score > 0.3 for score in compare_texts(spark, pairs)) >= 18


def test_repetitive_prefix_does_not_dominate_similarity(spark):
    menus = (
        f"Menu {n}: home, news, contact, imprint and privacy\n" * 80 for n in range(200)
    )
    body_a, body_b = prose(1, 2000), prose(2, 2000)
    assert (
        max(compare_texts(spark, [(menu + body_a, menu + body_b) for menu in menus]))
        < 0.3
    )


@pytest.mark.parametrize(
    "unit", [b"\0", b"\xff", b"ab", bytes(9) + b"x", bytes(range(256))]
)
def test_fingerprint_length_is_bounded_for_periodic_input(unit):
    _, fine, coarse = fingerprint_bytes(unit * 5000).split(":")
    assert 0 < len(coarse) <= len(fine) <= 64


def test_edge_case_rows(spark):
    actual = count_values(
        fingerprint_documents(make_documents_df(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "fingerprint",
    )
    assert actual == Counter(
        (i, fingerprint_bytes((text or "").encode())) for i, text in EDGE_CASE_ROWS
    )
    assert actual[1, "3::"] == actual[2, "3::"] == 1
    assert all(
        len(part) <= 64 for _, fingerprint in actual for part in fingerprint.split(":")
    )
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
