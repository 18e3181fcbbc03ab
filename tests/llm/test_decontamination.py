"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

import re

import pytest

from tests.building import make_df, collect_tuples
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_prose,
)
from wakeline.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


@pytest.fixture
def items(dice):
    questions = [
        f"Which of the following statements is true {generate_prose(dice, 12)}"
        for _ in range(12)
    ]
    texts = [
        *questions,
        *(generate_prose(dice, size) for size in (5, 9, 14, 15, 24, 36, 70, 300)),
        "one",
        None,
        "",
        "?!",
    ]
    return [*enumerate(texts), (0, texts[0]), (99, texts[0])]


@pytest.fixture
def rows(dice, items):
    texts = [
        f"{generate_prose(dice, 50)} Which of the following statements is true"
        for _ in range(30)
    ]
    for _, item in items[10:20]:
        words = item.split()
        texts += [
            f"{generate_prose(dice, 200)} {item.upper().replace(' ', ',  ')}!{generate_prose(dice, 20)}",
            item,
        ]
        for num_dropped in range((len(words) - 4) // 5, (len(words) - 4) // 5 + 2):
            texts.append(f"{generate_prose(dice, 30)} {' '.join(words[num_dropped:])}")
    return [
        *enumerate(
            [*texts, f"{generate_prose(dice, 20_000)} {items[0][1]} {items[13][1]}"]
        ),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("joins", ["spark", "nothing_is_small"])
def test_contamination_matches_brute_force(spark, request, joins, items, rows):
    request.getfixturevalue(joins)
    expected = []
    item_shingles = sorted(
        {item_id: extract_shingles(text) for item_id, text in items}.items()
    )
    for doc_id, text in normalize_rows(rows):
        doc_shingles = extract_shingles(text)
        scores = [
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
            if shingles
        ]
        matches = [
            {"item_id": item_id, "containment": score}
            for item_id, score in scores
            if score >= 0.8
        ]
        expected.append((doc_id, bool(matches), matches))
    assert any(
        match["containment"] == 0.8 for *_, matches in expected for match in matches
    )
    result_df = find_contamination(
        make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert sorted(
        collect_tuples(result_df, "doc_id", "contaminated", "matches"), key=str
    ) == sorted(expected, key=str)


def test_document_containing_entire_benchmark_matches_every_item(spark, dice):
    questions = [generate_prose(dice, 25) for _ in range(4000)]
    docs = make_documents_df(
        spark, [(1, "\n".join(questions)), (2, generate_prose(dice, 500))]
    )
    actual = dict(
        collect_tuples(
            find_contamination(
                docs, make_df(spark, enumerate(questions), BENCHMARK_SCHEMA)
            ),
            "doc_id",
            "matches",
        )
    )
    assert actual == {
        1: [{"item_id": item_id, "containment": 1.0} for item_id in range(4000)],
        2: [],
    }


def test_empty_inputs_return_no_matches(spark, items):
    unmatched_df = find_contamination(
        make_documents_df(spark, [(1, "text")]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_tuples(unmatched_df, "doc_id", "matches") == [(1, [])]
    assert find_contamination(
        make_documents_df(spark, []), make_df(spark, items, BENCHMARK_SCHEMA)
    ).isEmpty()
