"""Check suffix arrays against naive sorting, and substring deduplication against a brute-force reference."""

import os
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import collect_tuples
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_prose,
)
from wakeline.llm.substring_dedup import remove_repeated_substrings
from wakeline.llm.suffix_array import compute_lcp_array, merge_runs, sort_suffixes

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff", b"abc" * 30]), min_size=1
).map(b"".join)
SORTED_RUN = st.lists(st.binary(min_size=2, max_size=2), min_size=1).map(sorted)


@settings(deadline=None, max_examples=150)
@given(REPETITIVE_BYTES, st.sampled_from([1, 7, 20, 50]))
def test_suffix_and_lcp_arrays_match_reference(data, depth):
    text = np.frombuffer(data, np.uint8)
    order, tied = sort_suffixes(text, depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected = [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes))]
    assert compute_lcp_array(text, order, tied, depth).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), SORTED_RUN), min_size=1).map(sorted))
def test_merges_sorted_runs_within_each_group(runs):
    entries = [(group, string) for group, run in runs for string in run]
    strings = np.array([string for _, string in entries], "S2")
    lengths = np.array([len(run) for _, run in runs])
    order = merge_runs(
        strings,
        np.arange(len(strings)),
        lengths,
        np.array([group for group, _ in runs]),
    )
    assert [entries[index] for index in order] == sorted(entries)


def brute_force_dedup(rows, length):
    encoded = [(doc_id, text.encode()) for doc_id, text in normalize_rows(rows)]
    min_doc_id_by_substring = {}
    for doc_id, data in sorted(encoded, reverse=True):
        min_doc_id_by_substring |= {
            data[offset : offset + length]: doc_id
            for offset in range(len(data) - length + 1)
        }
    for doc_id, data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if min_doc_id_by_substring[data[offset : offset + length]] < doc_id:
                removal_mask[offset : offset + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), np.frombuffer(data, np.uint8)[
            ~removal_mask
        ].tobytes(), spans


@pytest.mark.parametrize(
    "length, sizes",
    [
        (50, {}),
        (50, {"shard_bytes": 1500, "bucket_windows": 800}),
        (9, {"shard_bytes": 8000}),
    ],
)
def test_removes_duplicate_substrings_within_and_across_shards(
    spark, dice, length, sizes
):
    passage = generate_prose(dice, 60)
    phrase = "a stock phrase of some forty bytes or so"
    edge_cases = make_edge_case_rows(long_words=1500)
    digits = "".join(dice.choices("0123456789", k=50))
    texts = [passage] * 30 + [
        f"{generate_prose(dice, 9)} {passage[dice.randrange(99) :]} {generate_prose(dice, 9)}"
        for _ in range(15)
    ]
    texts += [
        f"{generate_prose(dice, 5)} {phrase} {dice.choice('ab') * 6}{generate_prose(dice, 5)}"
        for _ in range(60)
    ]
    texts += [
        digits,
        f"x{digits}y",
        f"x{digits[:-1]}",
        digits + digits,
        digits[:25],
        digits[25:],
    ]
    texts += [
        "ab" * 200,
        generate_prose(dice, 30) + "ba" * 90,
        "a" * 300,
        f"{edge_cases[9][1][2000:3500]} and {passage} {passage}",
    ]
    rows = [
        *enumerate(dice.sample(texts, len(texts))),
        *edge_cases,
        (9100, edge_cases[7][1] + edge_cases[8][1]),
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), length, **sizes
    )
    actual = collect_tuples(result_df, "doc_id", "n_bytes", "kept", "removed")
    assert sorted(actual, key=str) == sorted(brute_force_dedup(rows, length), key=str)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()


def test_rejects_shards_too_large_to_sort(spark):
    with pytest.raises(ValueError, match="must fit"):
        remove_repeated_substrings(make_documents_df(spark, []), shard_bytes=1 << 21)
