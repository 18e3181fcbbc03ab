"""Test cutting-stock plans against known optima, and check that sequence packing is lossless."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests import by_hand
from tests.building import collect_tuples
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_prose,
)
from wakeline.llm.cutting_stock import plan_patterns, solve_relaxation
from wakeline.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from wakeline.llm.tokenizing import tokenize_into_blocks


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, tokenizer_path):
    return [
        [*encoding.ids, 1]
        for encoding in Tokenizer.from_file(tokenizer_path).encode_batch(
            list(texts), add_special_tokens=False
        )
    ]


def test_column_generation_outperforms_first_fit():
    assert (
        sum(
            pattern.repeats
            for pattern in plan_patterns({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
        )
        == 900
    )
    # Textbook example from Chvátal, "Linear Programming" (1983).
    _, usage = solve_relaxation(
        np.array([14, 31, 36, 45]), np.array([211, 395, 610, 97]), 100
    )
    assert usage.sum() == pytest.approx(452.25, rel=2e-4)


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.integers(1, 101), st.sampled_from([1, 2, 7, 500, 10**10])),
    st.sampled_from([16, 512]),
)
def test_plan_assigns_each_piece_once_within_capacity(histogram, max_sizes):
    planned = Counter()
    for counts, repeats in plan_patterns(histogram, 101, max_sizes):
        assert 0 < sum(length * count for length, count in counts.items()) <= 101
        planned.update({length: count * repeats for length, count in counts.items()})
    assert planned == histogram


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_whole_text_tokenization(spark, dice, name):
    fragments = [
        *"  .,'\n\v\x1c\x85\xa0\u0301!9ΣİÉß中",
        "It",
        "'s",
        "ll",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(dice.choices(fragments, k=30)) for _ in range(1000)]
    texts += [
        f"{chr(code)} A{chr(code)}e{chr(dice.randrange(0x600))}{chr(code)}."
        for code in range(0x600)
    ]
    blocks_df, id_type = tokenize_into_blocks(
        make_documents_df(spark, enumerate(texts)), get_tokenizer_path(name), 1, 2048
    )
    actual = [
        np.frombuffer(ids, id_type).tolist()
        for _, ids in sorted(collect_tuples(blocks_df, "doc_id", "ids"))
    ]
    assert actual == encode_texts(texts, get_tokenizer_path(name))


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(spark, dice):
    over_half_capacity_text = " ".join(["the"] * 70)
    rows = [
        *enumerate(
            [
                *(generate_prose(dice, dice.randint(1, 90)) for _ in range(300)),
                *[over_half_capacity_text] * 400,
            ]
        ),
        *make_edge_case_rows(),
    ]
    packed = pack_documents(
        make_documents_df(spark, rows), get_tokenizer_path(), end_id=1, capacity=128
    ).toArrow()
    pieces = packed.to_pylist()

    actual, expected = Counter(), Counter()
    for piece in pieces:
        ids = np.frombuffer(piece["ids"], ID_TYPE).tolist()
        assert len(ids) == piece["length"] > 0
        actual.update(
            (piece["doc_id"], piece["doc_tokens"], *indexed_token)
            for indexed_token in enumerate(ids, piece["start"])
        )
    for (doc_id, _), ids in zip(
        normalize_rows(rows),
        encode_texts((text for _, text in normalize_rows(rows)), get_tokenizer_path()),
    ):
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected

    sequences = defaultdict(bytes)
    for (sequence_id,), sequence_pieces in by_hand.group_rows(
        pieces, ("sequence_id",), ("offset",)
    ).items():
        for piece in sequence_pieces:
            assert 4 * piece["offset"] == len(sequences[sequence_id])
            sequences[sequence_id] += piece["ids"]
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4 * 128
    )
    assert expected.total() > 0.995 * 128 * len(sequences)

    for sequence_id, num_tokens, ids in collect_tuples(
        assemble_sequences(spark.createDataFrame(packed), pad_id=9, capacity=128)
    ):
        assert ids == sequences.pop(sequence_id) + b"\x09\0\0\0" * (
            0 if num_tokens.bit_count() == 1 else 128 - num_tokens
        )
    assert not sequences


def test_documents_that_fit_together_are_not_split(spark):
    rows = enumerate(" ".join(["the"] * num_words) for num_words in [9, 21, 31] * 20)
    pieces = collect_tuples(
        pack_documents(
            make_documents_df(spark, rows), get_tokenizer_path(), 1, capacity=64
        ),
        "sequence_id",
    )
    assert (len(pieces), len(set(pieces))) == (60, 20)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        make_documents_df(spark, []), get_tokenizer_path(), 1
    ).isEmpty()
