"""Check SimHash fingerprints and clusters against a reference implementation with all-pairs comparison."""

import re
from itertools import combinations

from xxhash import xxh64_intdigest

from tests import by_hand
from tests.building import make_df, collect_tuples
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_prose,
    tokenize_words,
)
from wakeline.llm.simhash import find_similarity_edges, find_near_duplicates


def reference_simhash(text):
    words = tokenize_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_clusters_are_connected_components_of_similar_fingerprints(spark, dice):
    texts = [generate_prose(dice, 30) for _ in range(30)] + [
        "two words",
        "TWO\twords",
        "a b c d",
        "été",
        "ÉTÉ",
    ]
    words = generate_prose(dice, 500).split()
    for _ in range(25):
        words[dice.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = [
        *enumerate(dice.sample(texts, len(texts)) + [texts[0]] * 30),
        *make_edge_case_rows(long_words=34_000),
    ]

    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in normalize_rows(rows)
    ]
    components = by_hand.find_components(
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a[1] ^ b[1]).bit_count() <= 3
        ]
    )
    assert any(
        (member[1] ^ root[1]).bit_count() > 3 for member, root in components.items()
    )
    actual = collect_tuples(
        find_near_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sorted(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sorted((*row, components.get(row, row)[0]) for row in fingerprints)


def test_repeated_splitting_of_skewed_buckets_preserves_connectivity(
    spark, dice, nothing_is_small
):
    centre = -(2**63) + dice.getrandbits(63)
    dense_cluster = {
        centre
        ^ sum(1 << bit for bit in dice.sample(range(0, 63, 2), dice.randint(2, 5)))
        for _ in range(400)
    }
    fingerprints = sorted(
        dense_cluster
        | {dice.getrandbits(63) for _ in range(300)}
        | {0, 7, -(2**63), 15 << 8}
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    actual_edges = collect_tuples(
        find_similarity_edges(
            make_df(spark, zip(fingerprints), "fingerprint bigint"), cell_size=64
        )
    )
    assert by_hand.find_components(actual_edges) == by_hand.find_components(
        expected_edges
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
