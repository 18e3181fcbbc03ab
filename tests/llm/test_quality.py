"""Test the quality rules against reference counts and known accuracies, and the classifier on held-out texts."""

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df, collect_tuples
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_prose,
    tokenize_words,
)
from wakeline.llm.byte_network import CHUNK_BYTES, FILTER_WIDTH, ByteNetwork, Chunks
from wakeline.llm.quality_classifier import fit_classifier, score_documents
from wakeline.llm.quality_rules import fit_label_model, evaluate_quality


def generate_low_quality_text(rng, corruption_type):
    """Generate prose and apply one of four corruptions to every word."""
    words = generate_prose(rng, rng.randint(40, 120)).split()
    corruptions = [
        lambda w: f"{w}###",
        lambda w: f"{w} |",
        lambda w: f"{w.upper()}!!",
        lambda w: " ".join([w] * 12),
    ]
    return " ".join(map(corruptions[corruption_type % 4], words))


def compute_base_counts(text):
    words = tokenize_words(text)
    lines = [line for line in text.split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    num_symbols, is_unusable = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 5 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        is_unusable,
    )


def test_rule_counts_match_reference_and_single_negative_vote_does_not_reject(
    spark, dice
):
    good_texts = [generate_prose(dice, dice.randint(10, 200)) for _ in range(150)]
    symbol_heavy_text = generate_prose(dice, 200) + " $$$$$$$$$$" * 3
    boundary_texts = [
        f"a b c d e {generate_prose(dice, num_words)} a b c d e"
        for num_words in (39, 40)
    ] + ["x\n \nx\n \nx \nx"]
    rows = [
        *enumerate(
            [
                symbol_heavy_text,
                *good_texts,
                *(generate_low_quality_text(dice, i) for i in range(32)),
                *boundary_texts,
            ]
        ),
        *make_edge_case_rows(),
    ]
    result = evaluate_quality(make_documents_df(spark, rows)).toArrow()

    counts = collect_tuples(
        result,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "unusable",
    )
    assert sorted(counts) == sorted(
        (doc_id, *compute_base_counts(text)) for doc_id, text in normalize_rows(rows)
    )
    kept_by_id = dict(collect_tuples(result, "doc_id", "kept"))
    assert [kept_by_id[doc_id] for doc_id in range(186)] == [True] * 151 + [
        False
    ] * 32 + [False, True, False]
    assert dict(collect_tuples(result, "doc_id", "votes"))[0]["symbols"] == -1
    assert not any(kept_by_id[doc_id] for doc_id in (9001, 9002, 9003, 9004, 9009))


def test_label_model_recovers_accuracies_without_labels(spark, dice):
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "count": 0.6}

    def simulate_votes(true_label):
        return [
            true_label * (dice.random() < 0.7) * (1 if dice.random() < accuracy else -1)
            for accuracy in accuracies.values()
        ]

    rows = [simulate_votes(1 if dice.random() < 0.7 else -1) for _ in range(20_000)]
    model = fit_label_model(make_df(spark, rows, "a int, b int, c int, count int"))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_chunks_cover_every_convolution_window():
    for size in (0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1000):
        starts = Chunks.of(pa.array(["x" * size])).starts
        covered_positions = {
            start + offset
            for start in starts
            for offset in range(CHUNK_BYTES - FILTER_WIDTH + 1)
        }
        assert len(starts) and covered_positions >= set(range(size - FILTER_WIDTH + 1))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork.untrained(rng)
    network = replace(
        network,
        filters=network.filters.astype(float),
        output=rng.normal(size=network.output.shape),
    )
    texts = pa.array([rng.bytes(200), rng.bytes(200)])
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weights, gradient in zip(
        network.weights,
        network.gradients(Chunks.of(texts).symbols(slice(None)), labels),
    ):
        max_grad_index = np.abs(gradient).argmax()
        baseline_loss = compute_loss()
        weights.flat[max_grad_index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_grad_index], rel=1e-3
        )


def test_classifier_is_accurate_on_held_out_data_and_scores_full_text(spark, dice):
    examples = [
        (
            (generate_low_quality_text(dice, i // 3), 0)
            if i % 3 == 0
            else (generate_prose(dice, dice.randint(40, 150)), 1)
        )
        for i in range(600)
    ]
    corrupted_tail_text = f"{generate_prose(dice, 400)} {' '.join(generate_low_quality_text(dice, 0) for _ in range(40))}"
    rows = [
        *enumerate([*(text for text, _ in examples), corrupted_tail_text]),
        *make_edge_case_rows(),
    ]
    labels = [(i, label) for i, (_, label) in enumerate(examples[:400])]
    labels += [
        labels[0],
        (1, 0),
        (2, None),
        (4, 7),
        (None, 1),
        (123_456, 0),
        (9001, 0),
        (9008, 1),
    ]
    docs = make_documents_df(spark, rows)
    network = fit_classifier(
        docs,
        make_df(spark, labels, "doc_id bigint, label int"),
        max_texts_per_label=200,
        steps=400,
    )

    actual = collect_tuples(score_documents(docs, network), "doc_id", "score")
    assert sorted(doc_id for doc_id, _ in actual) == sorted(
        doc_id for doc_id, _ in normalize_rows(rows)
    )
    assert all(0 <= score <= 1 for _, score in actual)
    scores = dict(actual)
    assert (
        np.mean([(scores[i] >= 0.7) == examples[i][1] for i in range(400, 600)]) >= 0.97
    )
    assert scores[600] < 0.3 < 0.7 < scores[9008] and scores[9001] == scores[9002]


def test_score_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, None)])
    labels_df = make_df(spark, [(1, 1), (2, 1)], "doc_id bigint, label int")
    assert (
        collect_tuples(score_documents(docs, fit_classifier(docs, labels_df)), "score")
        == [(0.75,)] * 2
    )
    empty_df = make_documents_df(spark, [])
    untrained_network = fit_classifier(empty_df, labels_df)
    assert untrained_network.probabilities(pa.array(["a"])).tolist() == [0.5]
    assert (
        score_documents(empty_df, untrained_network).isEmpty()
        and evaluate_quality(empty_df).isEmpty()
    )
