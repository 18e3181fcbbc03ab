"""Quality filtering by weak supervision (Ratner et al., "Data Programming", 2016).

Each rule votes for a document, against it, or abstains. No labels are needed: expectation-maximisation (EM) estimates
each rule's accuracy from rule agreement across the corpus, and the accuracy-weighted votes give the probability that
a document is good. A document that fails one rule can therefore still pass if other rules vote for it.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import materialize
from wakeline.llm.text_signals import compute_text_signals

# The prior on each rule's accuracy is equivalent to 16 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Clip accuracies so that a rule's weight can be zero but never negative or infinite.
_ACCURACY_RANGE = (0.5, 0.99)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: Mapping[str, float]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given a struct of votes."""
        weighted_votes = (
            votes[name] * float(_logit(accuracy))
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (
            1 + F.exp(-sum(weighted_votes, F.lit(float(_logit(self.good_share)))))
        )


def vote(*, good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Return a rule's vote: -1 if `bad` is true, else 1 if `good` is true, else 0. Null is treated as false."""
    return F.when(F.lit(bad), -1).when(F.lit(good), 1).otherwise(0).cast("tinyint")


def standard_rules() -> dict[str, Column]:
    """Return the default rules for prose, defined over the output columns of `compute_text_signals`."""

    def ratio(numerator: str, denominator: str = "n_words") -> Column:
        return F.try_divide(F.col(numerator), F.col(denominator))

    plain_ratio = ratio("n_plain_words")
    stop_word_ratio = ratio("n_stop_words")
    is_fluent = (plain_ratio >= 0.7) & (ratio("n_stutters") < 0.1)
    # In a short text, a single phone number or formula gives a high ratio but is weak evidence.
    has_many_non_plain_words = F.col("n_words") - F.col("n_plain_words") >= 10
    return {
        "length": vote(bad=F.col("n_words") < 10),
        "word_length": vote(bad=~ratio("word_chars").between(2.5, 12)),
        "symbols": vote(bad=ratio("n_symbols") > 0.1),
        "punctuation": vote(
            bad=has_many_non_plain_words & (ratio("n_marks", "word_chars") > 0.12)
        ),
        "letterless": vote(
            bad=has_many_non_plain_words & (ratio("n_letterless_words") > 0.2)
        ),
        "shouting": vote(bad=ratio("n_shouted_words") > 0.3),
        "emphasis": vote(bad=ratio("n_emphatic_words") > 0.1),
        "stutter": vote(bad=ratio("n_stutters") > 0.25),
        "repeated_phrases": vote(bad=ratio("n_repeat_words") > 0.2),
        "repeated_lines": vote(bad=ratio("n_dup_lines", "n_lines") > 0.3),
        "plain_words": vote(
            good=is_fluent & (plain_ratio >= 0.9),
            bad=has_many_non_plain_words & (plain_ratio < 0.55),
        ),
        "stop_words": vote(
            good=is_fluent & (stop_word_ratio >= 0.1),
            bad=(stop_word_ratio < 0.02) & (F.col("n_words") >= 50),
        ),
        "sentences": vote(
            good=is_fluent & ratio("n_words", "n_sentences").between(3, 60)
        ),
    }


def is_unusable() -> Column:
    """Return whether a text has fewer than 10 words or over 20% repeated phrases. This filter overrides all votes."""
    return (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )


def evaluate_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each document's signals, `votes`, `probability` of being good, and `unusable` and `kept` flags.

    A document is kept if it is usable and its probability is at least `threshold`. Null and empty texts are unusable.
    Duplicate rows all count towards the accuracy estimates. See `wakeline.llm` for other edge cases.
    """
    rules = standard_rules() if rules is None else rules
    votes = F.struct(*(rule.alias(name) for name, rule in rules.items()))
    with_votes = materialize(compute_text_signals(docs)).withColumns(
        {"votes": votes, "unusable": is_unusable()}
    )
    model = fit_label_model(with_votes.select("votes.*"))
    scored = with_votes.withColumn("probability", model.probability(F.col("votes")))
    return scored.withColumn(
        "kept", ~F.col("unusable") & (F.col("probability") >= threshold)
    )


def fit_label_model(
    votes: DataFrame, max_iterations: int = 500, tolerance: float = 1e-9
) -> LabelModel:
    """Estimate rule accuracies from a table with one column of votes per rule.

    Spark counts the occurrences of each vote pattern, and EM iterates over those counts. The number of patterns is
    bounded by the rules (under 20,000 for the standard ones), regardless of corpus size.
    """
    pattern_counts = sorted(votes.groupBy(*votes.columns).agg(F.count("*")).collect())
    table = np.array(pattern_counts, float).reshape(-1, len(votes.columns) + 1)
    patterns, counts = table[:, :-1], table[:, -1]
    class_prior = 0.5
    accuracy = np.full(len(votes.columns), _PRIOR_ACCURACY)
    for _ in range(max_iterations):
        posterior = 1 / (1 + np.exp(-_logit(class_prior) - patterns @ _logit(accuracy)))
        n_correct = (counts * posterior) @ (patterns > 0) + (
            counts * (1 - posterior)
        ) @ (patterns < 0)
        n_votes = counts @ (patterns != 0)
        previous_params = np.append(accuracy, class_prior)
        accuracy = np.clip(
            (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (n_votes + _PRIOR_VOTES),
            *_ACCURACY_RANGE
        )
        class_prior = (counts @ posterior + 1) / (counts.sum() + 2)
        if np.abs(np.append(accuracy, class_prior) - previous_params).max() < tolerance:
            break
    return LabelModel(float(class_prior), dict(zip(votes.columns, accuracy.tolist())))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
