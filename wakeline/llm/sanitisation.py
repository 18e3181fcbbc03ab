"""Redact personal data and the terms that could reveal it (Sánchez and Batet, "C-sanitized", 2016).

The protected entities are the identifiers found in the corpus. An entity c has information content -log p(c), of
which a term t discloses log(p(c | t) / p(c)), their pointwise mutual information (PMI). Both are estimated from the
whole corpus. Their ratio is the term's disclosure risk: 1 for a name that always appears with the same address, and
about 0 for a common word. High-risk terms are redacted in every document, even those that do not contain the entity.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from wakeline.llm.arrays import (
    split_batches_by_bytes,
    run_start_mask,
    regex_match_mask,
    run_starts,
    split_words,
)
from wakeline.llm.corpus import (
    DOC_KEY,
    broadcast_if_small,
    skew_safe_join,
    materialize,
    select_texts,
)
from wakeline.llm.identifiers import (
    ANY_IDENTIFIER,
    normalize_identifier,
    find_identifiers,
)
from wakeline.llm.spans import SPANS_ARROW_TYPE, SPANS_SQL_TYPE, Span, replace_spans

GENERALISED, REMOVED = "generalised", "removed"

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_PUNCTUATION = string.punctuation + "“”‘’«»„¿¡…–—"


def sanitise(
    docs: DataFrame,
    generalise_at: float = 0.9,
    remove_at: float = 0.99,
    context_words: int = 25,
    min_contexts: int = 3,
) -> DataFrame:
    """Return the personal data `spans` and the `sanitised` text for each document.

    Identifier spans are listed first, ordered by kind and start, and are replaced with a placeholder such as
    `[EMAIL]`. They are followed by terms that are either `generalised` to `[NAME]`, `[NUMBER]` or `[TERM]`, or
    `removed`, depending on which disclosure risk threshold they reach. A term co-occurs with an entity if it is
    within `context_words` words of it, and is only scored if they co-occur in at least `min_contexts` distinct
    contexts. Duplicates and near duplicates of a passage, including duplicate rows, count as one context.

    Null or empty texts have no spans. See `wakeline.llm` for how other edge cases are handled.
    """
    corpus = select_texts(docs)
    co_occurrences = materialize(
        _count_co_occurrences(
            materialize(_extract_mentions(corpus, context_words)), min_contexts
        )
    )
    # Postings have one row per term per batch, so even the most frequent term is not a hot key.
    candidate_terms = broadcast_if_small(
        materialize(co_occurrences.select("term").distinct()), F.length("term") / 16 + 1
    )
    postings = materialize(
        _build_postings(corpus).join(candidate_terms, "term", "left_semi")
    )
    risky_terms = materialize(
        _compute_disclosure_risk(co_occurrences, postings, corpus.count()).where(
            F.col("disclosure") >= generalise_at
        )
    )

    action = F.when(F.col("disclosure") >= remove_at, REMOVED).otherwise(GENERALISED)
    doc_terms = postings.join(risky_terms, "term").select(
        F.explode("doc_ids").alias("doc_id"), "term", action.alias("action")
    )
    actions = materialize(
        doc_terms.groupBy("doc_id").agg(
            F.collect_set(F.struct("term", "action")).alias("actions")
        )
    )
    return _sanitise_documents(
        corpus.join(broadcast_if_small(actions, F.size("actions")), "doc_id", "left")
    )


def _normalize_terms(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def _extract_mentions(corpus: DataFrame, context_words: int) -> DataFrame:
    """Return one row per document and entity, with the nearby terms and a MinHash that groups similar contexts."""
    schema = pa.schema(
        {"entity": pa.string(), "context": pa.int64(), "terms": pa.list_(pa.string())}
    )

    def extract_from_text(text: str) -> Iterator[dict]:
        words = list(_WORD.finditer(text))
        word_starts = np.array([word.start() for word in words])
        terms = _normalize_terms(pa.array([word[0] for word in words])).to_pylist()
        bigrams_by_entity = defaultdict(set)
        for kind, start, end in find_identifiers(text):
            start_word, end_word = np.searchsorted(
                word_starts, [start, end - 1], "right"
            ).tolist()
            context = terms[
                max(start_word - 1 - context_words, 0) : end_word + context_words
            ]
            bigrams_by_entity[normalize_identifier(kind, text[start:end])].update(
                zip(context, ["", *context])
            )
        for entity, bigrams in bigrams_by_entity.items():
            minhash = min(
                xxh32_intdigest(" ".join(bigram).encode()) for bigram in bigrams
            )
            yield {
                "entity": entity,
                "context": minhash,
                "terms": sorted({term for term, _ in bigrams if term}),
            }

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            candidate_texts = (
                batch["text"]
                .filter(regex_match_mask(batch["text"], ANY_IDENTIFIER))
                .to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [row for text in candidate_texts for row in extract_from_text(text)],
                schema,
            )

    return corpus.select("text").mapInArrow(
        extract_from_batches, "entity string, context long, terms array<string>"
    )


def _count_co_occurrences(mentions: DataFrame, min_contexts: int) -> DataFrame:
    """Count `documents` and distinct `contexts` for each entity-term pair seen in at least `min_contexts` contexts."""
    aggregations = (
        F.count("*").alias("documents"),
        F.count_distinct("context").alias("contexts"),
    )
    has_min_contexts = F.col("contexts") >= min_contexts
    entities = mentions.groupBy("entity").agg(*aggregations).where(has_min_contexts)
    eligible_mentions = skew_safe_join(
        mentions,
        materialize(entities.select("entity", F.col("documents").alias("mentions"))),
        ["entity"],
    )
    entity_terms = eligible_mentions.select(
        "entity", "mentions", "context", F.explode("terms").alias("term")
    )
    return (
        entity_terms.groupBy("entity", "mentions", "term")
        .agg(*aggregations)
        .where(has_min_contexts)
    )


def _build_postings(corpus: DataFrame) -> DataFrame:
    """Build an inverted index from terms to document ids, with one row per term per batch."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = split_words(batch["text"])
            terms = _normalize_terms(words.vocabulary).dictionary_encode()
            term_row_keys = np.sort(
                terms.indices.to_numpy().astype(np.int64)[words.code] << 32 | words.row
            )
            term_row_keys = term_row_keys[run_start_mask(term_row_keys)]
            offsets = np.append(run_starts(term_row_keys >> 32), len(term_row_keys))
            doc_ids = pa.ListArray.from_arrays(
                offsets, batch["doc_id"].take(term_row_keys & 0xFFFFFFFF)
            )
            yield pa.record_batch({"term": terms.dictionary, "doc_ids": doc_ids})

    return corpus.select("doc_id", "text").mapInArrow(
        index_batches, "term string, doc_ids array<long>"
    )


def _compute_disclosure_risk(
    co_occurrences: DataFrame, postings: DataFrame, total_documents: int
) -> DataFrame:
    """Compute the maximum fraction of any entity's information content that each term discloses."""
    frequencies = materialize(
        postings.groupBy("term").agg(F.sum(F.size("doc_ids")).alias("frequency"))
    )
    other_doc_count = F.col("frequency") - F.col("documents")
    p_entity_given_term = F.col("contexts") / (F.col("contexts") + other_doc_count)
    p_entity = F.col("mentions") / max(total_documents, 1)
    disclosure = F.try_divide(
        F.log(p_entity_given_term / p_entity), F.log(1 / p_entity)
    )
    return (
        skew_safe_join(co_occurrences, frequencies, ["term"])
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"))
    )


def _sanitise_documents(docs_with_actions: DataFrame) -> DataFrame:
    def sanitise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            is_candidate = regex_match_mask(batch["text"], ANY_IDENTIFIER) | np.asarray(
                batch["actions"].is_valid()
            )
            spans, sanitised = [[]] * batch.num_rows, []
            for row in np.flatnonzero(is_candidate):
                actions = {
                    entry["term"]: entry["action"]
                    for entry in batch["actions"][row].as_py() or ()
                }
                spans[row], text = _sanitise_text(batch["text"][row].as_py(), actions)
                sanitised.append(text)
            output_texts = pc.replace_with_mask(
                batch["text"], is_candidate, pa.array(sanitised, batch["text"].type)
            )
            columns = [
                *batch.select(DOC_KEY).columns,
                pa.array(spans, SPANS_ARROW_TYPE),
                output_texts,
            ]
            yield pa.record_batch(columns, names=[*DOC_KEY, "spans", "sanitised"])

    return docs_with_actions.mapInArrow(
        sanitise_batches,
        f"doc_id long, text_hash long, spans {SPANS_SQL_TYPE}, sanitised string",
    )


def _sanitise_text(text: str, actions: Mapping[str, str]) -> tuple[list[Span], str]:
    def get_replacement(span: Span) -> str:
        if span.kind == GENERALISED:
            first_char = text[span.start]
            return (
                "[NUMBER]"
                if first_char.isdigit()
                else "[NAME]" if first_char.isupper() else "[TERM]"
            )
        return "" if span.kind == REMOVED else f"[{span.kind.upper()}]"

    spans = find_identifiers(text)
    if actions:
        identifier_mask = np.zeros(len(text), bool)
        for span in spans:
            identifier_mask[span.start : span.end] = True
        spans += sorted(
            span
            for span in _find_term_spans(text, actions)
            if not identifier_mask[span.start : span.end].all()
        )
    return spans, replace_spans(text, spans, get_replacement)


def _find_term_spans(text: str, actions: Mapping[str, str]) -> Iterator[Span]:
    words = list(_WORD.finditer(text))
    for word, term in zip(
        words,
        _normalize_terms(
            pa.array([word[0] for word in words], pa.string())
        ).to_pylist(),
    ):
        if term in actions:
            start = word.end() - len(word[0].lstrip(_PUNCTUATION))
            yield Span(
                actions[term], start, word.start() + len(word[0].rstrip(_PUNCTUATION))
            )
