"""Train a quality classifier on labelled documents and use it to score every document.

The network is fitted on a bounded sample. Scoring reads every byte of every text and needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import binary_array, split_batches_by_bytes, flatten_bytes
from wakeline.llm.byte_network import CHUNK_BYTES, ByteNetwork, Chunks, train
from wakeline.llm.corpus import DOC_KEY, materialize, select_texts
from wakeline.plans.batches import lengths_to_offsets, concat_ranges


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_label: int = 3000,
    max_chunks_per_text: int = 24,
    steps: int = 1500,
    seed: int = 0,
) -> ByteNetwork:
    """Fit a network to `labels`, a table of `doc_id` and `label` (0 or 1).

    Training samples up to `max_texts_per_label` documents per label by hash, and up to `max_chunks_per_text` evenly
    spaced chunks per document: at most 37 MB by default. The output bias is then adjusted to match the class prior
    across all labelled documents.

    Null or invalid labels, labels for unknown documents, and documents with conflicting labels are ignored. Duplicate
    labels count once. If either class is missing, the network predicts the smoothed rate of label 1 for every text.
    """
    valid_labels = labels.where(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    clean_labels = materialize(
        label_ranges.where("label = highest").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    label_counts = dict(clean_labels.groupBy("label").count().collect())

    sample_order = (F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    negatives, positives = (
        clean_labels.where(F.col("label") == label)
        .orderBy(*sample_order)
        .limit(max_texts_per_label)
        for label in (0, 1)
    )
    examples = select_texts(docs).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    chunks = materialize(_sample_chunks(examples, max_chunks_per_text))
    # Deduplicate so that rows sharing an id cannot inflate the sample.
    sample = (
        chunks.groupBy("doc_id", "label")
        .agg(F.min("symbols").alias("symbols"))
        .toArrow()
        .sort_by("doc_id")
    )

    data, offsets = flatten_bytes(sample["symbols"].combine_chunks())
    symbols = data.view(np.int16).reshape(-1, CHUNK_BYTES)
    chunks_per_text = np.diff(offsets) // (CHUNK_BYTES * symbols.itemsize)
    network = train(symbols, chunks_per_text, sample["label"].to_numpy(), steps, seed)
    prior_log_odds = math.log(
        (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
    )
    return replace(network, output_bias=network.output_bias + prior_log_odds)


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each document's `score`: the probability of label 1, based only on its text.

    A null or empty text is scored as one chunk of padding. See `wakeline.llm` for other edge cases.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            # Round because the last digits of a matrix product depend on the other rows in the batch.
            scores = network.probabilities(batch["text"]).round(10)
            yield batch.select(DOC_KEY).append_column("score", pa.array(scores))

    return select_texts(docs).mapInArrow(
        score_batches, "doc_id long, text_hash long, score double"
    )


def _sample_chunks(examples: DataFrame, max_chunks: int) -> DataFrame:
    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            chunks = Chunks.of(batch["text"])
            sample_sizes = np.minimum(chunks.per_text, max_chunks)
            row_indices = np.repeat(np.arange(batch.num_rows), sample_sizes)
            chunk_indices = (
                lengths_to_offsets(chunks.per_text)[row_indices]
                + concat_ranges(0, sample_sizes)
                * chunks.per_text[row_indices]
                // sample_sizes[row_indices]
            )
            symbols = binary_array(
                chunks.symbols(chunk_indices).ravel(),
                lengths_to_offsets(sample_sizes) * CHUNK_BYTES,
            )
            yield batch.select(["doc_id", "label"]).append_column("symbols", symbols)

    return examples.select("doc_id", "label", "text").mapInArrow(
        sample_batches, "doc_id long, label int, symbols binary"
    )
