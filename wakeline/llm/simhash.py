"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Each fingerprint gets a vector of Hamming distances to fixed reference fingerprints (pivots). By the triangle
inequality, the difference in any coordinate is a lower bound on the distance between two fingerprints, so pairs
whose bound exceeds the threshold are pruned (Micó et al., 1994). The rest are verified by exact Hamming distance.

A distance table must fit in one task, so distinct fingerprints are first partitioned into cells of bounded size such
that every near-duplicate pair shares a cell. Each task returns a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wakeline.llm.arrays import run_start_mask
from wakeline.llm.corpus import DOC_KEY, let, skew_safe_join, materialize, select_texts
from wakeline.plans.batches import align_batches_to_groups
from wakeline.plans.components import connected_components, label_components

SHINGLE_SEED = 42

# A cell contains the fingerprints that have the same `bits` under a `mask`.
_CELL_KEYS = ["mask", "bits"]
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_pivots: int = 32,
    cell_size: int = 2048,
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the smallest document id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. `num_pivots` and `cell_size` only affect
    performance. Null, empty and blank texts have fingerprint zero, which is matched like any other. See
    `wakeline.llm` for how other edge cases are handled.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    aggregations = (F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )
    edges = find_similarity_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, num_pivots, cell_size
    )
    # Most documents have no near duplicate, so they are filtered out here and default to their own id.
    members = materialize(
        distinct_fingerprints.join(
            connected_components(edges).withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .where(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labels = materialize(
        skew_safe_join(members, component_ids, ["component"]).select(
            "fingerprint", "component_id"
        )
    )
    labelled = skew_safe_join(fingerprints, labels, ["fingerprint"], "left")
    return labelled.select(
        *DOC_KEY,
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each text's 64-bit SimHash as a long: the bits set in more than half of its word shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle forms one shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_buffer().to_pybytes(), shingle_words)
                for text in batch["text"]
            ]
            yield batch.select(DOC_KEY).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    num_pivots: int = 32,
    cell_size: int = 2048,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    pivots = np.random.default_rng(0).integers(0, 2**64, num_pivots, dtype=np.uint64)

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _CELL_KEYS):
            cell_ids = np.cumsum(
                run_start_mask(*(batch[name].to_numpy() for name in _CELL_KEYS))
            )
            values = batch["fingerprint"].to_numpy()
            roots = _pivot_search(
                values.view(np.uint64), cell_ids, pivots, max_distance
            )
            is_leaf = roots != np.arange(len(roots))
            yield pa.record_batch(
                [values[is_leaf], values[roots[is_leaf]]], names=["a", "b"]
            )

    cells = _partition_into_cells(
        fingerprints, max_distance, max(cell_size, 2**max_distance)
    )
    return (
        cells.repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS)
        .mapInArrow(search_cells, "a long, b long")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign fingerprints to cells, starting from a single cell and splitting until none exceeds `cell_size`.

    The bits that vary within a cell are divided into `max_distance + 1` bands. By the pigeonhole principle, a
    near-duplicate pair matches on at least one band, so it stays together in a child cell keyed on that band.
    """
    masked = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    completed = []
    while True:
        pending = masked.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cell_stats = pending.groupBy(*_CELL_KEYS).agg(
            F.count("*").alias("size"), varying_mask.alias("varying")
        )
        masks = _split_bit_mask(F.col("varying"), max_distance + 1)
        oversized_cells = materialize(
            cell_stats.where(F.col("size") > cell_size).select(
                *_CELL_KEYS, masks.alias("masks")
            )
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, completed, pending)
        with_split_masks = skew_safe_join(pending, oversized_cells, _CELL_KEYS, "left")
        completed.append(with_split_masks.where(F.col("masks").isNull()).drop("masks"))
        masked = materialize(
            with_split_masks.select(
                "fingerprint", F.explode("masks").alias("mask")
            ).distinct()
        )


def _split_bit_mask(varying_mask: Column, num_bands: int) -> Column:
    def build_band_mask(bits: Column, band: int) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % num_bands == band)
        return F.aggregate(
            band_bits, F.bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    varying_bits = F.filter(single_bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)
    return let(
        varying_bits,
        lambda bits: F.array(
            *(build_band_mask(bits, band) for band in range(num_bands))
        ),
    )


def _pivot_search(
    fingerprints: np.ndarray,
    cell_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return, for each fingerprint, the index of the root of its connected component within its cell."""
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    # Sorting by distance to the first pivot keeps candidates close together. The offset prevents cross-cell matches.
    sort_keys = cell_ids * 256 + distances[0]
    order = np.argsort(sort_keys, kind="stable")
    fingerprints = fingerprints[order]
    distances = distances.take(order, axis=1)
    sort_keys = sort_keys[order]
    roots = active = np.arange(len(fingerprints))
    for step in count(1):
        active = active[active + step < len(fingerprints)]
        active = active[sort_keys[active + step] - sort_keys[active] <= max_distance]
        if not len(active):
            break
        candidates = active[roots[active] != roots[active + step]]
        candidates = candidates[
            np.abs(
                distances.take(candidates, axis=1)
                - distances.take(candidates + step, axis=1)
            ).max(axis=0)
            <= max_distance
        ]
        candidates = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + step])
            <= max_distance
        ]
        if len(candidates):
            roots = label_components(
                len(fingerprints), roots[candidates], roots[candidates + step]
            )[roots]
    return order[roots][np.argsort(order)]
