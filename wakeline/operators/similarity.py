"""Find similar vessels by the Jaccard similarity of their footprints (the sets of grid cells they visit).

A sorted-neighbourhood pass over MinHash signatures matches large groups of near-duplicates with only a few
comparisons per vessel. Vessels whose match could still improve significantly then get further candidates from
locality-sensitive hashing (LSH) with banding. Exact similarity is computed for every pair from either pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.places import cell_id
from wakeline.plans.joins import salted_join
from wakeline.plans.lineage import computed_once
from wakeline.plans.ordered import Ordered, previous

_SORT_ORDERS = 8
_HASHES_PER_ORDER = 4
# A pair collides in at least one band with probability 0.999 at similarity 0.6, and 0.005 at similarity 0.1.
_BANDS, _HASHES_PER_BAND = 48, 4
_ROUNDING_TOLERANCE = 1e-9
_VESSELS_PER_HOT_BUCKET = 100


def find_similar_vessels(
    fixes: DataFrame, min_similarity: float = 0.5, tolerance: float = 0.1
) -> DataFrame:
    """Return at most one match per vessel, with the pair's exact `shared_cells` and `similarity`.

    With high probability, a vessel whose best possible similarity is at least `min_similarity + tolerance` gets
    a match within `tolerance` of that optimum.
    """
    vessel_cells = computed_once(
        fixes.select("mmsi", cell_id("cell_y", "cell_x").alias("cell")).distinct()
    )
    footprint_sizes = vessel_cells.groupBy("mmsi").agg(F.count("*").alias("size"))
    footprints = computed_once(salted_join(vessel_cells, footprint_sizes, ["mmsi"]))
    initial_matches = computed_once(
        _select_best_match(
            _compute_pair_similarity(
                _find_signature_neighbours(vessel_cells), footprints
            )
        )
    )
    lsh_candidates = find_lsh_candidates(
        footprints, initial_matches, min_similarity, tolerance
    )
    scored_pairs = initial_matches.unionByName(
        _compute_pair_similarity(lsh_candidates, footprints)
    )
    return _select_best_match(scored_pairs.where(F.col("similarity") >= min_similarity))


def find_lsh_candidates(
    footprints: DataFrame,
    initial_matches: DataFrame,
    min_similarity: float,
    tolerance: float,
) -> DataFrame:
    """Return pairs sharing an LSH bucket whose footprint sizes allow improving on the initial match by `tolerance`."""
    minhashes = (
        F.min(F.xxhash64("cell", "band", F.lit(hash_index)))
        for hash_index in range(_HASHES_PER_BAND)
    )
    buckets = computed_once(
        footprints.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(_BANDS))))
        .groupBy("mmsi", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .join(initial_matches, "mmsi", "left")
    )
    threshold = F.greatest(F.col("similarity"), F.lit(min_similarity)) + (
        tolerance - _ROUNDING_TOLERANCE
    )
    probes = buckets.select("mmsi", "size", "bucket", threshold.alias("to_beat")).where(
        F.col("to_beat") <= 1
    )
    # Vessels with identical footprints need only one representative among the candidates.
    is_duplicate = F.col("similarity").eqNullSafe(1.0) & (
        F.col("other_mmsi") > F.col("mmsi")
    )
    candidates = buckets.where(~is_duplicate).selectExpr(
        "mmsi AS other_mmsi", "size AS other_size", "bucket"
    )
    can_reach_threshold = _jaccard(F.least("size", "other_size")) >= F.col("to_beat")
    return (
        salted_join(candidates, probes, ["bucket"], partners=_VESSELS_PER_HOT_BUCKET)
        .where((F.col("mmsi") != F.col("other_mmsi")) & can_reach_threshold)
        .select("mmsi", "other_mmsi")
        .distinct()
    )


def _find_signature_neighbours(vessel_cells: DataFrame) -> DataFrame:
    """Return vessel pairs, in both directions, that are adjacent in any of the MinHash signature sort orders."""
    hash_cols = [f"hash_{index}" for index in range(_HASHES_PER_ORDER)]

    def build_signature(sort_order: int) -> Column:
        minhashes = (
            f"min(xxhash64(cell, {sort_order}, '{name}')) AS {name}"
            for name in hash_cols
        )
        return F.expr(f"struct({sort_order} AS sort_order, {', '.join(minhashes)})")

    signatures = computed_once(
        vessel_cells.groupBy("mmsi")
        .agg(
            F.array(*map(build_signature, range(_SORT_ORDERS))).alias("signatures"),
            F.bit_xor(F.xxhash64("cell")).alias("checksum"),
        )
        .select("mmsi", "checksum", F.inline("signatures"))
    )
    sorted_signatures = Ordered.of(
        signatures, ["sort_order", hash_cols[0]], [*hash_cols[1:], "checksum", "mmsi"]
    )
    return (
        sorted_signatures.scan(neighbour=previous("mmsi"))
        .rows.where(F.col("neighbour").isNotNull())
        .select(
            F.stack(F.lit(2), "mmsi", "neighbour", "neighbour", "mmsi").alias(
                "mmsi", "other_mmsi"
            )
        )
        .distinct()
    )


def _compute_pair_similarity(pairs: DataFrame, footprints: DataFrame) -> DataFrame:
    """Compute each pair's exact Jaccard similarity with joins, to avoid collecting a footprint into a single row."""
    left_cells = salted_join(
        footprints.select("mmsi", "cell", "size"),
        pairs,
        ["mmsi"],
        partners=2 * _SORT_ORDERS,
    )
    right_cells = footprints.select("mmsi", "cell", "size").toDF(
        "other_mmsi", "cell", "other_size"
    )
    return (
        left_cells.join(right_cells, ["other_mmsi", "cell"])
        .groupBy("mmsi", "other_mmsi", "size", "other_size")
        .agg(F.count("*").alias("shared_cells"))
        .select(
            "mmsi",
            "other_mmsi",
            "shared_cells",
            _jaccard(F.col("shared_cells")).alias("similarity"),
        )
    )


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (F.col("size") + F.col("other_size") - intersection_size)


def _select_best_match(scored_pairs: DataFrame) -> DataFrame:
    best_match = F.max(F.struct("similarity", "shared_cells", "other_mmsi")).alias(
        "best"
    )
    return (
        scored_pairs.groupBy("mmsi")
        .agg(best_match)
        .select("mmsi", "best.other_mmsi", "best.shared_cells", "best.similarity")
    )
