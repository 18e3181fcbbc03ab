"""Find the test items of benchmarks inside training documents. Only built-in functions are used.

An item is tiny beside a document, so their Jaccard similarity says nothing; what counts is containment, the share
of the item's shingles that the document has. It is searched for with bottom-k MinHash sketches:

1. Items are partitioned by size, in powers of two. A partition's sketches are a little longer than the number of
   shingles that its largest item may miss, so an item that is contained cannot go unnoticed.
2. A document is searched in the partitions whose items it is large enough to contain. Its sketch is every hash up
   to the largest in their sketches, and so grows with its length.
3. An item of which enough sketch values are in a document's sketch is a candidate, verified on the shingles' words.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.corpus import (
    DOC_KEY,
    broadcast_if_small,
    let,
    skew_safe_join,
    materialize,
    select_texts,
)

# How many sketch values a candidate shares at least, unless the item is shorter. It keeps stock phrases out.
_MIN_HITS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Each document's `matches`, a sorted array of `item_id` and `containment`, and whether it is `contaminated`.

    `benchmark` has an `item_id` and a `text`. An item matches if the document has at least the share `threshold`
    of its different shingles; every such pair is found. Words are runs of letters and digits, in lower case.

    A text of fewer than `shingle_words` words is one shingle, so such an item matches only a document of just
    those words. Null, empty and wordless texts match nothing, and repeated items count once. Other odd input is
    treated as `wakeline.llm` describes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    hashes, shingles = (
        _build_shingles(shingle_words, join)
        for join in (F.xxhash64, lambda *w: F.concat_ws(" ", *w))
    )
    items = materialize(
        benchmark.select("item_id", shingles.alias("shingles"), hashes.alias("hashes"))
        .where(F.col("shingles")[0] != "")
        .distinct()
        .withColumns(
            {
                "item": F.xxhash64("hashes"),
                "needed": _min_overlap(F.size("shingles"), threshold),
            }
        )
    )
    corpus = select_texts(docs)
    candidates = materialize(
        _find_candidates(corpus, hashes, materialize(_build_sketches(items, threshold)))
    )
    in_order = F.sort_array(F.collect_list(F.struct("item_id", "containment")))
    matches = materialize(
        _verify_candidates(corpus, shingles, candidates, items)
        .groupBy(*DOC_KEY)
        .agg(in_order.alias("matches"))
    )
    joined = corpus.select(*DOC_KEY).join(
        broadcast_if_small(matches, F.size("matches")), DOC_KEY, "left"
    )
    matched = joined.withColumn("matches", F.coalesce("matches", F.array()))
    return matched.withColumn("contaminated", F.size("matches") > 0)


def _build_shingles(size: int, join: Callable[..., Column]) -> Column:
    """The different shingles of `text`, each made by `join` from its words. Words past the end are null."""

    def slide(words: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
        return F.transform(
            firsts, lambda first: join(*(F.get(words, first + n) for n in range(size)))
        )

    return F.array_distinct(
        let(F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}\p{M}]+"), ""), slide)
    )


def _min_overlap(size: Column, threshold: float) -> Column:
    # The small margin keeps a product such as 0.7 * 10 from being rounded up past 7.
    return F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1))


def _build_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """One row per sketch value, with the number of `hits` that any document which contains the item has."""
    size = F.size("hashes")
    largest = F.pow(2, F.ceil(F.log2(size))).cast("long")
    length = F.least(size, largest - _min_overlap(largest, threshold) + _MIN_HITS)
    values = materialize(
        items.dropDuplicates(["item"]).select(
            "item",
            "needed",
            largest.alias("size_partition"),
            length.alias("length"),
            (length - size + F.col("needed")).alias("hits"),
            F.explode("hashes").alias("hash"),
        )
    )
    # Wording that many items share would pair each of them with every document that has it, so it ranks last.
    common = materialize(values.groupBy("hash").count().where(F.col("count") > 1))
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.asc_nulls_first("count"), "hash")
    )
    ranked = skew_safe_join(values, common, ["hash"], "left").withColumn("rank", rank)
    return ranked.where(F.col("rank") <= F.col("length")).select(
        "size_partition", "item", "needed", "hits", "hash"
    )


def _find_candidates(
    corpus: DataFrame, hashes: Column, sketches: DataFrame
) -> DataFrame:
    partitions = (
        sketches.groupBy("size_partition").agg(F.min("needed"), F.max("hash")).collect()
    )

    def sketch(own: Column) -> Column:
        limit = F.lit(None).cast("long")
        for _, smallest_size, largest_hash in partitions:
            limit = F.greatest(
                limit, F.when(F.size(own) >= smallest_size, largest_hash)
            )
        return let(limit, lambda largest: F.filter(own, lambda value: value <= largest))

    values = corpus.select(*DOC_KEY, F.explode(let(hashes, sketch)).alias("hash"))
    shared = (
        skew_safe_join(values, sketches.select("hash", "item", "hits"), ["hash"])
        .groupBy(*DOC_KEY, "item", "hits")
        .count()
    )
    return shared.where(F.col("count") >= F.col("hits")).select(*DOC_KEY, "item")


def _verify_candidates(
    corpus: DataFrame, shingles: Column, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """The candidates whose document has the `needed` number of the item's shingles, with their `containment`.

    Shingles are joined one by one, so a page that holds a whole benchmark costs its length plus that of the items,
    not their product, and is spread over all tasks.
    """
    each_shingle = F.explode("shingles").alias("shingle")
    suspects = corpus.join(
        broadcast_if_small(materialize(candidates.select(*DOC_KEY).distinct())),
        DOC_KEY,
        "left_semi",
    )
    own = suspects.select(*DOC_KEY, F.explode(shingles).alias("shingle"))
    held = skew_safe_join(
        own,
        materialize(items.select(each_shingle).distinct()),
        ["shingle"],
        "left_semi",
    )

    pair = [*DOC_KEY, "item_id", "item", "needed", "size"]
    with_items = skew_safe_join(
        candidates, items.drop("hashes"), ["item"], weight=F.size("shingles")
    )
    wanted = with_items.withColumn("size", F.size("shingles")).select(
        *pair, each_shingle
    )
    found = wanted.join(held, [*DOC_KEY, "shingle"], "left_semi").groupBy(*pair).count()
    return found.where(F.col("count") >= F.col("needed")).withColumn(
        "containment", F.col("count") / F.col("size")
    )
