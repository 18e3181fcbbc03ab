"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the table directory. All stages but the last
preserve the input schema. Rows with a null `doc_id` are dropped by the first stage that sees them, and null or empty
texts are dropped by the quality stage. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm import queries
from wakeline.llm.corpus import DOC_KEY, materialize, text_hash, exclude_documents
from wakeline.llm.decontamination import find_contamination
from wakeline.llm.line_dedup import remove_repeated_chunks
from wakeline.llm.quality_rules import evaluate_quality
from wakeline.llm.simhash import find_near_duplicates


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return exclude_documents(docs, evaluate_quality(docs).where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, recompute `n_chars`, and drop documents that become blank as a result."""
    cleaned_df = remove_repeated_chunks(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text")}
    return cleaned_df.where(
        (F.col("n_removed_chunks") == 0) | F.col("text").rlike(r"\S")
    ).select(
        *(
            updated_columns.get(f.name, F.col("row")[f.name])
            .cast(f.dataType)
            .alias(f.name)
            for f in docs.schema
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    If several rows share that id, one is kept, and never one whose text is a near duplicate of an earlier document.
    """
    canonical_df = find_near_duplicates(docs).where(
        F.col("doc_id") == F.col("component_id")
    )
    canonical_keys_df = canonical_df.groupBy("doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    keyed_df = docs.select(
        "doc_id", text_hash().alias("text_hash"), F.struct("*").alias("row")
    )
    matched_df = keyed_df.join(canonical_keys_df, DOC_KEY, "left_semi")
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*DOC_KEY))
    return (
        matched_df.withColumn("copy", row_number)
        .where(F.col("copy") == 1)
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the `benchmark` table."""
    return exclude_documents(
        docs,
        find_contamination(docs, queries.read(spark, sf_dir, "benchmark")).where(
            "contaminated"
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece, with its token ids, to a position in a training sequence."""
    return queries.pack_with_word_tokenizer(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each stage's output as Parquet on shared storage."""
    docs = queries.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
