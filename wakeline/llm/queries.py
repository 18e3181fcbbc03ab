"""Predefined reports built on the corpus operators. Each takes a Spark session and a directory of Parquet tables."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import (
    decontamination,
    identifiers,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sanitisation,
    secret_scan,
    simhash,
    substring_dedup,
)
from wakeline.sources.tables import table_path

GOOD_SCORE = 0.7
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted quality score. A quarter of the documents are held out from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, sf_dir)
    labels = (
        read(spark, sf_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = quality_classifier.score_documents(
        docs, quality_classifier.fit_classifier(docs, labels)
    )
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted vote of the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality_rules.evaluate_quality(read(spark, sf_dir))
    return scored.select(
        "doc_id",
        *count_columns,
        F.col("unusable").alias("base_failed"),
        "kept",
        "probability",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.find_near_duplicates(read(spark, sf_dir)).select(
        "doc_id", hex_digits.alias("fingerprint"), "component_id"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of secrets detected in each document."""
    return secret_scan.scan_secrets(read(spark, sf_dir)).select(
        "doc_id", *_span_report(list(secret_scan.PATTERNS))
    )


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans in each document that contain identifiers or terms that would reveal one."""
    return sanitisation.sanitise(read(spark, sf_dir)).select(
        "doc_id", *_span_report(list(identifiers.PATTERNS))
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, with a digest of the rest."""
    return substring_dedup.remove_repeated_substrings(read(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_line_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with duplicate line chunks removed, plus its total and removed chunk counts."""
    return line_dedup.remove_repeated_chunks(
        read(spark, sf_dir).select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their maximum containment."""
    contamination = decontamination.find_contamination(
        read(spark, sf_dir), read(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document segment's position in the 2,048-token sequences, with a checksum of its token ids."""
    segments = pack_with_word_tokenizer(read(spark, sf_dir))
    return segments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pack_with_word_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the word tokenizer in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER
    )
    return packing.pack_documents(docs, tokenizer_file, END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _span_report(pattern_kinds: Sequence[str]) -> list[Column]:
    """Build the report columns: a span count per pattern kind, a digest of those spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return [
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
