"""Test that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import collect_tuples, write_parquet
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose
from wakeline.llm.corpus import materialize


@pytest.fixture
def question(dice, tmp_path):
    text = generate_prose(dice, 25)
    write_parquet(
        tmp_path / "benchmark.parquet", [(1, text)], "item_id bigint, text string"
    )
    return text


def test_each_stage_drops_expected_documents(spark, dice, question, tmp_path):
    clean_text = generate_prose(dice, 200)
    footer = generate_prose(dice, 100, line_words=5)
    long_line = generate_prose(dice, 3000, line_words=3000)
    texts = {
        1: clean_text,
        2: " ### ".join(generate_prose(dice, 80).upper().split()),
        3: clean_text,
        4: f"{generate_prose(dice, 200)}\n{footer}",
        5: f"{generate_prose(dice, 200)}\n{footer}",
        6: long_line,
        7: f"{long_line} Again",
        8: f"{generate_prose(dice, 100)} {question} {generate_prose(dice, 100)}",
    }
    docs = make_documents_df(
        spark, [*texts.items(), *make_edge_case_rows()]
    ).withColumn("n_chars", F.length("text").cast("long"))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    doc_ids, dropped_by_stage, input_dtypes = (
        set(collect_tuples(docs, "doc_id")),
        [],
        docs.dtypes,
    )
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        previous_ids, doc_ids = doc_ids, set(collect_tuples(docs, "doc_id"))
        dropped_by_stage.append({doc_id for (doc_id,) in previous_ids - doc_ids})
    assert dropped_by_stage == [
        {None, 2, 9001, 9002, 9003, 9004, 9005, 9009},
        {3},
        {7},
        {8},
    ]

    retained_rows = collect_tuples(docs, "doc_id", "text", "n_chars")
    assert len(retained_rows) == len(doc_ids) and all(
        len(text) == n_chars for _, text, n_chars in retained_rows
    )
    assert [
        doc_id for doc_id, text, _ in retained_rows if text != texts.get(doc_id, text)
    ] == [5]
    pieces = collect_tuples(
        pack(spark, docs, str(tmp_path)), "doc_id", "ids", "ids_crc32"
    )
    assert {piece[:1] for piece in pieces} == doc_ids and all(
        zlib.crc32(data) == crc for _, data, crc in pieces
    )


def test_near_dedup_keeps_original_when_duplicate_shares_its_id(spark, dice, tmp_path):
    originals = [(doc_id, generate_prose(dice, 60)) for doc_id in range(20)]
    duplicates = [(doc_id + 10, text) for doc_id, text in originals[:10]]
    docs = make_documents_df(spark, [*duplicates, *originals, originals[-1]])
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(collect_tuples(deduped_df, "doc_id", "text")) == originals


def test_pipeline_handles_empty_corpus(spark, question, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], "doc_id bigint, text string")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
