"""Test line chunking, and check chunk deduplication against an in-memory reference implementation."""

from pyspark.sql import functions as F

from tests.building import collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_prose,
    tokenize_words,
)
from wakeline.llm.line_dedup import line_chunks, remove_repeated_chunks


def collect_line_chunks(spark, texts, **options):
    return dict(
        collect_tuples(
            make_documents_df(spark, enumerate(texts)).select(
                "text", line_chunks(F.col("text"), **options)
            )
        )
    )


def test_chunks_respect_min_lines_and_are_shift_resistant(spark, dice):
    passage = generate_prose(dice, 600, line_words=5)
    shifted_texts = [
        f"{generate_prose(dice, 5 * num_lines, line_words=5)}\n{passage}\nThe end"
        for num_lines in range(1, 6)
    ]
    chunks = collect_line_chunks(
        spark, [passage, *shifted_texts], hash_lines=3, min_lines=3
    )
    assert len(chunks[passage]) > 15
    for text, text_chunks in chunks.items():
        assert "\n".join(text_chunks) == text
        assert all(chunk.count("\n") >= 2 for chunk in text_chunks)
        assert set(chunks[passage][2:-2]) <= set(text_chunks)


def test_keeps_only_first_occurrence_of_each_chunk(spark, dice):
    footer = generate_prose(dice, 80, line_words=4)
    banner = "One line that many documents have"
    texts = [
        f"{banner}\n{generate_prose(dice, 30, line_words=6)}\n{footer}"
        for _ in range(20)
    ]
    texts += [
        texts[3],
        f"{footer}\n{footer}",
        footer.upper(),
        footer.replace("\n", " \n"),
        f"{banner}\n\n",
        banner,
    ]
    repeated_passage = generate_prose(dice, 80, line_words=4)
    rows = [
        *enumerate(
            [*texts, f"{repeated_passage}\n{repeated_passage}", f"{banner}\n\n"]
        ),
        *make_edge_case_rows(),
    ]

    chunks = collect_line_chunks(spark, [text for _, text in normalize_rows(rows)])
    seen = set()
    expected = {}
    for doc_id, text in sorted(set(normalize_rows(rows))):
        retained_chunks = []
        for chunk in chunks[text]:
            if (
                chunk not in seen
                or sum(bool(tokenize_words(line)) for line in chunk.split("\n")) < 2
            ):
                retained_chunks.append(chunk)
            seen.add(chunk)
        expected[doc_id, text] = (
            doc_id,
            "\n".join(retained_chunks),
            len(chunks[text]),
            len(chunks[text]) - len(retained_chunks),
        )

    result_df = remove_repeated_chunks(make_documents_df(spark, rows))
    actual = collect_tuples(
        result_df,
        "doc_id",
        "text",
        "n_chunks",
        "n_removed_chunks",
        *CONFLICTING_COLUMNS,
    )
    assert sorted(row[:4] for row in actual) == sorted(
        expected[row] for row in normalize_rows(rows)
    )
    assert {value for row in actual for value in row[4:]} == {"clash"}
    cleaned = {row[0]: row[1] for row in actual}
    assert (
        cleaned[0] == texts[0]
        and cleaned[20] == ""
        and cleaned[22] == texts[22]
        and cleaned[23] == texts[23]
    )
    assert len(cleaned[1]) < len(texts[1]) - len(footer) / 2 and len(
        cleaned[26]
    ) < 1.6 * len(repeated_passage)
    assert not any(
        name in result_df._jdf.queryExecution().toString()
        for name in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).isEmpty()
