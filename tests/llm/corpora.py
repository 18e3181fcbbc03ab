"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "text_hash row result spans score kept start length ids shard chunk place originals fingerprint hash item count "
    "actions votes label copy shortened"
).split()

_SYLLABLES = "ba che di fo gu ka le mi no pu ra se ti vo wu zé".split()


def generate_prose(rng: random.Random, num_words: int, line_words: int = 40) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else word
        ends_line = i % line_words == line_words - 1
        parts.append(
            (word.title() if i % 10 == 0 else word)
            + "." * (i % 10 == 9)
            + " \n"[ends_line]
        )
    return "".join(parts).rstrip()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    rng = random.Random(99)
    duplicate_row = (9006, generate_prose(rng, 60, line_words=6))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r\n"),
        (9004, "One"),
        (9005, "ÉTÉ\N{NO-BREAK SPACE}à \U0001f6a2\0\x1c x\r\n\r\n" * 9),
        duplicate_row,
        duplicate_row,
        (9007, generate_prose(rng, 40)),
        (9007, generate_prose(rng, 15)),
        (9008, generate_prose(rng, long_words)),
        (9009, "a" * (4 * long_words)),
        (-(2**62), generate_prose(rng, 20)),
        (None, generate_prose(rng, 20)),
    ]


def normalize_rows(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    """Drop rows with a null `doc_id` and replace null texts with empty strings, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    docs = make_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))
