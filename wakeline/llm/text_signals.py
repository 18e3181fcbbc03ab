"""Text quality signals: counts that measure how closely a text resembles prose."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.llm.arrays import (
    Tokens,
    binary_array,
    split_batches_by_bytes,
    run_start_mask,
    dictionary_encode_tokens,
    regex_match_mask,
    split_words,
)
from wakeline.llm.corpus import DOC_KEY, select_texts

REPEAT_WINDOW = 5

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_marks": "characters in words that are neither letters nor digits",
    "n_plain_words": "words of letters, not in capitals, with at most a usual punctuation mark",
    "n_letterless_words": "words without a letter",
    "n_shouted_words": "words with two capitals in a row and no small letter",
    "n_emphatic_words": "words with a run of symbols, exclamation or question marks",
    "n_stop_words": "words among STOP_WORDS",
    "n_sentences": "words that end in a single full stop, exclamation or question mark",
    "n_stutters": "words equal to the word before",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that occurs twice or more in the text",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier line",
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was with as on be by this are from "
    "der die das und den von zu mit ist nicht sich des dem ein eine für im "
    "le la les de et un une du en est que qui dans pour pas au "
    "el los las y del se por con para no al lo su"
).split()

_CHAR_PATTERNS = {"n_symbols": r"[#*$%&|<>]", "n_marks": r"[^\pL\pM\pN]"}
_WORD_PATTERNS = {
    "n_plain_words": r"""^["'(“‘«¿¡]?\pL[\p{Ll}\p{Lo}\pM]*(['’-]\pL+)*["')”’»]?[.,;:!?]?["')”’»]?$""",
    "n_letterless_words": r"^\PL+$",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_emphatic_words": r"[#*$%&|<>!?]{2}",
    "n_sentences": r"""[\pL\pM\pN]["')”’»]?[.!?。।]["')”’»]?$""",
}


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` for each document. All are zero for a null or empty text."""

    def compute_partition_signals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            signals = _compute_batch_signals(batch["text"])
            columns = [
                *batch.select(DOC_KEY).columns,
                *(signals[name] for name in SIGNALS),
            ]
            yield pa.record_batch(columns, names=[*DOC_KEY, *SIGNALS])

    return select_texts(docs).mapInArrow(
        compute_partition_signals,
        ", ".join(f"{name} long" for name in [*DOC_KEY, *SIGNALS]),
    )


def _compute_batch_signals(text: pa.Array) -> dict[str, np.ndarray]:
    def sum_by_row(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(text)).astype(np.int64)

    # Evaluate each distinct word only once.
    words = split_words(text)
    vocabulary = words.vocabulary
    word_signals = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_stop_words": pc.is_in(pc.utf8_lower(vocabulary), pa.array(STOP_WORDS)),
        **{
            name: pc.count_substring_regex(vocabulary, pattern)
            for name, pattern in _CHAR_PATTERNS.items()
        },
        **{
            name: regex_match_mask(vocabulary, pattern)
            for name, pattern in _WORD_PATTERNS.items()
        },
    }
    lines = dictionary_encode_tokens(pc.split_pattern(text, "\n"))
    is_nonblank = regex_match_mask(lines.vocabulary, r"[^\x20\x09-\x0D]")[lines.code]
    distinct_lines = np.unique(lines.row[is_nonblank] << 32 | lines.code[is_nonblank])
    return {
        **{
            name: sum_by_row(words.row, np.asarray(values)[words.code])
            for name, values in word_signals.items()
        },
        "n_words": sum_by_row(words.row),
        "n_stutters": sum_by_row(words.row, ~run_start_mask(words.row, words.code)),
        "n_repeat_words": sum_by_row(words.row, _repeated_ngram_mask(words)),
        "n_lines": sum_by_row(lines.row[is_nonblank]),
        "n_dup_lines": sum_by_row(lines.row[is_nonblank])
        - sum_by_row(distinct_lines >> 32),
    }


def _repeated_ngram_mask(words: Tokens) -> np.ndarray:
    end_rows = words.row[REPEAT_WINDOW - 1 :]
    starts = np.flatnonzero(words.row[: len(end_rows)] == end_rows)
    columns = [
        words.row[starts].astype(np.int32),
        *(words.code[starts + n] for n in range(REPEAT_WINDOW)),
    ]
    ngrams = binary_array(
        np.stack(columns, axis=1).ravel(), np.arange(len(starts) + 1) * len(columns)
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.row), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
