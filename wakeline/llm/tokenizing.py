"""Encode texts as blocks of token ids with a pretrained tokenizer."""

from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wakeline.llm.arrays import binary_array, split_batches_by_bytes
from wakeline.llm.corpus import DOC_KEY, select_texts
from wakeline.plans.batches import lengths_to_offsets, concat_ranges

# Caps the cache at about 100 MB per Python worker. The earliest entries are the common words and are never evicted.
_REMEMBERED_WORDS = 650_000
_LASTING_WORDS = 500_000
_VALIDATION_TEXT = " The Tide's  high,\tÉté ends.\r\n12 Ships... wait, It said.\v\fYes "
# Latin, Greek and Cyrillic letters lie below this code point, and none of them combines with adjacent characters.
_FIRST_COMPLEX_CODE_POINT = 0x530


class _CharNormalizationMap(dict):
    """Lazy map from a code point to its normalised, pre-tokenized form. Unsupported characters map to a space."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        is_simple = (
            code_point < _FIRST_COMPLEX_CODE_POINT
            and self.normalizer is not None
            and self.splitter is not None
        )
        parts = (
            self.splitter.pre_tokenize_str(
                self.normalizer.normalize_str(chr(code_point))
            )
            if is_simple
            else []
        )
        self[code_point] = parts[0][0] if len(parts) == 1 else " "
        return self[code_point]


class _WordTokenCache(dict):
    """Cache of token ids by word, populated on first lookup. Most words in a text are cache hits."""

    def __init__(self, tokenizer: Tokenizer, id_dtype: np.dtype) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.spelling = _CharNormalizationMap(tokenizer)
        self.type_code = id_dtype.char

    def whole(self, text: bytes) -> bytes:
        return array(
            self.type_code,
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids,
        ).tobytes()

    def by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _REMEMBERED_WORDS:
            while len(self) > _LASTING_WORDS:
                self.popitem()
        stem = word.rstrip(b".,").lower()
        if not (decoded := stem.decode()).isalpha() or " " in (
            normalized := decoded.translate(self.spelling)
        ):
            ids = self.whole(word)
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            # Call the model directly: the tokenizer's preprocessing costs more than splitting the word.
            ids = array(
                self.type_code, [token.id for token in self.model.tokenize(normalized)]
            ).tobytes()
        self[word] = ids
        return ids


def tokenize_into_blocks(
    docs: DataFrame, tokenizer_file: str, eos_id: int, block_tokens: int
) -> tuple[DataFrame, np.dtype]:
    """Tokenize each document, append `eos_id`, and split into blocks of `block_tokens` (the last may be shorter).

    A block has a `start`, a `length`, its document's `doc_tokens`, and its `ids` packed as bytes of the returned dtype,
    the smallest that fits them. `tokenizer_file` is a `tokenizers` JSON file that only the driver needs to read.
    If the tokenizer ignores case and whitespace, results are cached per distinct word.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_dtype = np.min_scalar_type(
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    eos_bytes = np.array([eos_id], id_dtype).tobytes()
    # Workers reuse their copy of a broadcast value across tasks, so the word cache stored in it is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encode" not in worker_state:
            worker_state["encode"] = _build_encoder(
                worker_state["definition"], id_dtype
            )
        for batch in split_batches_by_bytes(batches):
            encoded = [
                worker_state["encode"](text.as_buffer().to_pybytes()) + eos_bytes
                for text in batch["text"]
            ]
            token_counts = np.array([len(ids) for ids in encoded]) // id_dtype.itemsize
            block_counts = -(-token_counts // block_tokens)
            row_indices = np.repeat(np.arange(batch.num_rows), block_counts)
            start = concat_ranges(0, block_counts) * block_tokens
            length = np.minimum(token_counts[row_indices] - start, block_tokens)
            ids = binary_array(
                np.frombuffer(b"".join(encoded), id_dtype), lengths_to_offsets(length)
            )
            columns = [
                *batch.select(DOC_KEY).take(row_indices).columns,
                start,
                length,
                token_counts[row_indices],
                ids,
            ]
            yield pa.record_batch(
                columns, names=[*DOC_KEY, "start", "length", "doc_tokens", "ids"]
            )

    schema = "doc_id long, text_hash long, start long, length long, doc_tokens long, ids binary"
    return select_texts(docs).mapInArrow(tokenize_partition, schema), id_dtype


def _build_encoder(tokenizer_json: str, id_dtype: np.dtype) -> Callable[[bytes], bytes]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = _WordTokenCache(tokenizer, id_dtype)
    return (
        cache.by_word
        if cache.by_word(_VALIDATION_TEXT.encode())
        == cache.whole(_VALIDATION_TEXT.encode())
        else cache.whole
    )
