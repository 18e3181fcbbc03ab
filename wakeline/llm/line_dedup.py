"""Remove blocks of lines that the corpus repeats, such as menus, footers and quoted passages.

A text is cut into chunks of lines where a rolling hash of its line hashes has a local minimum. A cut depends only
on the few lines around it, so a passage is cut alike wherever it stands. Only built-in functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import DOC_KEY, let, materialize, select_texts

_WHITE_SPACE = " \t\n\v\f\r"


def remove_repeated_chunks(
    docs: DataFrame, hash_lines: int = 2, min_lines: int = 2
) -> DataFrame:
    """`docs` with repeated chunks taken out of `text`, and with the counts `n_chunks` and `n_removed_chunks`.

    Of all chunks with the same bytes and at least two lines that are not blank, the first one in the document
    with the smallest id stays. Repeated rows are one document and do not remove each other's chunks. A null text
    becomes empty, as does a text that loses every chunk. Further columns are passed on, unless they are named like
    the counts; other odd input is treated as `wakeline.llm` describes.
    """
    chunks = line_chunks(F.col("text"), hash_lines, min_lines)
    placed = (
        select_texts(docs)
        .select(*DOC_KEY, F.posexplode(chunks).alias("place", "chunk"))
        .where(_is_multiline_chunk(F.col("chunk")))
    )
    # The hash makes sorting fast, and the bytes decide. A task sends on each different chunk only once.
    same_bytes = placed.groupBy(F.xxhash64("chunk"), "chunk")
    originals = same_bytes.agg(
        F.min(F.struct(*DOC_KEY, "place")).alias("first")
    ).select("first.*")
    per_document = materialize(
        originals.groupBy(*DOC_KEY).agg(F.collect_list("place").alias("originals"))
    )

    def rebuilt(chunks: Column) -> Column:
        too_short = F.array_compact(
            F.transform(
                chunks, lambda chunk, place: F.when(~_is_multiline_chunk(chunk), place)
            )
        )
        return let(
            F.sort_array(F.concat(F.coalesce("originals", F.array()), too_short)),
            lambda places: F.struct(
                F.array_join(
                    F.transform(places, lambda place: chunks[place]), "\n"
                ).alias("text"),
                F.size(chunks).cast("long").alias("n_chunks"),
                (F.size(chunks) - F.size(places))
                .cast("long")
                .alias("n_removed_chunks"),
            ),
        )

    joined = select_texts(docs, F.struct("*").dropFields("text").alias("row")).join(
        per_document, DOC_KEY, "left"
    )
    # Filters are not pushed through an outer generator, so a later one does not rebuild each text again.
    cleaned = joined.select("row", F.inline_outer(F.array(let(chunks, rebuilt))))
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        name: F.col(name) for name in cleaned.columns[1:]
    }
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def line_chunks(text: Column, hash_lines: int = 2, min_lines: int = 2) -> Column:
    """The chunks of a text, which give it back when joined by line feeds.

    A chunk ends with a line whose rolling hash, over the last `hash_lines` lines, is the smallest of all that are
    under `min_lines` away. So every chunk has `min_lines` lines or more, unless the whole text has fewer.
    """

    def rolling(hashes: Column) -> Column:
        def at(line: Column) -> Column:
            recent = (
                F.coalesce(F.get(hashes, line - back), F.lit(0))
                for back in range(hash_lines)
            )
            return reduce(
                Column.bitwiseXOR,
                (F.shiftleft(value, back) for back, value in enumerate(recent)),
            )

        return F.transform(hashes, lambda _, line: at(line))

    def last_lines(hashes: Column) -> Column:
        def ends_chunk(value: Column, line: Column) -> Column:
            ends = line.between(min_lines - 1, F.size(hashes) - min_lines - 1)
            for away in range(1, min_lines):
                ends &= (value < F.get(hashes, line - away)) & (
                    value <= F.get(hashes, line + away)
                )
            return ends | (line == F.size(hashes) - 1)

        return F.array_compact(
            F.transform(
                hashes, lambda value, line: F.when(ends_chunk(value, line), line)
            )
        )

    def cut(lines: Column) -> Column:
        def chunk(first: Column, last: Column) -> Column:
            return F.array_join(
                F.transform(F.sequence(first, last), lambda line: lines[line]), "\n"
            )

        return let(
            let(
                let(F.transform(lines, lambda line: F.xxhash64(line)), rolling),
                last_lines,
            ),
            lambda ends: F.transform(
                ends,
                lambda end, n: chunk(F.coalesce(F.get(ends, n - 1) + 1, F.lit(0)), end),
            ),
        )

    return let(F.split(text, "\n"), cut)


def _is_multiline_chunk(chunk: Column) -> Column:
    """Whether two or more lines are not blank."""
    return F.trim(chunk, F.lit(_WHITE_SPACE)).contains("\n")
