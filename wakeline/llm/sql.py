"""Reference DuckDB queries that define the expected output of some built-in reports. Not designed to scale."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION SELECT true, item_id, text FROM benchmark
    )
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
        string_agg(word, ' ') OVER (reading ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words WINDOW reading AS (PARTITION BY is_item, id ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), matches AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
    coalesce(max(containment), 0) AS containment, coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""

REPEATED_SUBSTRINGS = """
WITH bytes AS (
    SELECT doc_id, unnest(range(len(digits))) AS place, unnest(digits) AS byte
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents)
), passages AS (
    SELECT *, string_agg(byte, '') OVER (reading ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM bytes WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), starts AS (
    SELECT *, length(passage) = 100 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM passages
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""
