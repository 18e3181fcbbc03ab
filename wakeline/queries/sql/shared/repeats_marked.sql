SELECT *, row_number() OVER feed_order > 1 AND line IS NOT DISTINCT FROM lag(line) OVER feed_order AS is_repeat
FROM $1
WINDOW feed_order AS (PARTITION BY feed ORDER BY seq)
