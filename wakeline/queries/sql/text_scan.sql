WITH split AS (
    SELECT file_path, feed, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\n|\r') AS parts
    FROM landed_files
), numbered AS (
    SELECT file_path, generate_subscripts(parts, 1) AS line_no, feed, unnest(parts) AS line, len(parts) AS last_no
    FROM split
)
SELECT file_path, line_no, feed, line FROM numbered WHERE line_no < last_no OR line <> ''
