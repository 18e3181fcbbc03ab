WITH file_lines AS (SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS seq FROM @text_scan)
SELECT * FROM @fixes_of_lines(file_lines)
