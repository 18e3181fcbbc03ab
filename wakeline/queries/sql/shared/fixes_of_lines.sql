WITH marked_lines AS @repeats_marked($1)
SELECT * FROM @parsed(marked_lines) WHERE NOT is_repeat AND reason IS NULL
