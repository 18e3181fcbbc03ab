WITH timely AS @on_time($1, $2)
SELECT * FROM @annotation(timely, $3)
