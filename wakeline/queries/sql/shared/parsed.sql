WITH line_fields AS (
    SELECT *, list_transform(string_split(line, ','),
                             lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) AS fields
    FROM $1
), line_numbers AS (
    SELECT *, try_cast(trunc(@number(fields[1])) AS BIGINT) AS whole_time, fields[2] AS mmsi,
           @number(fields[3]) AS latitude, @number(fields[4]) AS longitude
    FROM line_fields
), line_times AS (
    SELECT *, length(whole_time::VARCHAR) <> 10 AS in_milliseconds,
           CASE WHEN length(whole_time::VARCHAR) = 10 THEN make_timestamptz(whole_time * 1000000)
                WHEN whole_time BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamptz(whole_time * 1000) END AS ts
    FROM line_numbers
)
SELECT * EXCLUDE (fields, whole_time),
       CASE WHEN line IS NULL THEN 'missing'
            WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
            WHEN len(fields) < 4 THEN 'too_few_fields'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_position' END AS reason
FROM line_times
