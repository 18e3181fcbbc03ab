WITH verdicts AS (
    SELECT seq, min(is_false_position) AS is_false FROM fix_labels
    GROUP BY seq HAVING count(DISTINCT is_false_position) = 1
), limits AS (
    SELECT max_knots, unnest([45, 60, 120, 360]) AS max_turn_deg FROM (SELECT unnest([20, 30, 40, 60]) AS max_knots)
), judged AS (
    SELECT *, NOT is_gap_end AND (NOT isnan(speed_kmh) AND speed_kmh > max_knots * 1.852e0
                                  OR abs(bearing_delta_deg) > max_turn_deg) AS is_flagged
    FROM limits LEFT JOIN @annotated(135) ON true LEFT JOIN verdicts USING (seq)
)
SELECT max_knots, max_turn_deg, count(*) FILTER (is_flagged) AS flagged,
       count(*) FILTER (is_flagged AND is_false) AS caught,
       count(*) FILTER (is_flagged AND NOT is_false) AS wrongly_flagged,
       count(*) FILTER (NOT is_flagged AND is_false) AS missed
FROM judged GROUP BY ALL
