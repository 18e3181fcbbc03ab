CASE WHEN $1 > 180 THEN $1 - 360 WHEN $1 < -180 THEN $1 + 360 ELSE $1 END
