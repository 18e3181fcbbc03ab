WITH arrivals AS (
    SELECT feed, lag(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS down_at, received_at AS up_at
    FROM position_fixes
), heard AS (
    SELECT s.feed, down_at, up_at, mmsi
    FROM arrivals s JOIN position_fixes f
      ON f.feed = s.feed AND received_at BETWEEN down_at - INTERVAL 2 MINUTE AND up_at + INTERVAL 2 MINUTE
    WHERE up_at > down_at + INTERVAL 2 MINUTE AND mmsi IS NOT NULL
    GROUP BY ALL
    HAVING min(received_at) <= down_at AND max(received_at) >= up_at
)
SELECT feed, down_at, up_at, @micros(down_at, up_at) // 1000000 AS silence_s, count(*) AS vessels
FROM heard GROUP BY ALL HAVING count(*) >= 2
