SELECT feed, count(*) AS fixes, count(*) FILTER (ts < f.newest_ts) AS out_of_order,
       coalesce(max(@micros(ts, f.newest_ts) // 1000) FILTER (ts < f.newest_ts), 0) AS max_lag_ms,
       max(ts) AS newest_ts, max(max(ts)) OVER () - INTERVAL 1 MILLISECOND AS watermark_ts
FROM @with_newest_time(@usable_fixes) f
GROUP BY feed
