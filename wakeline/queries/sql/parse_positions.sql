SELECT seq, feed, ts, mmsi, latitude, longitude FROM @parsed(feed_lines) WHERE reason IS NULL
