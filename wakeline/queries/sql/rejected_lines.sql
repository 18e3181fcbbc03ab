SELECT seq, feed, line, reason FROM @parsed(feed_lines) WHERE reason IS NOT NULL
