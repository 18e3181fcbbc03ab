SELECT seq, feed, received_at, line FROM @repeats_marked(feed_lines) WHERE NOT is_repeat
