SELECT seq, feed, line FROM @repeats_marked(feed_lines) WHERE NOT is_repeat
