SELECT * FROM @fixes_of_lines(feed_lines)
