SELECT * FROM @annotation(@usable_fixes, $1)
