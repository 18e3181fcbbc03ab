12734000e0 * asin(least(1, sqrt(abs(
    pow(sin((radians($3) - radians($1)) / 2), 2)
    + cos(radians($3)) * cos(radians($1)) * pow(sin((radians($4) - radians($2)) / 2), 2)))))
