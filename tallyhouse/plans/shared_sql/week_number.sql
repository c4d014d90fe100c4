1 + len([d FOR d IN generate_series($2 + 1, $1, INTERVAL 1 DAY) IF dayofweek(d) = 0])
