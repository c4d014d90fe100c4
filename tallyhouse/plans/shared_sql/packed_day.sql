CASE WHEN $1 BETWEEN 17530101 AND 99991231 THEN try_cast(
    printf('%04d-%02d-%02d', $1 // 10000, $1 // 100 % 100, $1 % 100) AS DATE
) END
