CASE WHEN $1 >= 0 AND $1 // 10000 < 24 AND $1 // 100 % 100 < 60 AND $1 % 100 < 60
    THEN printf('%02d:%02d:%02d', $1 // 10000, $1 // 100 % 100, $1 % 100)
END
