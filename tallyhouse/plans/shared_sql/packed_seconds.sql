CASE WHEN $1 >= 0 THEN $1::BIGINT // 10000 * 3600 + $1 // 100 % 100 * 60 + $1 % 100 END
