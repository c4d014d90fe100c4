CASE $1 // 86400 WHEN 0 THEN '' WHEN 1 THEN '1 day ' ELSE ($1 // 86400) || ' days ' END
    || printf('%02d:%02d:%02d', $1 // 3600 % 24, $1 // 60 % 60, $1 % 60)
