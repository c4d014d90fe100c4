CASE WHEN $1 = last_day($1) THEN last_day($1 - INTERVAL $2 MONTH)
    ELSE ($1 - INTERVAL $2 MONTH)::DATE
END
