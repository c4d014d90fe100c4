CASE WHEN total > 0 AND cumulative > 0 THEN CASE
    WHEN cumulative * 10 <= total * 7 THEN 'A'
    WHEN cumulative * 10 <= total * 9 THEN 'B'
    WHEN cumulative <= total THEN 'C'
END END
