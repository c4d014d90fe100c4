WITH coded AS (
    SELECT *, freq_interval AS i, freq_recurrence_factor AS r,
        ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday',
            'Day', 'Weekday', 'Weekend'] AS words
    FROM agent_schedules
)
SELECT schedule_id,
    CASE
        WHEN freq_type IN (8, 32) AND r = 0 THEN NULL
        WHEN freq_type = 4 THEN if(i = 1, 'Daily', format('Every {} days', i))
        WHEN freq_type = 8 AND i & 127 > 0 THEN
            array_to_string([words[n + 1] FOR n IN range(7) IF i & (1 << n) > 0], ', ')
            || if(r = 1, '; weekly', format('; every {} weeks', r))
        WHEN freq_type = 16 THEN format('On day {} of every {}month', i,
            if(r BETWEEN 1 AND 3, ['', 'second ', 'third '][r], r || 'th '))
        WHEN freq_type = 32 AND i BETWEEN 1 AND 10 THEN
            MAP {1: 'First', 2: 'Second', 4: 'Third', 8: 'Fourth', 16: 'Last'}[freq_relative_interval]
            || ' ' || words[i] || if(r = 1, '; monthly', format('; every {} months', r))
        ELSE MAP {1: 'Once', 64: 'StartUp', 128: 'Idle'}[freq_type]
    END AS frequency,
    coalesce('Every ' || freq_subday_interval || ' '
        || MAP {2: 'seconds', 4: 'minutes', 8: 'hours'}[freq_subday_type], 'Once') AS sub_frequency
FROM coded
