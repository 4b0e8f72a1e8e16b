SELECT behavior, count(*) AS records FROM play_records GROUP BY behavior
