SELECT episode_number, count(*) AS events, avg(label_next_episode) AS observed_rate,
       avg(CASE WHEN engagement_level IS NOT NULL THEN
             least(greatest(
               (CASE episode_number WHEN 1 THEN 0.80 WHEN 2 THEN 0.72 WHEN 3 THEN 0.65 WHEN 4 THEN 0.60
                                    WHEN 5 THEN 0.55 WHEN 6 THEN 0.50 WHEN 7 THEN 0.47 WHEN 8 THEN 0.44
                                    ELSE 0.40 END)::DOUBLE * (0.6 + 0.8 * engagement_level), 0.01), 0.99)
           END) AS expected_rate
FROM watch_events
WHERE episode_number IS NOT NULL
GROUP BY episode_number
