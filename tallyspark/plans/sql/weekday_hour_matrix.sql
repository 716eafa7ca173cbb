-- Summed count by weekday (Monday 0) and hour; seven rows, empty cells 0.
SELECT d.weekday,
       coalesce(SUM(CASE WHEN hour(start_time) = 0 THEN coalesce("count", 0) END), 0)::BIGINT AS h0,
       coalesce(SUM(CASE WHEN hour(start_time) = 1 THEN coalesce("count", 0) END), 0)::BIGINT AS h1,
       coalesce(SUM(CASE WHEN hour(start_time) = 2 THEN coalesce("count", 0) END), 0)::BIGINT AS h2,
       coalesce(SUM(CASE WHEN hour(start_time) = 3 THEN coalesce("count", 0) END), 0)::BIGINT AS h3,
       coalesce(SUM(CASE WHEN hour(start_time) = 4 THEN coalesce("count", 0) END), 0)::BIGINT AS h4,
       coalesce(SUM(CASE WHEN hour(start_time) = 5 THEN coalesce("count", 0) END), 0)::BIGINT AS h5,
       coalesce(SUM(CASE WHEN hour(start_time) = 6 THEN coalesce("count", 0) END), 0)::BIGINT AS h6,
       coalesce(SUM(CASE WHEN hour(start_time) = 7 THEN coalesce("count", 0) END), 0)::BIGINT AS h7,
       coalesce(SUM(CASE WHEN hour(start_time) = 8 THEN coalesce("count", 0) END), 0)::BIGINT AS h8,
       coalesce(SUM(CASE WHEN hour(start_time) = 9 THEN coalesce("count", 0) END), 0)::BIGINT AS h9,
       coalesce(SUM(CASE WHEN hour(start_time) = 10 THEN coalesce("count", 0) END), 0)::BIGINT AS h10,
       coalesce(SUM(CASE WHEN hour(start_time) = 11 THEN coalesce("count", 0) END), 0)::BIGINT AS h11,
       coalesce(SUM(CASE WHEN hour(start_time) = 12 THEN coalesce("count", 0) END), 0)::BIGINT AS h12,
       coalesce(SUM(CASE WHEN hour(start_time) = 13 THEN coalesce("count", 0) END), 0)::BIGINT AS h13,
       coalesce(SUM(CASE WHEN hour(start_time) = 14 THEN coalesce("count", 0) END), 0)::BIGINT AS h14,
       coalesce(SUM(CASE WHEN hour(start_time) = 15 THEN coalesce("count", 0) END), 0)::BIGINT AS h15,
       coalesce(SUM(CASE WHEN hour(start_time) = 16 THEN coalesce("count", 0) END), 0)::BIGINT AS h16,
       coalesce(SUM(CASE WHEN hour(start_time) = 17 THEN coalesce("count", 0) END), 0)::BIGINT AS h17,
       coalesce(SUM(CASE WHEN hour(start_time) = 18 THEN coalesce("count", 0) END), 0)::BIGINT AS h18,
       coalesce(SUM(CASE WHEN hour(start_time) = 19 THEN coalesce("count", 0) END), 0)::BIGINT AS h19,
       coalesce(SUM(CASE WHEN hour(start_time) = 20 THEN coalesce("count", 0) END), 0)::BIGINT AS h20,
       coalesce(SUM(CASE WHEN hour(start_time) = 21 THEN coalesce("count", 0) END), 0)::BIGINT AS h21,
       coalesce(SUM(CASE WHEN hour(start_time) = 22 THEN coalesce("count", 0) END), 0)::BIGINT AS h22,
       coalesce(SUM(CASE WHEN hour(start_time) = 23 THEN coalesce("count", 0) END), 0)::BIGINT AS h23
FROM (SELECT range::INT AS weekday FROM range(7)) d
LEFT JOIN (SELECT isodow(start_time) - 1 AS weekday, start_time, "count" FROM traffic_counts
           WHERE start_time IS NOT NULL) t ON t.weekday = d.weekday
GROUP BY d.weekday ORDER BY d.weekday
