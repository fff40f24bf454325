WITH {{distinct_adds}}
SELECT time_bucket(INTERVAL 15 MINUTE, added_at) - to_minutes(15 * back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS adds, count(*) - count(_id) AS unlisted_adds,
       coalesce(sum(price), 0)::DECIMAL(38, 2) AS added_value
FROM adds LEFT JOIN products ON _id = product_id, range(4) AS slides (back)
GROUP BY 1
