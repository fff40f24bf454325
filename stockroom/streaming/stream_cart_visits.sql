WITH {{distinct_adds}},
marked AS (
    SELECT *, added_at - lag(added_at) OVER (PARTITION BY cart_id ORDER BY added_at) AS silence FROM adds
),
placed AS (
    SELECT *, max(CASE WHEN silence IS NULL OR silence > INTERVAL 30 MINUTE THEN added_at END)
                  OVER (PARTITION BY cart_id ORDER BY added_at) AS started_at
    FROM marked
)
SELECT cart_id, started_at, max(added_at) AS ended_at, count(*) AS adds, count(DISTINCT product_id) AS products
FROM placed
GROUP BY ALL
