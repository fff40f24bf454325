WITH {{versions}},
cut_offs (as_of) AS (VALUES (TIMESTAMP '2026-02-01'), (TIMESTAMP '2026-03-01'), (TIMESTAMP '2026-04-01'))
SELECT * FROM cut_offs JOIN versions ON updated_at < as_of
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY as_of, inventory_id)
