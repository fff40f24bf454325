adds AS (
    SELECT DISTINCT add_id, cart_id, product_id, make_timestamp(epoch_us(added_at)) AS added_at
    FROM cart_adds
)
