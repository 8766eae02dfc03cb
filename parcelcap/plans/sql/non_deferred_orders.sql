-- uses: order_delivery_dates
-- Orders not deferred to tomorrow (2024-06-04).
SELECT id FROM order_delivery_dates WHERE delivery_date IS DISTINCT FROM '20240604'
