-- Every version of a timetable row that a nightly run at 03:10 UTC saw.
WITH items AS (SELECT DISTINCT * FROM item_timetable),
runs AS (
    SELECT CAST(unnest(generate_series(
        (SELECT CAST(min(timestamp_created) AS DATE) FROM items), DATE '2024-06-03', INTERVAL 1 DAY)) AS DATE) AS run
),
seen AS (
    SELECT shipping_item_id, run, timestamp_created,
           CASE WHEN timestamp_boxassigned <= run + INTERVAL 190 MINUTE THEN timestamp_boxassigned END AS timestamp_boxassigned,
           CASE WHEN timestamp_outfordelivery <= run + INTERVAL 190 MINUTE THEN timestamp_outfordelivery END AS timestamp_outfordelivery,
           CASE WHEN timestamp_delivery_complete <= run + INTERVAL 190 MINUTE THEN timestamp_delivery_complete END AS timestamp_delivery_complete,
           CASE WHEN timestamp_delivery_incomplete <= run + INTERVAL 190 MINUTE THEN timestamp_delivery_incomplete END AS timestamp_delivery_incomplete
    FROM items JOIN runs ON timestamp_created <= run + INTERVAL 190 MINUTE
),
changes AS (
    SELECT *, row(timestamp_boxassigned, timestamp_outfordelivery, timestamp_delivery_complete, timestamp_delivery_incomplete)
              IS DISTINCT FROM lag(row(timestamp_boxassigned, timestamp_outfordelivery, timestamp_delivery_complete, timestamp_delivery_incomplete)) OVER item
              OR lag(run) OVER item IS NULL AS new
    FROM seen WINDOW item AS (PARTITION BY shipping_item_id ORDER BY run)
)
SELECT shipping_item_id, run AS valid_from, lead(run) OVER (PARTITION BY shipping_item_id ORDER BY run) AS valid_to,
       timestamp_created, timestamp_boxassigned, timestamp_outfordelivery, timestamp_delivery_complete, timestamp_delivery_incomplete
FROM changes WHERE new
