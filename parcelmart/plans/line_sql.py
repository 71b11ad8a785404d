"""DuckDB statements of what the line, place, payment and repeat-purchase jobs return, for their tests."""

# One row per order: the one landed last, with its delivery outcome.
_ORDERS = """orders AS (
    SELECT *, order_delivered_customer_date AS delivered, order_estimated_delivery_date AS estimated,
           CASE WHEN delivered IS NULL THEN 'not_delivered'
                WHEN delivered <= estimated - INTERVAL 1 DAY THEN 'early'
                WHEN delivered <= estimated THEN 'on_time'
                WHEN delivered < estimated + INTERVAL 4 DAY THEN 'late_1_3_days'
                WHEN delivered < estimated + INTERVAL 8 DAY THEN 'late_4_7_days'
                ELSE 'late_8_plus_days' END AS delivery_status
    FROM market_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _load_id::DECIMAL(38,9) DESC, _id DESC) = 1
)"""
_LINES = """lines AS (
    SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY order_id) = 1
)"""
_PLACES = """points AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation
), places AS (
    SELECT prefix, median(lat) AS latitude, median(lng) AS longitude, count(*) AS point_count FROM points GROUP BY prefix
)"""

FACT_ORDER_ITEMS_SQL = f"""WITH {_ORDERS}, {_LINES}
SELECT l.order_id, order_item_id, product_id, seller_id, customer_id, order_purchase_timestamp AS order_purchase_at,
       delivery_status, order_delivered_carrier_date > shipping_limit_date AS late_shipping, price, freight_value
FROM lines l LEFT JOIN orders USING (order_id)"""

DIM_GEOLOCATION_SQL = f"""WITH {_PLACES}, given AS (
    SELECT geolocation_zip_code_prefix AS prefix, geolocation_state AS state, geolocation_city AS city,
           count(DISTINCT (geolocation_lat, geolocation_lng)) AS n
    FROM geolocation GROUP BY GROUPING SETS ((prefix, state), (prefix, city))
)
SELECT prefix AS geolocation_zip_code_prefix, latitude, longitude, point_count,
       (SELECT state FROM given g WHERE g.prefix = p.prefix AND state IS NOT NULL ORDER BY n DESC, state LIMIT 1) AS geolocation_state,
       (SELECT city FROM given g WHERE g.prefix = p.prefix AND city IS NOT NULL ORDER BY n DESC, city LIMIT 1) AS geolocation_city
FROM places p"""

DELIVERY_BY_DISTANCE_SQL = f"""WITH {_ORDERS}, {_LINES}, {_PLACES}, shipments AS (
    SELECT order_id, seller_id, sum(freight_value) AS freight FROM lines GROUP BY ALL
), measured AS (
    SELECT freight, delivery_status LIKE 'late%' AS late,
           trunc(date_diff('second', order_delivered_carrier_date, delivered) / 3600) / 24 AS days,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km,
           a.prefix IS NOT NULL AND b.prefix IS NOT NULL AS known
    FROM shipments JOIN orders USING (order_id)
    LEFT JOIN sellers s USING (seller_id) LEFT JOIN customers c USING (customer_id)
    LEFT JOIN places a ON a.prefix = s.seller_zip_code_prefix LEFT JOIN places b ON b.prefix = c.customer_zip_code_prefix
)
SELECT CASE WHEN known THEN floor(km / 100)::INT * 100 END AS distance_from_km, count(*) AS shipment_count,
       count_if(late) AS late_count, count_if(late) / count(*) AS late_pct, avg(days) AS avg_transit_days,
       sum(freight)::DOUBLE / count(*) AS avg_freight
FROM measured GROUP BY 1"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {_LINES}, billed AS (
    SELECT order_id, sum(coalesce(price, 0) + freight_value) AS billed_value FROM lines GROUP BY order_id
), paid AS (
    SELECT order_id, sum(payment_value) AS paid_value FROM order_payments GROUP BY order_id
)
SELECT order_id, billed_value, paid_value, coalesce(paid_value, 0) - coalesce(billed_value, 0) AS difference
FROM billed FULL JOIN paid USING (order_id) WHERE billed_value IS DISTINCT FROM paid_value"""

REPEAT_PURCHASE_BY_DELIVERY_SQL = f"""WITH {_ORDERS}, numbered AS (
    SELECT customer_unique_id, order_purchase_timestamp AS purchased, delivery_status,
           count(*) OVER (PARTITION BY customer_unique_id) AS n,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS place
    FROM orders JOIN customers USING (customer_id)
)
SELECT date_trunc('month', purchased)::DATE AS first_order_month, delivery_status, count(*) AS customer_count,
       count_if(n > 1) AS repeat_customer_count, count_if(n > 1) / count(*) AS repeat_pct
FROM numbered WHERE place = 1 GROUP BY 1, 2"""

_SHIPMENTS = """shipments AS (
    SELECT o.*, seller_id, seller_state, customer_state, delivery_status LIKE 'late%' AS late, date_trunc('month', order_purchase_timestamp) AS month,
           trunc(date_diff('second', order_purchase_timestamp, delivered) / 3600) / 24 AS days,
           trunc(date_diff('second', order_purchase_timestamp, estimated) / 3600) / 24 AS promised
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items) JOIN orders o USING (order_id)
    LEFT JOIN sellers USING (seller_id) LEFT JOIN customers USING (customer_id)
)"""

DELIVERY_PROMISE_BY_ROUTE_SQL = f"""WITH {_ORDERS}, {_SHIPMENTS}
SELECT seller_state, customer_state, count(*) AS shipment_count, ceil(quantile_disc(days, 0.95))::INT AS needed_days,
       avg(promised) AS avg_promised_days, count_if(late) / count(*) AS late_pct
FROM shipments WHERE days IS NOT NULL GROUP BY ALL"""

SELLER_LATE_VS_EXPECTED_SQL = f"""WITH {_ORDERS}, {_SHIPMENTS}, peers AS (
    SELECT seller_id, late, avg(late::INT) OVER (PARTITION BY seller_state, customer_state, month) AS share
    FROM shipments WHERE delivered IS NOT NULL AND estimated IS NOT NULL
)
SELECT seller_id, count(*) AS shipment_count, count_if(late) AS late_count, sum(share) AS expected_late_count,
       count_if(late) / nullif(sum(share), 0) AS late_ratio
FROM peers GROUP BY seller_id"""

FULFILMENT_BACKLOG_SQL = f"""WITH {_ORDERS}, days AS (
    SELECT unnest(generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY)) AS day
), open_orders AS (
    SELECT day, estimated < day + INTERVAL 1 DAY AS overdue,
           CASE WHEN order_delivered_carrier_date < day + INTERVAL 1 DAY THEN 'transit'
                WHEN order_approved_at < day + INTERVAL 1 DAY THEN 'seller_handling' ELSE 'approval' END AS stage
    FROM days JOIN orders ON order_purchase_timestamp < day + INTERVAL 1 DAY
    WHERE (delivered IS NULL OR delivered >= day + INTERVAL 1 DAY)
      AND NOT (delivered IS NULL AND coalesce(order_status IN ('delivered', 'canceled', 'unavailable'), false))
)
SELECT day::DATE AS backlog_date, s.stage, count(o.stage) AS order_count, coalesce(count_if(overdue), 0) AS overdue_count
FROM days CROSS JOIN (VALUES ('approval'), ('seller_handling'), ('transit')) s(stage) LEFT JOIN open_orders o USING (day, stage)
GROUP BY 1, 2"""

LATE_EFFECT_ON_REVIEWS_SQL = f"""WITH {_ORDERS}, scores AS (
    SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY order_id HAVING score IS NOT NULL
), firsts AS (
    SELECT order_id, arg_min(product_id, order_item_id) AS product_id FROM order_items GROUP BY order_id
), known AS (
    SELECT delivery_status, score, avg(score) FILTER (delivery_status IN ('early', 'on_time'))
               OVER (PARTITION BY date_trunc('month', order_purchase_timestamp), customer_state, product_category_name) AS other
    FROM orders JOIN scores USING (order_id) LEFT JOIN firsts USING (order_id)
    LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
)
SELECT delivery_status, count(*) AS order_count, count(other) AS matched_count, avg(score) FILTER (other IS NOT NULL) AS avg_review_score,
       avg(other) AS comparable_score, avg(score) FILTER (other IS NOT NULL) - avg(other) AS score_effect
FROM known WHERE delivery_status NOT IN ('early', 'on_time') GROUP BY delivery_status"""

BY_QUERY = {
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
    "dim_geolocation": DIM_GEOLOCATION_SQL,
    "delivery_by_distance": DELIVERY_BY_DISTANCE_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "repeat_purchase_by_delivery": REPEAT_PURCHASE_BY_DELIVERY_SQL,
    "delivery_promise_by_route": DELIVERY_PROMISE_BY_ROUTE_SQL,
    "seller_late_vs_expected": SELLER_LATE_VS_EXPECTED_SQL,
    "fulfilment_backlog": FULFILMENT_BACKLOG_SQL,
    "late_effect_on_reviews": LATE_EFFECT_ON_REVIEWS_SQL,
}
