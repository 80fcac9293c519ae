"""DuckDB batch reference queries for the final tables of ``plans.live`` that do not require a model."""

from tillcast.plans.defaults_sql import (
    FAVOURITES,
    IS_LISTED,
    LATER_ORDERS,
    MENU,
    MERGED,
    SHORT_COLUMNS,
    lines,
    number,
    purchases,
    rates,
    weight,
)

_DELIVERIES = f"""deliveries AS (
    SELECT DISTINCT delivery_id, sent_at::DATE AS sent_date, {SHORT_COLUMNS},
           {number("actqtysold")} AS quantity, {number("actprodprice")} AS unit_price
    FROM pos_feed
)"""

STREAM_INGEST_FEED = f"""
WITH {_DELIVERIES}
SELECT delivery_id, order_id, line_no, customer_id, order_date, item_id, modifier_code,
       quantity, unit_price, gross_sales,
       CASE WHEN order_date IS NULL THEN 'quarantined' ELSE 'stored' END AS outcome
FROM deliveries
"""

STREAM_FEED_HEALTH = f"""
WITH {_DELIVERIES}
SELECT sent_date, count(*) AS deliveries, count(*) FILTER (sent_date - order_date > 1) AS late_lines,
       count(*) - count(order_date) AS undated, max(sent_date - order_date)::INT AS max_days_late,
       count(*) - count(quantity) AS bad_quantity, count(*) FILTER (NOT {IS_LISTED}) AS unlisted_item
FROM deliveries GROUP BY sent_date
"""

STREAM_PRODUCT_UNIVERSE = f"""
WITH {MERGED},
sales AS (
    SELECT item_id, coalesce(sum(gross_sales), 0)::DECIMAL(20, 2) AS gross_sales, count(*) AS line_rows
    FROM (SELECT {SHORT_COLUMNS} FROM winners)
    WHERE order_date IS NOT NULL AND modifier_code = 'N/A' AND {IS_LISTED} GROUP BY item_id
)
SELECT *, (row_number() OVER (ORDER BY gross_sales DESC, item_id))::INT AS sales_rank
FROM sales QUALIFY sales_rank <= 125
"""

STREAM_CUSTOMER_RFM = f"WITH {purchases()} SELECT * FROM rfm"

STREAM_GAP_FEATURES = f"WITH {purchases()} SELECT * FROM rhythms"

STREAM_INCLUSION_RATES = f"WITH {MENU}, {rates('menu_lines')} SELECT * FROM rates"

STREAM_DECAYED_RATES = f"""
WITH {MERGED}, {lines("merged")},
menu_lines AS (SELECT * FROM lines WHERE order_date IS NOT NULL AND modifier_code = 'N/A' AND {IS_LISTED}),
{rates("menu_lines", weight("DATE '2023-01-31'"), "DOUBLE")}
SELECT * FROM rates
"""

STREAM_NEXT_ORDER_HITS = f"""
WITH {LATER_ORDERS}, {FAVOURITES}
SELECT customer_id, order_id, order_date, min(rank) FILTER (list_contains(items, item_id)) AS first_hit_rank
FROM next_orders JOIN favourites USING (customer_id) WHERE rank <= 10 GROUP BY ALL
"""
