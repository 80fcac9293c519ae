"""DuckDB reference queries for ``plans.intake``."""

from tillcast.plans.defaults_sql import (
    IS_LISTED,
    MENU,
    MERGED,
    RUN_DATE,
    SHORT_COLUMNS,
    lines,
    number,
    purchases,
    rates,
    weight,
)
from tillcast.sources.schemas import TRAITS

_PERIOD = (
    f"CASE WHEN order_date <= {RUN_DATE} THEN 'history' ELSE 'future' END AS period"
)
_MONTH_END = "DATE '2022-10-31'"

INGEST_POS_LINES = f"""
WITH {lines()}, stored AS (SELECT *, count(*) AS copies FROM lines GROUP BY ALL)
SELECT order_date AS business_date, sum(copies)::BIGINT AS raw_rows, count(*) AS stored_rows,
       count(*) - count(quantity) AS null_quantities, count(*) - count(unit_price) AS null_prices,
       coalesce(sum(gross_sales), 0)::DECIMAL(20, 2) AS gross_sales
FROM stored GROUP BY order_date
"""

LOAD_PRODUCT_TRAITS = f"""
SELECT child_product_code AS item_id, {", ".join(f"max(coalesce({trait}, 0)) AS {trait}" for trait in TRAITS)},
       count(*) AS sheet_rows, bool_or({" OR ".join(f"{trait} IS NULL" for trait in TRAITS)}) AS has_blank,
       count(DISTINCT [{", ".join(f"coalesce({trait}, 0)" for trait in TRAITS)}]) > 1 AS has_conflict
FROM product_traits WHERE child_product_code IS NOT NULL GROUP BY child_product_code
"""

PURCHASE_LINES = f"WITH {purchases()} SELECT customer_id, order_date, quantity, unit_price, {_PERIOD} FROM purchases"

WEIGHTED_MENU_LINES = f"""
WITH {MENU}
SELECT customer_id, order_id, order_date, daypart, item_id, gross_sales, {weight()} AS weight, {_PERIOD} FROM menu_lines
"""

LINE_QUALITY_REPORT = f"""
WITH {lines()}
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS raw_rows,
       count(*) - count(DISTINCT lines) AS repeated_rows, count(*) - count(customer_id) AS no_customer,
       count(*) - count(quantity) AS bad_quantity, count(*) - count(unit_price) AS bad_price,
       count(*) - count(modifier_code) AS null_modifier, count(*) FILTER (modifier_code <> 'N/A') AS modifier_rows,
       count(*) FILTER (NOT {IS_LISTED}) AS unlisted_item
FROM lines GROUP BY month
"""

ORDER_CONFLICTS = f"""
WITH {lines()},
variants AS (SELECT *, count(*) OVER (PARTITION BY order_id, line_no) AS versions FROM (SELECT DISTINCT * FROM lines))
SELECT order_id, count(*) AS line_rows, count(DISTINCT customer_id) AS customers, count(DISTINCT order_date) AS dates,
       count(DISTINCT line_no) FILTER (versions > 1) AS clashing_positions, min(order_date) AS first_date
FROM variants GROUP BY order_id HAVING customers > 1 OR dates > 1 OR clashing_positions > 0
"""

ITEMS_WITHOUT_TRAITS = f"""
WITH {lines()},
sales AS (
    SELECT item_id, coalesce(sum(gross_sales), 0)::DECIMAL(20, 2) AS gross_sales, count(*) AS line_rows,
           count(DISTINCT customer_id) AS customers, max(order_date) AS last_date
    FROM (SELECT DISTINCT * FROM lines)
    WHERE order_date <= {RUN_DATE} AND modifier_code = 'N/A' AND item_id IS NOT NULL GROUP BY item_id
),
ranked AS (SELECT *, (row_number() OVER (ORDER BY gross_sales DESC, item_id))::INT AS sales_rank FROM sales)
SELECT * FROM ranked WHERE NOT {IS_LISTED}
"""

MERGE_FEED_LINES = f"""
WITH {MERGED}
SELECT order_id, line_no, customer_id, order_date, item_id, quantity_text, gross_sales, delivery_id
FROM (SELECT {SHORT_COLUMNS}, delivery_id FROM merged)
"""

REFRESH_CUSTOMER_RFM = f"""
WITH {MERGED}, {purchases(source="merged")},
known AS (
    SELECT DISTINCT token_primary_account_identifier AS customer_id FROM pos_lines
    WHERE business_date IS NOT NULL AND {number("actqtysold")} IS NOT NULL
)
SELECT rfm.*, known.customer_id IS NULL AS is_new FROM rfm LEFT JOIN known ON rfm.customer_id = known.customer_id
"""

REFRESH_ITEM_SALES = f"""
WITH {MERGED},
sales AS (
    SELECT item_id, order_date, daypart, coalesce(sum(gross_sales), 0)::DECIMAL(20, 2) AS gross_sales,
           count(*) AS line_rows
    FROM (SELECT DISTINCT {SHORT_COLUMNS} FROM merged)
    WHERE order_date IS NOT NULL AND modifier_code = 'N/A' AND item_id IS NOT NULL GROUP BY ALL
),
history AS (SELECT * FROM sales WHERE order_date <= DATE '2023-01-31' AND {IS_LISTED}),
overall AS (
    SELECT item_id, (row_number() OVER (ORDER BY sum(gross_sales) DESC, item_id))::INT AS sales_rank
    FROM history GROUP BY item_id QUALIFY sales_rank <= 125
),
by_daypart AS (
    SELECT daypart, item_id,
           (row_number() OVER (PARTITION BY daypart ORDER BY sum(gross_sales) DESC, item_id))::INT AS daypart_rank
    FROM history GROUP BY daypart, item_id QUALIFY daypart_rank <= 125
)
SELECT sales.*, sales_rank, daypart_rank
FROM sales LEFT JOIN overall USING (item_id) LEFT JOIN by_daypart USING (daypart, item_id)
"""

ADVANCE_DECAYED_RATES = f"""
WITH {MENU}, so_far AS (SELECT * FROM menu_lines WHERE order_date <= {_MONTH_END}),
{rates("so_far", weight(_MONTH_END), "DOUBLE")}
SELECT * FROM rates
"""
