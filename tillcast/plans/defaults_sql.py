"""Shared DuckDB SQL fragments, mostly common table expressions (CTEs) over the input tables."""

from tillcast.sources.schemas import LINE_COLUMNS, SHORT_NAMES

RUN_DATE = "DATE '2022-09-30'"
SHORT_COLUMNS = ", ".join(
    f"{name} AS {SHORT_NAMES.get(name, name)}" for name in LINE_COLUMNS
)
IS_LISTED = (
    "coalesce(item_id IN (SELECT child_product_code FROM product_traits), false)"
)


def number(column: str) -> str:
    """Build an expression that parses a string column as a finite double, or null if it is invalid."""
    return (
        rf"CASE WHEN regexp_full_match({column}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') "
        f"AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"
    )


def weight(as_of: str = RUN_DATE, base: str = "1.05") -> str:
    """Build an expression for a line's time-decay weight."""
    return f"pow(({base})::DOUBLE, -({as_of} - order_date) / 30.436875::DOUBLE)"


def lines(source: str = "pos_lines") -> str:
    """Build the ``lines`` CTE: ``source`` with short column aliases and parsed quantity and unit price."""
    return f"""lines AS (
    SELECT {SHORT_COLUMNS}, {number("actqtysold")} AS quantity, {number("actprodprice")} AS unit_price FROM {source}
)"""


def purchases(condition: str = "true", source: str = "pos_lines") -> str:
    """Build the ``purchases`` CTE filtered by ``condition``, and the derived ``rfm``, ``gaps`` and ``rhythms`` CTEs."""
    return f"""{lines(source)},
purchases AS (
    SELECT *, (quantity * unit_price)::DECIMAL(28, 8) AS spend FROM lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL AND {condition}
),
rfm AS (
    SELECT customer_id, max(order_date) AS last_date, (max(max(order_date)) OVER () - max(order_date))::INT AS recency,
           count(*) AS frequency, round(coalesce(sum(spend), 0), 4)::DOUBLE AS revenue
    FROM purchases GROUP BY customer_id
),
gaps AS (
    SELECT customer_id, order_date, lag(order_date) OVER days AS previous_date,
           (order_date - lag(order_date, 1) OVER days)::INT AS day_diff,
           (order_date - lag(order_date, 2) OVER days)::INT AS day_diff2,
           (order_date - lag(order_date, 3) OVER days)::INT AS day_diff3
    FROM (SELECT DISTINCT customer_id, order_date FROM purchases)
    WINDOW days AS (PARTITION BY customer_id ORDER BY order_date)
),
rhythms AS (
    SELECT customer_id, count(*)::INT AS purchase_days, max(order_date) AS last_date,
           arg_max(day_diff, order_date) AS day_diff, arg_max(day_diff2, order_date) AS day_diff2,
           arg_max(day_diff3, order_date) AS day_diff3,
           avg(day_diff) AS day_diff_mean, stddev_samp(day_diff) AS day_diff_std
    FROM gaps GROUP BY customer_id HAVING count(*) >= 4
)"""


def timing_class(days: str) -> str:
    """Build an expression that buckets a day count into a timing class. Null maps to class 0."""
    return f"CASE WHEN {days} <= 20 THEN 2 WHEN {days} <= 50 THEN 1 ELSE 0 END"


def rates(
    source: str,
    line_weight: str = "1",
    total_type: str = "BIGINT",
    by: str = "customer_id",
) -> str:
    """Build the ``order_totals``, ``item_totals`` and ``rates`` CTEs for all items in ``source``."""
    return f"""weighted AS (SELECT *, {line_weight} AS weight FROM {source} WHERE customer_id IS NOT NULL),
order_totals AS (
    SELECT {by}, sum(weight)::{total_type} AS orders
    FROM (SELECT {by}, order_id, max(weight) AS weight FROM weighted GROUP BY ALL) GROUP BY ALL
),
item_totals AS (
    SELECT {by}, item_id, sum(weight)::{total_type} AS inclusions
    FROM (SELECT {by}, order_id, item_id, max(weight) AS weight FROM weighted GROUP BY ALL) GROUP BY ALL
),
rates AS (
    SELECT {by}, item_id, orders, inclusions, inclusions / orders AS rate
    FROM item_totals JOIN order_totals USING ({by})
)"""


PAST_PURCHASES = purchases(f"order_date <= {RUN_DATE}")

LABELS = f"""{purchases()},
bounds AS (
    SELECT customer_id, max(order_date) FILTER (order_date <= {RUN_DATE}) AS last_date,
           min(order_date) FILTER (order_date > {RUN_DATE}) AS next_date
    FROM purchases GROUP BY customer_id
),
labels AS (
    SELECT *, coalesce(next_date - last_date, 999)::INT AS next_purchase_days,
           {timing_class("next_date - last_date")} AS label
    FROM bounds WHERE last_date IS NOT NULL
)"""

MENU = f"""{lines()},
menu_lines AS (SELECT DISTINCT * FROM lines WHERE order_date IS NOT NULL AND modifier_code = 'N/A' AND {IS_LISTED}),
history AS (SELECT * FROM menu_lines WHERE order_date <= {RUN_DATE}),
item_sales AS (
    SELECT item_id, coalesce(sum(gross_sales), 0)::DECIMAL(20, 2) AS gross_sales, count(*) AS line_rows
    FROM history GROUP BY item_id
),
ranked_sales AS (SELECT *, (row_number() OVER (ORDER BY gross_sales DESC, item_id))::INT AS sales_rank FROM item_sales),
universe AS (SELECT * FROM ranked_sales WHERE sales_rank <= 125)"""

LATER_ORDERS = f"""{MENU},
future_orders AS (
    SELECT customer_id, order_id, min(order_date) AS order_date, list_sort(list(DISTINCT item_id)) AS items
    FROM menu_lines SEMI JOIN universe USING (item_id)
    WHERE order_date > {RUN_DATE} AND customer_id IS NOT NULL GROUP BY customer_id, order_id
),
next_orders AS (
    SELECT * FROM future_orders QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
)"""

FAVOURITES = f"""{rates("history")},
favourites AS (
    SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY inclusions DESC, item_id))::INT AS rank
    FROM rates SEMI JOIN universe USING (item_id)
)"""

MERGED = f"""winners AS (
    SELECT * FROM pos_feed
    QUALIFY row_number() OVER (PARTITION BY dw_gc_header, lineitem_sequence ORDER BY sent_at DESC, delivery_id DESC) = 1
),
merged AS (
    SELECT {", ".join(LINE_COLUMNS)} FROM pos_lines ANTI JOIN winners USING (dw_gc_header, lineitem_sequence)
    UNION ALL BY NAME SELECT * FROM winners
)"""
