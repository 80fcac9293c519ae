"""DuckDB reference queries for the results of ``plans.steps`` that do not require product clusters."""

from tillcast.plans.defaults_sql import (
    IS_LISTED,
    MENU,
    PAST_PURCHASES,
    SHORT_COLUMNS,
    lines,
    rates,
    weight,
)

_TRACE = "order_id, line_no, customer_id, order_date, item_id"
_MENU_LINES = f"(SELECT DISTINCT * FROM lines WHERE order_date IS NOT NULL AND modifier_code = 'N/A' AND {IS_LISTED})"

RAW_LINES = f"SELECT {SHORT_COLUMNS} FROM pos_lines"

TYPED_LINES = f"WITH {lines()} SELECT {_TRACE}, quantity_text, quantity, price_text, unit_price FROM lines"

DISTINCT_LINES = f"""
WITH {lines()} SELECT {_TRACE}, gross_sales, copies FROM (SELECT *, count(*) AS copies FROM lines GROUP BY ALL)
"""

DAYPART_LINES = (
    f"WITH {lines()} SELECT {_TRACE} FROM {_MENU_LINES} WHERE daypart = 'Breakfast'"
)

UNIVERSE_LINES = f"WITH {MENU} SELECT {_TRACE}, sales_rank FROM {_MENU_LINES} JOIN universe USING (item_id)"

KNOWN_CUSTOMERS = f"WITH {PAST_PURCHASES} SELECT DISTINCT customer_id FROM purchases"

DAILY_PURCHASES = f"""
WITH {PAST_PURCHASES}
SELECT customer_id, order_date, count(*) AS line_rows, coalesce(sum(spend), 0)::DOUBLE AS spend
FROM purchases GROUP BY ALL
"""

DECAYED_ORDER_COUNTS = (
    f"WITH {MENU}, {rates('history', weight(), 'DOUBLE')} SELECT * FROM order_totals"
)
