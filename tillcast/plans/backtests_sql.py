"""DuckDB reference queries for the ``plans.backtests`` results that do not require a fitted recommender."""

from tillcast.plans.defaults_sql import (
    FAVOURITES,
    LATER_ORDERS,
    MENU,
    RUN_DATE,
    rates,
    weight,
)


def _hit_rates_sql(variant_col: str, values: str) -> str:
    """Build SQL for the hit rates of ``baskets`` (variant, customer, item, rank) for each variant in ``values``."""
    return f"""
first_hits AS (
    SELECT {variant_col}, customer_id, min(rank) FILTER (list_contains(items, item_id)) AS first_hit
    FROM baskets JOIN next_orders USING (customer_id) GROUP BY ALL
),
cells AS (SELECT {variant_col}, unnest(range(1, 11))::INT AS basket_size FROM (SELECT unnest({values}) AS {variant_col}))
SELECT {variant_col}, basket_size, count(customer_id) AS customers, count(*) FILTER (first_hit <= basket_size) AS successes,
       successes / nullif(customers, 0) AS hit_rate
FROM cells LEFT JOIN first_hits USING ({variant_col}) GROUP BY {variant_col}, basket_size
"""


FUTURE_ORDER_BASKETS = (
    f"WITH {LATER_ORDERS} SELECT *, len(items)::INT AS item_count FROM future_orders"
)

NEXT_ORDERS = f"""
WITH {LATER_ORDERS},
known AS (SELECT customer_id FROM history SEMI JOIN universe USING (item_id) WHERE customer_id IS NOT NULL)
SELECT *, customer_id IN (SELECT customer_id FROM known) AS has_history FROM next_orders
"""

BASELINE_HIT_RATES = f"""
WITH {LATER_ORDERS}, {FAVOURITES},
offers AS (
    SELECT customer_id, unnest((SELECT list(item_id) FROM universe WHERE sales_rank <= 10)) AS item_id
    FROM (SELECT DISTINCT customer_id FROM favourites)
),
baskets AS (
    SELECT 'favourites' AS strategy, customer_id, item_id, rank FROM favourites
    UNION ALL SELECT 'best_sellers', customer_id, item_id, sales_rank FROM offers JOIN universe USING (item_id)
),
{_hit_rates_sql("strategy", "['favourites', 'best_sellers']")}
"""

DECAY_SWEEP = f"""
WITH {LATER_ORDERS},
swept AS (SELECT *, unnest([0, 2, 5, 10, 20]) AS decay_percent FROM history),
{rates("swept", weight(base="1 + decay_percent / 100"), "DOUBLE", by="decay_percent, customer_id")},
baskets AS (
    SELECT *, row_number() OVER (PARTITION BY decay_percent, customer_id ORDER BY round(rate, 9) DESC, item_id) AS rank
    FROM rates SEMI JOIN universe USING (item_id)
),
{_hit_rates_sql("decay_percent", "[0, 2, 5, 10, 20]")}
"""

DAYPART_BACKTEST = f"""
WITH {MENU},
bought AS (SELECT * FROM menu_lines SEMI JOIN universe USING (item_id) WHERE customer_id IS NOT NULL),
own AS (
    SELECT daypart, customer_id, item_id,
           row_number() OVER (PARTITION BY daypart, customer_id ORDER BY count(DISTINCT order_id) DESC, item_id) AS rank
    FROM bought WHERE order_date <= {RUN_DATE} GROUP BY daypart, customer_id, item_id
),
all_day AS (
    SELECT customer_id, item_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT order_id) DESC, item_id) AS rank
    FROM bought WHERE order_date <= {RUN_DATE} GROUP BY customer_id, item_id
),
first_orders AS (
    SELECT daypart, customer_id, list(item_id) AS items
    FROM bought SEMI JOIN own USING (daypart, customer_id)
    WHERE order_date > {RUN_DATE} GROUP BY daypart, customer_id, order_id
    QUALIFY row_number() OVER (PARTITION BY daypart, customer_id ORDER BY min(order_date), order_id) = 1
),
offers AS (
    SELECT 'own' AS favourites, * FROM first_orders JOIN own USING (daypart, customer_id)
    UNION ALL SELECT 'all_day', * FROM first_orders JOIN all_day USING (customer_id)
),
first_hits AS (
    SELECT daypart, favourites, customer_id, min(rank) FILTER (list_contains(items, item_id)) AS first_hit
    FROM offers GROUP BY ALL
)
SELECT daypart, favourites, basket_size, count(*) AS customers, count(*) FILTER (first_hit <= basket_size) AS successes,
       successes / customers AS hit_rate
FROM (SELECT *, unnest(range(1, 11))::INT AS basket_size FROM first_hits) GROUP BY daypart, favourites, basket_size
"""
