"""DuckDB reference queries for the results of ``plans.tastes`` that do not require product clusters."""

from tillcast.plans.defaults_sql import FAVOURITES, MENU, rates, weight
from tillcast.sources.schemas import TRAITS

PRODUCT_UNIVERSE = f"WITH {MENU} SELECT * FROM universe"

UNIVERSE_SIZE_COVERAGE = f"""
WITH {MENU},
sizes AS (SELECT unnest([10, 25, 50, 125, 200]) AS universe_size),
covered AS (
    SELECT universe_size, coalesce(sum(gross_sales), 0)::DECIMAL(20, 2) AS gross_sales,
           count(DISTINCT (customer_id, order_id)) FILTER (customer_id IS NOT NULL) AS orders,
           count(DISTINCT customer_id) AS customers,
           count(DISTINCT (customer_id, item_id)) FILTER (customer_id IS NOT NULL) AS bought_pairs,
           count(DISTINCT item_id) FILTER (customer_id IS NOT NULL) AS items
    FROM sizes
    LEFT JOIN (SELECT history.*, sales_rank FROM history JOIN ranked_sales USING (item_id))
        ON sales_rank <= universe_size
    GROUP BY universe_size
)
SELECT universe_size, gross_sales,
       gross_sales::DOUBLE / (SELECT nullif(sum(gross_sales), 0)::DOUBLE FROM history) AS sales_share,
       orders, customers, bought_pairs, customers * items - bought_pairs AS candidates
FROM covered
"""

INCLUSION_RATES = f"WITH {MENU}, {FAVOURITES} SELECT * FROM favourites"

DECAYED_INCLUSION_RATES = f"""
WITH {MENU}, {rates("history", weight(), "DOUBLE")}
SELECT * FROM rates SEMI JOIN universe USING (item_id)
"""

DAYPART_INCLUSION_RATES = f"""
WITH {MENU}, {rates("history", by="daypart, customer_id")},
daypart_ranks AS (
    SELECT daypart, item_id,
           (row_number() OVER (PARTITION BY daypart ORDER BY coalesce(sum(gross_sales), 0) DESC, item_id))::INT
               AS sales_rank
    FROM history GROUP BY daypart, item_id
)
SELECT daypart, customer_id, item_id, sales_rank, orders, inclusions, rate
FROM rates JOIN daypart_ranks USING (daypart, item_id) WHERE sales_rank <= 125
"""

TRAIT_AFFINITY = f"""
WITH {MENU}, {rates("history")},
flags AS (UNPIVOT product_traits ON {", ".join(TRAITS)} INTO NAME trait VALUE flag),
held AS (
    SELECT customer_id, trait, count(DISTINCT order_id) AS trait_orders
    FROM history JOIN flags ON item_id = child_product_code WHERE flag > 0 GROUP BY customer_id, trait
),
grid AS (SELECT customer_id, unnest({list(TRAITS)}) AS trait, orders FROM order_totals)
SELECT customer_id, trait, orders, coalesce(trait_orders, 0) AS trait_orders,
       coalesce(trait_orders, 0) / orders AS share,
       share * (1 - pow(orders + 0.25, -0.6)) AS affinity
FROM grid LEFT JOIN held USING (customer_id, trait)
"""
