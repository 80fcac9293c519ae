"""DuckDB reference queries for the ``plans.collaborative`` results that do not require co-clustering."""

from tillcast.plans.defaults_sql import FAVOURITES, MENU

_CANDIDATES = f"""{MENU}, {FAVOURITES},
customer_means AS (SELECT customer_id, avg(rate) AS customer_mean FROM favourites GROUP BY customer_id),
item_means AS (SELECT item_id, avg(rate) AS item_mean FROM favourites GROUP BY item_id),
grid AS (SELECT *, unnest((SELECT list(item_id) FROM item_means)) AS item_id FROM customer_means),
candidates AS (SELECT * FROM grid JOIN item_means USING (item_id) ANTI JOIN favourites USING (customer_id, item_id))"""

UNSEEN_PAIRS = f"WITH {_CANDIDATES} SELECT customer_id, item_id FROM candidates"

MEAN_OFFSET_RECOMMENDATIONS = f"""
WITH {_CANDIDATES},
estimates AS (
    SELECT customer_id, item_id,
           least(greatest(customer_mean + item_mean - (SELECT avg(rate) FROM favourites), 0), 1) AS estimate
    FROM candidates
)
SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY round(estimate, 9) DESC, item_id))::INT AS rank
FROM estimates QUALIFY rank <= 10
"""
