"""DuckDB reference queries for the results of ``plans.timing`` that do not require a model."""

from tillcast.plans.customers_sql import MONTHLY_FEATURE_SNAPSHOTS
from tillcast.plans.defaults_sql import LABELS, RUN_DATE, timing_class

CADENCE_RULE_CONFUSION = f"""
WITH {LABELS},
rules AS (
    SELECT customer_id, {timing_class("avg(day_diff)")} AS rule_class
    FROM gaps WHERE order_date <= {RUN_DATE} GROUP BY customer_id HAVING count(*) >= 4
),
cells AS (SELECT (cell // 3)::INT AS label, (cell % 3)::INT AS rule_class FROM range(9) AS numbers(cell)),
counts AS (
    SELECT label, rule_class, count(customer_id) AS customers
    FROM cells LEFT JOIN (SELECT * FROM rules JOIN labels USING (customer_id)) USING (label, rule_class) GROUP BY ALL
)
SELECT *, customers / nullif(sum(customers) OVER (PARTITION BY label), 0) AS label_share FROM counts
"""

TIMING_FEATURE_DRIFT = f"""
WITH snapshots AS (
    SELECT cutoff < {RUN_DATE} AS is_old, COLUMNS('recency|frequency|revenue|day_diff')::DOUBLE
    FROM ({MONTHLY_FEATURE_SNAPSHOTS}) WHERE month(cutoff) IN (6, 9)
),
measured AS (UNPIVOT snapshots ON COLUMNS(* EXCLUDE is_old) INTO NAME feature VALUE amount),
bins AS (
    SELECT feature, floor(log2(greatest(floor(round(amount, 9)), 1))) AS bin,
           count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
    FROM measured GROUP BY ALL
),
shares AS (
    SELECT feature, greatest(old_rows / nullif(sum(old_rows) OVER per_feature, 0), 0.0001) AS old_share,
           greatest(new_rows / nullif(sum(new_rows) OVER per_feature, 0), 0.0001) AS new_share
    FROM bins WINDOW per_feature AS (PARTITION BY feature)
),
means AS (
    SELECT feature, avg(amount) FILTER (is_old) AS old_mean, avg(amount) FILTER (NOT is_old) AS new_mean
    FROM measured GROUP BY feature
)
SELECT feature, old_mean, new_mean, sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index
FROM shares JOIN means USING (feature) GROUP BY ALL
"""
