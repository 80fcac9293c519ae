"""DuckDB reference queries for the ``plans.customers`` results that do not require RFM tiers."""

from tillcast.plans.defaults_sql import LABELS, PAST_PURCHASES, purchases, timing_class

CUSTOMER_RFM = f"WITH {PAST_PURCHASES} SELECT * FROM rfm"

PURCHASE_GAPS = f"WITH {PAST_PURCHASES} SELECT * FROM gaps"

CUSTOMER_GAP_FEATURES = f"WITH {PAST_PURCHASES} SELECT * FROM rhythms"

NEXT_PURCHASE_LABELS = f"WITH {LABELS} SELECT * FROM labels"

SPLIT_TRAINING_CUSTOMERS = f"""
WITH {PAST_PURCHASES}
SELECT customer_id,
       if(('0x' || md5('44:' || customer_id)[:8])::BIGINT < 0.2 * pow(2, 32), 'test', 'train') AS split
FROM rhythms
"""

MONTHLY_FEATURE_SNAPSHOTS = f"""
WITH {purchases()},
cutoffs AS (SELECT last_day(make_date(2022, month, 1)) AS cutoff FROM range(4, 10) AS months(month)),
totals AS (
    SELECT cutoff, customer_id, max(order_date) AS last_date,
           (max(max(order_date)) OVER (PARTITION BY cutoff) - max(order_date))::INT AS recency,
           count(*) AS frequency, round(coalesce(sum(spend), 0), 4)::DOUBLE AS revenue
    FROM purchases JOIN cutoffs ON order_date <= cutoff GROUP BY cutoff, customer_id
),
spacing AS (
    SELECT cutoff, customer_id, arg_max(day_diff, order_date) AS day_diff, arg_max(day_diff2, order_date) AS day_diff2,
           arg_max(day_diff3, order_date) AS day_diff3,
           avg(day_diff) AS day_diff_mean, stddev_samp(day_diff) AS day_diff_std
    FROM gaps JOIN cutoffs ON order_date <= cutoff GROUP BY cutoff, customer_id HAVING count(*) >= 4
),
later AS (
    SELECT cutoff, customer_id, min(order_date) AS next_date
    FROM purchases JOIN cutoffs ON order_date > cutoff GROUP BY cutoff, customer_id
)
SELECT cutoff, customer_id, recency, frequency, revenue, day_diff, day_diff2, day_diff3, day_diff_mean, day_diff_std,
       {timing_class("next_date - last_date")} AS label
FROM totals JOIN spacing USING (cutoff, customer_id) LEFT JOIN later USING (cutoff, customer_id)
"""
