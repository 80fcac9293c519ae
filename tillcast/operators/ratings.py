"""Count each customer's orders per item and per product cluster.

An order is identified by customer ID and check number. Counts are aggregated in three stages, each with a
partial aggregation before the shuffle: per order, per customer and item or cluster, and per customer. This
mitigates skew: a high-volume customer stays spread across all tasks until reduced to one row per menu entry.

The result is a *profile*: one row per customer with ``orders`` and one map per grouping, such as
``inclusions`` (menu slot to orders) and ``cluster_orders`` (product cluster to orders). All downstream
computation happens within that row.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.literals import date_literal
from tillcast.functions.numbers import weight_sum
from tillcast.functions.scores import order_share, rank_slots, time_decay_weight
from tillcast.operators.order_bits import MAX_ORDER_BITS, count_order_bits
from tillcast.operators.universe import Menu, attach_slots
from tillcast.runtime import broadcast_if_small, materialize
from tillcast.settings import BASKET_SIZE

# Each grouping maps a profile's map column to the integer order-line column that supplies its keys.
ITEM_GROUPING = {"inclusions": "slot"}
CLUSTER_GROUPING = {"cluster_orders": "cluster_id"}

WHOLE_ORDER = -1


def order_count() -> Column:
    """Return an aggregate expression that counts orders."""
    return F.count("*")


def weighted_order_count(as_of: date, decay: float) -> Column:
    """Return an aggregate expression that sums the orders' time-decay weights."""
    if decay == 0:
        return order_count().cast("double")
    return weight_sum(time_decay_weight(F.col("order_date"), as_of, decay))


def _order_facets(
    lines: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per order and *facet*, with the latest ``order_date`` among that facet's lines.

    A facet is either the whole order or one value of one of the ``keys``, encoded as ``value * len(keys) +
    key index``. Unlike collecting a set of facets per order, this aggregation supports whole-stage codegen.
    """
    facet_ids = [
        (F.col(key) * len(keys) + key_index).cast("int")
        for key_index, key in enumerate(keys)
    ]
    facet = F.explode(F.array(F.lit(WHOLE_ORDER), *facet_ids)).alias("facet")
    exploded = lines.filter(F.col("customer_id").isNotNull()).select(
        *by, "customer_id", "order_id", "order_date", facet
    )
    grouped = exploded.filter(F.col("facet").isNotNull()).groupBy(
        *by, "customer_id", "order_id", "facet"
    )
    return grouped.agg(F.max("order_date").alias("order_date")).drop("order_id")


def order_totals(
    lines: DataFrame,
    groupings: Mapping[str, str],
    total: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each customer's orders per facet. ``total`` can be any aggregate expression over ``order_date``."""
    facets = _order_facets(lines, list(groupings.values()), by)
    return facets.groupBy(*by, "customer_id", "facet").agg(total.alias("total"))


def daily_order_counts(
    lines: DataFrame, groupings: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each customer's orders per facet and ``order_date`` into a ``total`` column."""
    facets = _order_facets(lines, list(groupings.values()), by)
    return facets.groupBy(*by, "customer_id", "facet", "order_date").agg(
        order_count().alias("total")
    )


def apply_time_decay(
    counts: DataFrame, key: str, decay: float, earliest: date | None = None
) -> DataFrame:
    """Roll up daily order counts into one time-decayed ``total`` per customer and ``key``.

    Weights are relative to ``as_of``: the customer's latest order date, or ``earliest`` if that is later. A later
    date would scale all weights equally and leave rates unchanged, so customers with no new orders need no update.
    """
    as_of = F.max("order_date").over(Window.partitionBy("customer_id"))
    with_as_of = counts.withColumn(
        "as_of", F.greatest(as_of, date_literal(earliest)) if earliest else as_of
    )
    weight = F.col("total") * time_decay_weight(
        F.col("order_date"), F.col("as_of"), decay
    )
    return with_as_of.groupBy("customer_id", key, "as_of").agg(
        weight_sum(weight).alias("total")
    )


def build_profiles(
    totals: DataFrame, groupings: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Build profiles from the output of ``order_totals``. Map entries are sorted by key."""
    facet, num_keys = F.col("facet"), len(groupings)
    entry = F.struct(F.floor(facet / num_keys).cast("int").alias("key"), "total")
    map_cols = [
        F.map_from_entries(
            F.sort_array(
                F.collect_list(
                    F.when((facet >= 0) & (facet % num_keys == key_index), entry)
                )
            )
        )
        for key_index in range(num_keys)
    ]
    return totals.groupBy(*by, "customer_id").agg(
        F.max(F.when(facet == WHOLE_ORDER, F.col("total"))).alias("orders"),
        *[column.alias(name) for column, name in zip(map_cols, groupings)],
    )


def order_profiles(
    lines: DataFrame,
    groupings: Mapping[str, str],
    total: Column,
    by: Sequence[str] = (),
    key_sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build one profile per customer. Lines with a null key count towards ``orders`` only.

    If ``total`` is an unweighted order count, ``key_sizes`` can give the cardinality of each zero-based key. When
    ``by`` is empty and the sizes fit in ``MAX_ORDER_BITS``, each order is then shuffled as a single bitmask row
    instead of one row per facet. Both paths produce the same profiles.
    """
    if by or key_sizes is None or sum(key_sizes.values()) > MAX_ORDER_BITS:
        return build_profiles(order_totals(lines, groupings, total, by), groupings, by)
    total_type = lines.agg(total).dtypes[0][1]
    column_types = {"orders": total_type} | dict.fromkeys(
        groupings, f"map<int, {total_type}>"
    )
    profiles = count_order_bits(lines, groupings, key_sizes)
    return profiles.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in column_types.items()}
    )


def with_order_level_rows(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode each line that has a customer into an item-level row and an order-level row with a null ``item_id``.

    Persisted counts that must track individual orders use this long format instead of profiles.
    """
    item_or_order = F.explode(F.array("item_id", F.lit(None))).alias("item_id")
    return lines.filter("customer_id IS NOT NULL").select(
        *by, "customer_id", "order_id", item_or_order, "order_date"
    )


def rated_customers(profiles: DataFrame) -> DataFrame:
    """Filter profiles to customers who bought an item in the product universe. Only they get recommendations."""
    return profiles.filter(F.size("inclusions") > 0)


def item_profiles(
    history: DataFrame, menu: Menu, total: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build profiles for rated customers, with ``inclusions`` as the only map column."""
    return rated_customers(
        order_profiles(attach_slots(history, menu), ITEM_GROUPING, total, by)
    )


def own_rate(slot: Column) -> Column:
    """Return the share of a profile's orders containing the item in ``slot``, or null if it was never purchased."""
    return order_share(F.try_element_at("inclusions", slot), F.col("orders"))


def customer_item_rates() -> Column:
    """Return an array of (``slot``, ``rate``) structs, one per purchased item in a profile."""
    return F.transform(
        F.map_entries("inclusions"),
        lambda entry: F.struct(
            entry["key"].alias("slot"),
            order_share(entry["value"], F.col("orders")).alias("rate"),
        ),
    )


def favourite_slots(size: int = BASKET_SIZE) -> Column:
    """Return the slots of a profile's most frequently ordered items, by descending rate."""
    return rank_slots(F.map_keys("inclusions"), own_rate, size)


def inclusion_rate(
    history: DataFrame, universe: DataFrame, total: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the inclusion rate for each customer and purchased item in a ``product_universe``.

    ``orders`` counts all of the customer's orders, including those outside the universe, and ``inclusions``
    counts those containing the item. ``rate`` is their ratio, and ``rank`` is the rate's rank within the customer.
    """
    ranks = broadcast_if_small(
        materialize(universe.select(*by, "item_id", "sales_rank"))
    )
    profiles = order_profiles(
        history.join(ranks, [*by, "item_id"], "left"), {"held": "sales_rank"}, total, by
    )
    pairs = profiles.select(
        *by,
        "customer_id",
        "orders",
        F.explode("held").alias("sales_rank", "inclusions"),
    )
    rank_window = Window.partitionBy(*by, "customer_id").orderBy(
        F.desc("inclusions"), "item_id"
    )
    return pairs.join(ranks, [*by, "sales_rank"]).withColumns(
        {
            "rate": order_share(F.col("inclusions"), F.col("orders")),
            "rank": F.row_number().over(rank_window),
        }
    )
