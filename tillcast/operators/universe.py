"""Select the product universe: the top-selling items that are eligible for recommendation."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal, create_literal_df
from tillcast.functions.numbers import sales_sum
from tillcast.operators.lines import (
    dedupe_lines,
    drop_modifier_lines,
    in_daypart,
    is_history,
    filter_listed_items,
)
from tillcast.runtime import broadcast_if_small, materialize
from tillcast.settings import UNIVERSE_SIZE, Settings, SettingsError

MAX_MENU_ITEMS = 100_000
SALES_PERIOD = ("order_date", "daypart")


def sales_rank_order() -> list[Column]:
    """Return the sort order for ranking items: gross sales descending, with ties broken by item ID."""
    return [F.desc("gross_sales"), F.asc("item_id")]


def item_sales(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate gross sales and line count per item. Every input row is counted, so deduplicate first."""
    return lines.groupBy(*by, "item_id").agg(
        sales_sum().alias("gross_sales"), F.count("*").alias("line_rows")
    )


def top_sellers(
    sales: DataFrame, size: int = UNIVERSE_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``size`` rows of ``item_sales`` in each ``by`` group, with their ``sales_rank``."""
    if not by:
        sales = sales.orderBy(*sales_rank_order()).limit(size)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*sales_rank_order()))
    return sales.withColumn("sales_rank", rank).filter(F.col("sales_rank") <= size)


def product_universe(
    history: DataFrame, size: int = UNIVERSE_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top-selling items from deduplicated menu lines, including cash sales."""
    return top_sellers(
        item_sales(dedupe_lines(history, *by, "item_id", "gross_sales"), by), size, by
    )


def daily_sales(lines: DataFrame, screen: bool = False) -> DataFrame:
    """Compute ``item_sales`` per day and daypart from deduplicated, dated, non-modifier lines.

    Unlisted items are included, so any universe can be derived from the result. Its size scales with the number
    of days and items rather than the number of lines. ``screen`` is passed through to ``dedupe_lines``.
    """
    valid_lines = drop_modifier_lines(lines).filter(
        F.isnotnull("order_date") & F.isnotnull("item_id")
    )
    return item_sales(
        dedupe_lines(
            valid_lines, *SALES_PERIOD, "item_id", "gross_sales", screen=screen
        ),
        SALES_PERIOD,
    )


def aggregate_sales(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up ``item_sales`` rows by item and the ``by`` columns."""
    return sales.groupBy(*by, "item_id").agg(
        sales_sum().alias("gross_sales"), F.sum("line_rows").alias("line_rows")
    )


def with_sales_ranks(
    sales: DataFrame, traits: DataFrame, run_date: date, size: int = UNIVERSE_SIZE
) -> DataFrame:
    """Add each item's overall (``sales_rank``) and per-daypart (``daypart_rank``) universe rank to ``daily_sales``."""
    history = filter_listed_items(sales, traits).filter(is_history(run_date))

    def build_rank_lookup(rank_col: str, *by: str) -> DataFrame:
        universe = top_sellers(aggregate_sales(history, by), size, by)
        return broadcast_if_small(
            materialize(
                universe.select(*by, "item_id", F.col("sales_rank").alias(rank_col))
            )
        )

    ranked_sales = sales.join(build_rank_lookup("sales_rank"), "item_id", "left")
    return ranked_sales.join(
        build_rank_lookup("daypart_rank", "daypart"), ["daypart", "item_id"], "left"
    )


@dataclass(frozen=True)
class Menu:
    """The product universe for one run, capped at ``MAX_MENU_ITEMS`` item codes so it is safe to broadcast.

    An item's *slot* is its index in the bytewise-sorted list of codes. Slots are cheaper to shuffle and
    compare than codes, and they preserve the tie-breaking order.
    """

    best_sellers: list[str]

    def __post_init__(self) -> None:
        if len(self.best_sellers) > MAX_MENU_ITEMS:
            raise SettingsError(
                f"universe_size leaves more than {MAX_MENU_ITEMS} items to score for every customer"
            )

    @cached_property
    def items(self) -> list[str]:
        """Item codes, indexed by slot."""
        return sorted(self.best_sellers)

    @cached_property
    def slots(self) -> dict[str, int]:
        """Mapping from item code to slot."""
        return {item: slot for slot, item in enumerate(self.items)}

    def item_at(self, slot: Column) -> Column:
        """Look up the item code for a slot."""
        return array_literal(self.items, "array<string>")[slot]

    def items_at(self, slots: Column) -> Column:
        """Map an array of slots to item codes."""
        return F.transform(slots, self.item_at)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the menu as a DataFrame of ``item_id``, ``slot`` and ``sales_rank``."""
        rows = [
            {"item_id": item, "slot": self.slots[item], "sales_rank": rank}
            for rank, item in enumerate(self.best_sellers, start=1)
        ]
        return create_literal_df(
            spark, rows, "item_id string, slot int, sales_rank int"
        )


def restrict_to_universe(lines: DataFrame, menu: Menu) -> DataFrame:
    """Filter lines to universe items and add their ``slot`` and ``sales_rank``."""
    return lines.join(F.broadcast(menu.table(lines.sparkSession)), "item_id")


def attach_slots(lines: DataFrame, menu: Menu) -> DataFrame:
    """Add ``slot`` and ``sales_rank`` to every line. Both are null for items outside the universe."""
    return lines.join(F.broadcast(menu.table(lines.sparkSession)), "item_id", "left")


def build_menus(
    lines: DataFrame, runs: Sequence[Settings], sales: DataFrame | None = None
) -> list[Menu]:
    """Build the universe for each run from the menu lines, or from their ``daily_sales`` if provided.

    Without ``sales``, this is the only recommender step that reads every column, so batch runs into one call.
    """
    run_filters = [is_history(run.run_date) & in_daypart(run.daypart) for run in runs]
    flags = {
        f"in_run_{index}": run_filter for index, run_filter in enumerate(run_filters)
    }
    filtered = (
        (lines if sales is None else sales)
        .filter(reduce(or_, run_filters))
        .withColumns(flags)
    )
    deduped = (
        dedupe_lines(filtered, "item_id", "gross_sales", *flags, screen=True)
        if sales is None
        else filtered
    )
    per_run = deduped.select(
        "*", F.posexplode(F.array(*flags)).alias("run", "in_run")
    ).filter("in_run")
    max_size = min(max(run.universe_size for run in runs), MAX_MENU_ITEMS + 1)
    ranked = top_sellers(item_sales(per_run, ["run"]), max_size, ["run"]).select(
        "run", "sales_rank", "item_id"
    )
    rows = sorted(ranked.collect())
    return [
        Menu(
            [
                row.item_id
                for row in rows
                if row.run == index and row.sales_rank <= run.universe_size
            ]
        )
        for index, run in enumerate(runs)
    ]


def build_menu(lines: DataFrame, settings: Settings) -> Menu:
    """Build the universe for a single run."""
    return build_menus(lines, [settings])[0]


def universe_coverage(history: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Compute the sales, orders, customers and purchased customer-item pairs covered by each universe size.

    An order or customer is covered once the universe includes their top-ranked item. Each is counted once, at
    that rank, so the coverage for any size is a cumulative sum over ranks.
    """
    sales = materialize(item_sales(dedupe_lines(history, "item_id", "gross_sales")))
    universe = top_sellers(sales, max(sizes))
    ranked_lines = history.filter(F.col("customer_id").isNotNull()).join(
        F.broadcast(universe.select("item_id", "sales_rank")), "item_id"
    )
    orders = ranked_lines.groupBy("customer_id", "order_id").agg(
        F.sort_array(F.collect_set("sales_rank")).alias("ranks")
    )
    pairs = (
        orders.select(
            "customer_id", F.posexplode("ranks").alias("position", "sales_rank")
        )
        .groupBy("customer_id", "sales_rank")
        .agg(F.count_if(F.col("position") == 0).alias("orders"))
        .withColumn(
            "best_rank", F.min("sales_rank").over(Window.partitionBy("customer_id"))
        )
    )
    counts_by_rank = pairs.groupBy("sales_rank").agg(
        F.sum("orders").alias("orders"),
        F.count_if(F.col("best_rank") == F.col("sales_rank")).alias("customers"),
        F.count("*").alias("bought_pairs"),
    )
    within_size = (
        counts_by_rank.unionByName(
            universe.select("sales_rank", "gross_sales"), allowMissingColumns=True
        )
        .withColumn("universe_size", F.explode(array_literal(sizes, "array<int>")))
        .filter(F.col("sales_rank") <= F.col("universe_size"))
    )
    all_sizes = create_literal_df(
        history.sparkSession,
        [{"universe_size": size} for size in sizes],
        "universe_size int",
    )
    totals = (
        within_size.unionByName(all_sizes, allowMissingColumns=True)
        .groupBy("universe_size")
        .agg(
            sales_sum().alias("gross_sales"),
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("orders", "customers", "bought_pairs")
            ],
            F.count("bought_pairs").alias("bought_items"),
        )
    )
    total_sales = sales.agg(sales_sum().cast("double")).scalar()
    return totals.select(
        "universe_size",
        "gross_sales",
        F.try_divide(F.col("gross_sales").cast("double"), total_sales).alias(
            "sales_share"
        ),
        "orders",
        "customers",
        "bought_pairs",
        (F.col("customers") * F.col("bought_items") - F.col("bought_pairs")).alias(
            "candidates"
        ),
    )
