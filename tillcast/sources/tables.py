"""Input table readers. Each validates the expected columns and returns them under their short names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files
from tillcast.sources.coercion import (
    coerce_to_schema,
    trait_value,
    coerce_with_error_columns,
)
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.layout import LAYOUT_FILE
from tillcast.sources.reports import read_csv_header, csv_reader
from tillcast.sources.schemas import (
    CLASS_COLUMNS,
    DELIVERY_COLUMNS,
    ERROR_COLUMNS,
    FEED_COLUMNS,
    INGESTED_COLUMNS,
    ITEM_CODE,
    LINE_COLUMNS,
    REJECTED,
    SALES_DIR,
    SETTING_COLUMNS,
    TRAIT_HEADERS,
    TRAITS,
    SchemaError,
    validate_schema,
    to_ddl,
    with_short_names,
)
from tillcast.sources.versions import Versions


def scan_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str], coerce: bool = False
) -> DataFrame:
    """Read the given columns of a Parquet table, casting mismatched types only if ``coerce`` is set.

    The stored schema is validated first, because a column missing from the files would be read as nulls.
    """
    raw_df = spark.read.parquet(path)
    if coerce:
        return with_short_names(coerce_to_schema(raw_df, columns, path))
    validate_schema(dict(raw_df.dtypes), columns, path)
    return with_short_names(spark.read.schema(to_ddl(columns)).parquet(path))


def scan_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the ingested table in ``folder``, including quarantined and rejected rows."""
    return spark.read.schema(to_ddl(INGESTED_COLUMNS)).parquet(
        Versions(spark, folder).current_path()
    )


def scan_transactions(
    spark: SparkSession, path: str, coerce: bool = False
) -> DataFrame:
    """Read order lines and modifiers from a warehouse extract, an ingested table or a table with merged feeds.

    If the result has a ``copies`` column, its rows are deduplicated and ``copies`` is each row's occurrence count.
    """
    if not files.dir_contains(spark, path, Versions.POINTER):
        return scan_parquet(spark, path, LINE_COLUMNS, coerce)
    if files.dir_contains(spark, Versions(spark, path).current_path(), LAYOUT_FILE):
        return KeyedTable.open(spark, path).read().drop(*DELIVERY_COLUMNS)
    parsed_df = scan_ingested(spark, path).filter(F.col("outcome") != REJECTED)
    return parsed_df.drop("quantity", "unit_price", "outcome", *ERROR_COLUMNS)


def get_stored_sales(spark: SparkSession, lines_dir: str) -> KeyedTable | None:
    """Return the sales by item, day and daypart stored with a merged line table, or ``None`` if there are none."""
    sales_dir = f"{lines_dir}/{SALES_DIR}"
    is_stored = (
        files.dir_contains(spark, lines_dir, SALES_DIR)
        and Versions(spark, sales_dir).current()
    )
    return KeyedTable.open(spark, sales_dir) if is_stored else None


def _read_csv_by_position(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return the CSV headers and a DataFrame with positional string columns ``c0``, ``c1`` and so on."""
    headers = read_csv_header(spark, path)
    return headers, csv_reader(spark).csv(
        path, schema=to_ddl({f"c{index}": "string" for index in range(len(headers))})
    )


def scan_timing_classes(spark: SparkSession, path: str) -> DataFrame:
    """Read ``customer_id`` (as a string) and ``predicted_class`` from CSV or a versioned scoring output directory.

    The two columns are matched by name and any others are ignored. A non-integer class is an error.
    """
    if not files.exists(spark, path):
        raise SchemaError(f"{path}: there are no timing predictions")
    if files.dir_contains(spark, path, Versions.POINTER):
        path = Versions(spark, path).current_path()
    headers, raw_df = _read_csv_by_position(spark, path)
    predictions_df = raw_df.select(
        [
            F.col(f"c{headers.index(name)}").alias(name)
            for name in CLASS_COLUMNS
            if name in headers
        ]
    )
    return coerce_to_schema(predictions_df, CLASS_COLUMNS, path)


def scan_product_traits(
    spark: SparkSession, path: str, trait_cols: Sequence[str] | None = None
) -> DataFrame:
    """Read ``item_id`` followed by the trait columns, from CSV if the path ends in ``.csv`` and otherwise Parquet.

    Columns are matched by name, in any order, and item codes remain strings. By default, every column except the
    item code is a trait. If ``trait_cols`` is ``TRAITS``, those 17 columns must hold integers; any other selection
    may hold fractional values. A value that is neither blank nor a valid number is an error.
    """
    if path.lower().endswith(".csv"):
        headers, raw_df = _read_csv_by_position(spark, path)
    else:
        raw_df = spark.read.parquet(path)
        headers, raw_df = raw_df.columns, raw_df.toDF(
            *[f"c{index}" for index in range(len(raw_df.columns))]
        )
    column_indices = {header: index for index, header in enumerate(headers)}
    trait_names = (
        [header for header in headers if header != ITEM_CODE]
        if trait_cols is None
        else list(trait_cols)
    )
    column_indices = {
        trait: column_indices[header]
        for trait, header in TRAIT_HEADERS.items()
        if header in column_indices
    } | column_indices

    data_types = [data_type for _, data_type in raw_df.dtypes]
    actual_schema = {name: data_types[index] for name, index in column_indices.items()}
    validate_schema(
        actual_schema,
        {ITEM_CODE: "string"}
        | {name: actual_schema.get(name, "") for name in trait_names},
        path,
    )
    if not trait_names or len({"item_id", *map(str.lower, trait_names)}) <= len(
        trait_names
    ):
        raise SchemaError(
            f"{path}: there must be a trait, and each needs a name of its own other than item_id"
        )
    require_integers = trait_cols == TRAITS
    trait_exprs = [
        trait_value(
            F.col(f"c{column_indices[name]}"),
            name,
            actual_schema[name],
            require_integers,
        ).alias(name)
        for name in trait_names
    ]
    return raw_df.select(
        F.col(f"c{column_indices[ITEM_CODE]}").alias("item_id"), *trait_exprs
    )


def scan_run_settings(spark: SparkSession, path: str) -> DataFrame:
    """Read run settings, with one row per run and setting.

    ``path`` is either a Parquet table of several runs, or a single run's ``.csv`` file with the columns ``Field``
    and ``Value``. For CSV, the run name is the file name without its extension.
    """
    if not path.lower().endswith(".csv"):
        return scan_parquet(spark, path, SETTING_COLUMNS)
    run_name = path.rpartition("/")[2].rpartition(".")[0]
    settings_df = csv_reader(spark).csv(
        path, schema="setting_field string, setting_value string"
    )
    return settings_df.select(F.lit(run_name).alias("run_name"), "*")


@dataclass
class Tables:
    """A job's input tables. Each is loaded lazily, so only the paths that the job reads are required.

    Attributes:
        lines_path: Any path supported by ``scan_transactions``, or a list of raw extract paths.
        coerce: Whether to cast extract and feed columns whose types differ from the expected schema.
        trait_cols: The trait columns to use; ``None`` to use all of them.
        predictions_path: Precomputed timing predictions. If set, the recommender skips training a timing model.
    """

    spark: SparkSession
    lines_path: str | list[str] | None = None
    traits_path: str | None = None
    feed_path: str | None = None
    settings_path: str | None = None
    coerce: bool = False
    trait_cols: Sequence[str] | None = None
    predictions_path: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        """Create an instance that uses the default table names under ``folder``."""
        return cls(
            spark,
            lines_path=f"{folder}/pos_lines.parquet",
            traits_path=f"{folder}/product_traits.parquet",
            feed_path=f"{folder}/pos_feed.parquet",
            settings_path=f"{folder}/run_settings.parquet",
        )

    def _line_paths(self) -> list[str]:
        return (
            self.lines_path
            if isinstance(self.lines_path, list)
            else [_require_path(self.lines_path, "order lines")]
        )

    def lines_stamp(self) -> str:
        """Return a fingerprint that changes when the order line files change."""
        return "|".join(
            files.get_content_fingerprint(self.spark, path)
            for path in self._line_paths()
        )

    def lines_size(self) -> int:
        """Return the total size of the order line files in bytes."""
        return sum(
            files.get_content_size(self.spark, path) for path in self._line_paths()
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The order lines."""
        line_dfs = [
            scan_transactions(self.spark, path, self.coerce)
            for path in self._line_paths()
        ]
        if len(line_dfs) > 1 and any("copies" in df.columns for df in line_dfs):
            raise SchemaError(
                "Only raw extracts can be read together; ingest them into one table instead."
            )
        return reduce(DataFrame.unionByName, line_dfs)

    @cached_property
    def lines_with_faults(self) -> DataFrame:
        """Raw extract lines cast to the expected schema, with failures recorded in ``ERROR_COLUMNS``, not raised."""
        extract_dfs = [
            coerce_with_error_columns(self.spark.read.parquet(path), LINE_COLUMNS, path)
            for path in self._line_paths()
        ]
        return with_short_names(reduce(DataFrame.unionByName, extract_dfs))

    @cached_property
    def item_sales(self) -> DataFrame | None:
        """The sales stored with a merged line table; ``None`` for other sources or if stale after an interrupted merge."""
        path, *other_paths = self._line_paths()
        sales_table = None if other_paths else get_stored_sales(self.spark, path)
        return (
            sales_table.read()
            if sales_table
            and sales_table.last_note() == Versions(self.spark, path).current().name
            else None
        )

    @cached_property
    def timing_classes(self) -> DataFrame:
        """Each customer's predicted class from the precomputed timing predictions."""
        return scan_timing_classes(
            self.spark, _require_path(self.predictions_path, "timing predictions")
        )

    @cached_property
    def traits(self) -> DataFrame:
        """The product traits as stored, including duplicate and missing item codes."""
        return scan_product_traits(
            self.spark,
            _require_path(self.traits_path, "product traits"),
            self.trait_cols,
        )

    @cached_property
    def feed(self) -> DataFrame:
        """New, late-arriving and corrected lines, one row per delivery."""
        return scan_parquet(
            self.spark, _require_path(self.feed_path, "feed"), FEED_COLUMNS, self.coerce
        )

    @cached_property
    def run_settings(self) -> DataFrame:
        """The settings for each named run."""
        return scan_run_settings(
            self.spark, _require_path(self.settings_path, "run settings")
        )


def _require_path(path: str | None, table_name: str) -> str:
    if path is None:
        raise ValueError(f"This job needs the path of the {table_name}.")
    return path
