"""Command-line interface: ``python -m tillcast <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.corrections import (
    customer_table,
    line_table,
    refresh_customers,
    sales_table,
)
from tillcast.jobs.ingest import ingest_lines, summarize_load, unreadable_values
from tillcast.jobs.recommend import recommend, recommend_from_files
from tillcast.jobs.refresh import refresh_all
from tillcast.jobs.runs import run_all
from tillcast.jobs.timing import score_next_purchase, train_next_purchase
from tillcast.jobs.timing_runs import TimingRuns
from tillcast.operators.boosting import Boosting
from tillcast.operators.timing_metrics import classifier_accuracy, loss_and_accuracy
from tillcast.plans import (
    backtests,
    collaborative,
    customers,
    estimates,
    intake,
    live,
    recommendations,
    steps,
    tastes,
    timing,
)
from tillcast.session import build_session
from tillcast.settings import Settings, SettingsError
from tillcast.sources import files
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.layout import LAYOUT_FILE
from tillcast.sources.schemas import TRAITS, SchemaError
from tillcast.sources.tables import Tables
from tillcast.sources.versions import Versions

QUERY_MODULES = (
    intake,
    steps,
    customers,
    timing,
    tastes,
    collaborative,
    recommendations,
    backtests,
    estimates,
    live,
)
MAX_DISPLAY_ROWS = 50
TRAIT_CHOICES = {("all",): None, ("standard",): TRAITS}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``plans`` modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    trait_cols = TRAIT_CHOICES.get(tuple(args.trait_cols), args.trait_cols)
    return Tables(
        spark,
        args.lines,
        args.traits,
        args.feed,
        args.settings,
        args.coerce,
        trait_cols,
        args.predictions,
    )


def _build_boosting_config(args: argparse.Namespace) -> Boosting:
    return Boosting(trees=args.trees, validation_share=args.validation_share)


def _settings(args: argparse.Namespace) -> Settings:
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _require_args(args: argparse.Namespace, *names: str) -> None:
    if missing := [
        f"--{name.replace('_', '-')}" for name in names if getattr(args, name) is None
    ]:
        raise SettingsError(
            f"{'with' if args.settings else 'without'} --settings, give {' and '.join(missing)}"
        )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save the timing model: at --cutoff into --model, or for each run of --settings under --output."""
    if args.settings:
        _require_args(args, "output")
        _show(
            TimingRuns(_build_tables(spark, args), args.output).train(
                _build_boosting_config(args)
            )
        )
    else:
        _require_args(args, "cutoff", "model")
        predictions = train_next_purchase(
            _build_tables(spark, args),
            args.cutoff,
            args.model,
            _build_boosting_config(args),
        )
        _show(classifier_accuracy(predictions).orderBy("split", "label"))
        _show(loss_and_accuracy(predictions).orderBy("split"))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each customer's next-purchase window: at --run-date with --model, or for each run of --settings."""
    if args.settings:
        _show(TimingRuns(_build_tables(spark, args), args.output).score())
    else:
        _require_args(args, "run_date", "model")
        predictions = score_next_purchase(
            _build_tables(spark, args),
            args.run_date,
            args.model,
            args.output,
            _build_boosting_config(args),
        )
        _show(
            predictions.groupBy("predicted_class", "next_purchase")
            .count()
            .orderBy("predicted_class")
        )


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the recommendations and their reports. A timing class is predicted first, unless --predictions has it."""
    inputs = _build_tables(spark, args), _settings(args), args.output, args.resume
    print(
        (
            recommend_from_files(*inputs)
            if args.predictions
            else recommend(*inputs, _build_boosting_config(args))
        ).path
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry out the recommender's runs of a settings file or table."""
    _show(
        run_all(_build_tables(spark, args), args.output, _build_boosting_config(args))
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load extracts into a typed table split by date, which the other commands accept as --lines."""
    ingested_df = ingest_lines(
        _build_tables(spark, args), args.output, args.keep_rejects
    )
    _show(summarize_load(ingested_df).orderBy("business_date"))
    if args.keep_rejects:
        _show(unreadable_values(ingested_df).orderBy("column_name"))


def _apply_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a feed into the stored lines, item sales and customer totals; other commands take those as --lines."""
    tables = _build_tables(spark, args)
    lines = line_table(tables.lines, f"{args.output}/lines")
    sales_table(lines)
    refresh_customers(
        customer_table(lines, f"{args.output}/customers"), lines, tables.feed
    )
    print(f"{args.output}/lines")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a feed into the stored lines, then train, score and recommend from them."""
    print(
        refresh_all(
            _build_tables(spark, args),
            _settings(args),
            args.output,
            _build_boosting_config(args),
        ).reports.path
    )


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the subfolders of a published folder that its current version does not need. Nothing is deleted."""
    versions = Versions(spark, args.output)
    if files.exists(spark, f"{versions.current_path()}/{LAYOUT_FILE}"):
        paths = KeyedTable.open(spark, args.output).superseded()
    else:
        paths = [version.path for version in versions.superseded()]
    for path in paths:
        print(path)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a ready-made query, or write all of them as Parquet."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


# Shared option definitions: each option has the same meaning in every command that accepts it.
_OPTIONS = {
    "--lines": {
        "help": "Parquet extracts of order lines, or one ingested or merged table",
        "nargs": "+",
    },
    "--traits": {"help": "trait sheet, as .csv or Parquet"},
    "--feed": {"help": "Parquet table of deliveries"},
    "--settings": {
        "help": "one run's Field,Value .csv file, or a Parquet table of runs"
    },
    "--model": {"help": "folder of the timing model"},
    "--output": {"help": "folder to publish to"},
    "--cutoff": {
        "help": "last day of history, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "--run-date": {
        "help": "last day of history, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "--coerce": {
        "help": "convert dates and numbers that have another type than declared",
        "action": "store_true",
    },
    "--keep-rejects": {
        "help": "convert types, and set rows with unreadable values aside",
        "action": "store_true",
    },
    "--predictions": {
        "help": "CSV with customer_id and predicted_class, or the --output of score"
    },
    "--trait-cols": {
        "help": "the traits to cluster on, or 'standard' for the usual 17; by default all",
        "nargs": "+",
    },
    "--trees": {
        "help": "most rounds of boosting",
        "type": int,
        "default": Boosting.trees,
    },
    "--validation-share": {
        "help": "share of customers whose loss chooses the number of rounds; 0 takes the most",
        "type": float,
        "default": Boosting.validation_share,
    },
    "--resume": {
        "help": "keep reports that are already done for these inputs",
        "action": "store_true",
    },
}
_RECOMMENDER_OPTIONS = {
    "--universe-size": {
        "help": "how many best sellers may be recommended",
        "type": int,
    },
    "--daypart": {"help": "use only this time of day"},
    "--decay": {
        "help": "how much less an order weighs per month of age, such as 0.05",
        "type": float,
    },
    "--content-ratio": {
        "help": "weight of trait affinity in the score of unbought items",
        "type": float,
    },
    "--new-only": {
        "help": "leave out items that the customer has bought",
        "action": "store_true",
    },
    "--max-new-items": {
        "help": "keep only this many unbought items per customer",
        "type": int,
    },
    "--item": {"help": "rank all customers for this item"},
    "--timing-class": {
        "help": "keep only customers of this class; 2 is the soonest",
        "type": int,
    },
    "--training-cutoff": {
        "help": "last day of history for the timing model",
        "type": date.fromisoformat,
    },
    "--measure-accuracy": {
        "help": "check the baskets against the next orders",
        "action": "store_true",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Predict when customers order next, and what."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, required: str = "", optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            action=handler,
            traits=None,
            feed=None,
            settings=None,
            predictions=None,
            trait_cols=["all"],
        )
        for option in f"{required} {optional}".split():
            option_kwargs = (_OPTIONS | _RECOMMENDER_OPTIONS)[option]
            subparser.add_argument(
                option, required=option in required.split(), **option_kwargs
            )
        return subparser

    single_run_options = "--lines --traits --run-date --output"
    boosting_options = "--coerce --trees --validation-share"
    recommend_options = (
        f"{boosting_options} --trait-cols {' '.join(_RECOMMENDER_OPTIONS)}"
    )
    add_command(
        "train",
        _train,
        "--lines",
        f"--cutoff --model --settings --output {boosting_options}",
    )
    add_command(
        "score",
        _score,
        "--lines --output",
        f"--run-date --model --settings {boosting_options}",
    )
    add_command(
        "recommend",
        _recommend,
        single_run_options,
        f"{recommend_options} --predictions --resume",
    )
    add_command(
        "run",
        _run,
        "--lines --traits --settings --output",
        f"{boosting_options} --trait-cols --predictions",
    )
    add_command("ingest", _ingest, "--lines --output", "--coerce --keep-rejects")
    add_command("apply-feed", _apply_feed, "--lines --feed --output", "--coerce")
    add_command("refresh", _refresh, single_run_options, f"--feed {recommend_options}")
    add_command("superseded", _superseded, "--output")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    query_parser.add_argument("--output", help="new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid settings or inputs exit with an error message instead of a traceback."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except (SettingsError, SchemaError) as error:
        parser.exit(2, f"tillcast: {error}\n")
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        parser.exit(2, f"tillcast: {error.getMessageParameters()['errorMessage']}\n")
