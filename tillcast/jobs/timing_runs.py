"""Training and scoring of the timing model for each run in a settings file or table."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.literals import date_literal, create_empty_df, create_literal_df
from tillcast.jobs.runs import read_runs, run_folder
from tillcast.jobs.timing import (
    PREDICTION_COLUMNS,
    features_by_date,
    publish_fitted,
    publish_shared_predictions,
    scan_customer_predictions,
)
from tillcast.operators.boosting import Boosting
from tillcast.operators.classifier import tune_on_train_split
from tillcast.runtime import run_concurrently
from tillcast.settings import parse_timing_dates
from tillcast.sources.reports import write_report
from tillcast.sources.schemas import to_ddl
from tillcast.sources.tables import Tables
from tillcast.sources.versions import Versions

logger = logging.getLogger(__name__)

RUN_COLUMNS = {
    "run_name": "string",
    "cutoff": "date",
    "run_date": "date",
    "training_label": "int",
}


class TimingRuns:
    """Trains and scores the runs in ``tables.run_settings``, each in its own directory under ``output_dir``.

    Only the ``date_training_cutoff`` and ``run_date`` fields are read. Training and scoring can run as separate
    jobs because they share only the saved models. Runs with the same dates reuse the same features and fitted model.
    """

    def __init__(self, tables: Tables, output_dir: str):
        self._spark = tables.spark
        self._output_folder = output_dir
        self._features_at = features_by_date(tables)
        self._runs, self.rejected = read_runs(tables.run_settings, parse_timing_dates)

    def train(self, boosting_config: Boosting = Boosting()) -> DataFrame:
        """Train and save each run's model with its train and test accuracy. Publish and return each run's status."""

        def train_at(cutoff: date, run_names: list[str]) -> None:
            features_df = self._features_at(cutoff)
            if features_df.filter(F.col("split") == "train").isEmpty():
                self._reject(
                    run_names, "date_training_cutoff leaves no customer to train on"
                )
                return
            tuning_result = tune_on_train_split(features_df, boosting_config)
            publish_fitted(
                tuning_result,
                features_df,
                [self._folder(name, "model") for name in run_names],
            )

        return self._for_each("training_cutoff", train_at, "training")

    def score(self) -> DataFrame:
        """Write each run's predictions using its saved model. Publish and return each run's status."""
        untrained_runs = [
            name
            for name in self._valid()
            if not Versions(self._spark, self._folder(name, "model")).current()
        ]
        self._reject(untrained_runs, "no model has been trained for it")

        def score_at(run_date: date, run_names: list[str]) -> None:
            run_dirs = [
                (self._folder(name, "model"), self._folder(name, "predictions"))
                for name in run_names
            ]
            publish_shared_predictions(self._features_at(run_date), run_dirs)

        return self._for_each("run_date", score_at, "scoring")

    def predictions(self) -> DataFrame:
        """Return all runs' saved predictions, with their dates and each customer's ``training_label``, if any."""

        def load_predictions(run_name: str) -> DataFrame:
            cutoff, run_date = self._runs[run_name]
            labels_df = self._features_at(cutoff).select(
                "customer_id", F.col("label").alias("training_label")
            )
            predictions_df = scan_customer_predictions(
                self._spark, self._folder(run_name, "predictions")
            )
            return predictions_df.join(labels_df, "customer_id", "left").withColumns(
                {
                    "run_name": F.lit(run_name),
                    "cutoff": date_literal(cutoff),
                    "run_date": date_literal(run_date),
                }
            )

        empty_df = create_empty_df(
            self._spark, to_ddl(RUN_COLUMNS | PREDICTION_COLUMNS)
        )
        return reduce(
            DataFrame.unionByName, map(load_predictions, self._valid()), empty_df
        )

    def _valid(self) -> list[str]:
        return [name for name in self._runs if name not in self.rejected]

    def _folder(self, run_name: str, subdir: str) -> str:
        return f"{run_folder(self._output_folder, run_name)}/{subdir}"

    def _reject(self, run_names: list[str], reason: str) -> None:
        for name in run_names:
            logger.warning("Run %r is rejected: %s", name, reason)
            self.rejected[name] = reason

    def _for_each(
        self, date_field: str, process_fn: Callable[[date, list[str]], None], step: str
    ) -> DataFrame:
        """Group runs by date, call ``process_fn`` on the groups concurrently, and publish the status of all runs."""
        runs_by_date: dict[date, list[str]] = {}
        for name in self._valid():
            runs_by_date.setdefault(getattr(self._runs[name], date_field), []).append(
                name
            )
        run_concurrently(
            self._spark,
            *[partial(process_fn, *date_group) for date_group in runs_by_date.items()],
        )
        rows = [
            {
                "run_name": name,
                "status": "rejected" if reason else "done",
                "reason": reason,
            }
            for name, reason in sorted(
                (dict.fromkeys(self._runs) | self.rejected).items()
            )
        ]
        status_df = create_literal_df(
            self._spark, rows, "run_name string, status string, reason string"
        )
        Versions(self._spark, f"{self._output_folder}/{step}_status").publish(
            partial(write_report, status_df)
        )
        return status_df
