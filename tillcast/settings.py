"""Run settings, and their parsing and validation from a hand-edited settings file."""

import math
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

ALL_DAYPARTS = "All"
UNIVERSE_SIZE = 125
BASKET_SIZE = 10


class SettingsError(ValueError):
    """Raised when settings are invalid. The message lists every validation error."""


@dataclass(frozen=True)
class Settings:
    """Options for a single run.

    Attributes:
        run_date: Last day of history. Later lines are used only to measure accuracy.
        universe_size: Number of best-selling items eligible for recommendation.
        daypart: Use only lines from this daypart; ``"All"`` keeps every line.
        decay: Monthly time decay. An order's weight is divided by ``1 + decay`` for each month of its age.
        content_ratio: Weight of trait affinity relative to the co-clustering estimate, for unpurchased items.
        new_only: Recommend only items that the customer has never purchased.
        max_new_items: Maximum number of unpurchased items per customer; ``None`` means no limit.
        item: Rank all customers for this one item, instead of all items for each customer.
        timing_class: Recommend only to customers predicted to be in this class (2 is the soonest).
        training_cutoff: Last day of history for training the timing model; the run date if ``None``.
        measure_accuracy: Also evaluate the recommended baskets against each customer's next order.
    """

    run_date: date
    universe_size: int = UNIVERSE_SIZE
    daypart: str = ALL_DAYPARTS
    decay: float = 0.0
    content_ratio: float = 0.5
    new_only: bool = False
    max_new_items: int | None = None
    item: str | None = None
    timing_class: int | None = None
    training_cutoff: date | None = None
    measure_accuracy: bool = False

    def __post_init__(self) -> None:
        errors = [
            f"{name} {message}"
            for name, (is_valid, message) in _VALIDATION_RULES.items()
            if not is_valid(getattr(self, name))
        ]
        if errors:
            raise SettingsError("; ".join(errors))


_VALIDATION_RULES: dict[str, tuple[Callable[[Any], bool], str]] = {
    "universe_size": (lambda size: size >= 1, "must be at least 1"),
    "daypart": (bool, "must not be blank"),
    "decay": (
        lambda decay: 0 <= decay < math.inf,
        "must be a finite number of at least 0",
    ),
    "content_ratio": (lambda ratio: 0 <= ratio <= 1, "must lie between 0 and 1"),
    "max_new_items": (
        lambda limit: limit is None or limit >= 0,
        "must not be negative",
    ),
    "timing_class": (lambda label: label in (None, 0, 1, 2), "must be 0, 1 or 2"),
}


def _require_match(pattern: str, text: str, expected: str) -> re.Match:
    match = re.fullmatch(pattern, text, re.ASCII)
    if match is None:
        raise ValueError(f"must be {expected}")
    return match


def _parse_date(text: str) -> date:
    month, day, year = map(
        int,
        _require_match(r"(\d{1,2})/(\d{1,2})/(\d{4})", text, "month/day/year").groups(),
    )
    try:
        return date(year, month, day)
    except ValueError:
        raise ValueError("must be a real date") from None


def _parse_int(text: str) -> int:
    return int(_require_match(r"[+-]?\d+", text, "a whole number")[0])


def _parse_float(text: str) -> float:
    return float(
        _require_match(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, "a number")[0]
    )


def _parse_flag(text: str) -> bool:
    return _require_match("[01]", text, "0 or 1")[0] == "1"


def _parse_optional_class(text: str) -> int | None:
    return int(_require_match("[012]", text, "blank, 0, 1 or 2")[0]) if text else None


# Maps each field of a settings file to its ``Settings`` attribute and parser.
FIELDS: dict[str, tuple[str, Callable[[str], Any]]] = {
    "daypart_name": ("daypart", str),
    "time_decay_factor": ("decay", _parse_float),
    "product_universe_size": ("universe_size", _parse_int),
    "run_date": ("run_date", _parse_date),
    "measure_accuracy": ("measure_accuracy", _parse_flag),
    "content_filtering_ratio": ("content_ratio", _parse_float),
    "new_items_only": ("new_only", _parse_flag),
    "specific_product": ("item", lambda text: text or None),
    "specific_cluster": ("timing_class", _parse_optional_class),
    "date_training_cutoff": ("training_cutoff", _parse_date),
}


def _parse_field(field: str, raw_values: Collection[str]) -> Any:
    if len(raw_values) != 1:
        raise ValueError(
            f"has conflicting values {sorted(raw_values)}"
            if raw_values
            else "is missing"
        )
    (text,) = raw_values
    option, parser = FIELDS[field]
    try:
        value = parser(text)
    except ValueError as error:
        raise ValueError(f"{error}, not {text!r}") from None
    if option in _VALIDATION_RULES:
        is_valid, message = _VALIDATION_RULES[option]
        if not is_valid(value):
            raise ValueError(f"{message}, not {text!r}")
    return value


def _parse_options(
    values: Mapping[str, Collection[str]], fields: Iterable[str]
) -> dict[str, Any]:
    options, errors = {}, []
    for field in fields:
        try:
            options[FIELDS[field][0]] = _parse_field(field, values.get(field, ()))
        except ValueError as error:
            errors.append(f"{field} {error}")
    if errors:
        raise SettingsError("; ".join(errors))
    return options


def parse_settings(values: Mapping[str, Collection[str]]) -> Settings:
    """Parse settings from the distinct, trimmed string values of each field in a settings file.

    Every field in ``FIELDS`` must have exactly one value; other fields are ignored.
    """
    return Settings(**_parse_options(values, FIELDS))


class TimingDates(NamedTuple):
    """The only settings that the timing model needs. The dates may be in either order."""

    training_cutoff: date
    run_date: date


def parse_timing_dates(values: Mapping[str, Collection[str]]) -> TimingDates:
    """Like ``parse_settings``, but parse only the timing dates and ignore errors in the recommender's fields."""
    return TimingDates(**_parse_options(values, ("date_training_cutoff", "run_date")))
