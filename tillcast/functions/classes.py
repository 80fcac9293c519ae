"""Purchase timing classes and customer value segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE, MIDDLE, SOON = TIMING_CLASSES = (0, 1, 2)

# Inclusive upper bounds of the SOON and MIDDLE classes, and the sentinel value for customers who never return.
SOON_DAYS = 20
LATE_DAYS = 50
NO_RETURN_DAYS = 999

# Segment names in ascending order, and the maximum overall score of the first two.
LOW_VALUE, MID_VALUE, HIGH_VALUE = SEGMENTS = ("Low-Value", "Mid-Value", "High-Value")
LOW_VALUE_SCORE = 2
MID_VALUE_SCORE = 4


def horizon_class(days: Column, soon: int = SOON_DAYS, late: int = LATE_DAYS) -> Column:
    """Bucket the days until the next purchase into a timing class: 2 up to ``soon``, 1 up to ``late``, otherwise 0."""
    if not soon < late < NO_RETURN_DAYS:
        raise ValueError(
            f"Class limits must rise and stay below {NO_RETURN_DAYS} days, not {soon} and {late}."
        )
    return F.when(days <= soon, SOON).when(days <= late, MIDDLE).otherwise(LATE)


def horizon_label(
    timing_class: Column, soon: int = SOON_DAYS, late: int = LATE_DAYS
) -> Column:
    """Return the human-readable label for a timing class."""
    return (
        F.when(timing_class == SOON, f"Less than {soon} days")
        .when(timing_class == MIDDLE, f"{soon} to {late} days")
        .when(timing_class == LATE, f"More than {late} days")
    )


def value_segment(overall_score: Column) -> Column:
    """Map a customer's overall score, the sum of their three tiers, to a value segment."""
    return (
        F.when(overall_score <= LOW_VALUE_SCORE, LOW_VALUE)
        .when(overall_score <= MID_VALUE_SCORE, MID_VALUE)
        .otherwise(HIGH_VALUE)
    )
