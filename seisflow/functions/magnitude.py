"""Magnitude size classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) of the named size classes; 8 and above is 'Great'.
MAGNITUDE_CLASSES = [
    (4.0, "Minor"),
    (5.0, "Light"),
    (6.0, "Moderate"),
    (7.0, "Strong"),
    (8.0, "Major"),
]
TOP_CLASS = "Great"
# Only events of at least this magnitude are classified.
MIN_CLASSIFIED_MAGNITUDE = 3.0


def magnitude_category(magnitude: Column) -> Column:
    """Size class of a magnitude; a boundary value belongs to the upper class.

    Null and NaN fall through to the top class, so callers keep only
    classified rows (:func:`is_classified`) first.
    """
    expr = None
    for upper, name in MAGNITUDE_CLASSES:
        expr = F.when(magnitude < upper, name) if expr is None else expr.when(magnitude < upper, name)
    return expr.otherwise(TOP_CLASS)


def is_classified(magnitude: Column) -> Column:
    """Magnitude at least 3 and not NaN (Spark orders NaN above every number)."""
    return (magnitude >= MIN_CLASSIFIED_MAGNITUDE) & ~F.isnan(magnitude)
