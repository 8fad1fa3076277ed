"""Values by day as spans of days: ``first_day`` and ``last_day`` instead of ``on_date``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_spans(rows: DataFrame) -> DataFrame:
    """Rows by ``on_date`` as spans of one day; spans stay as they are."""
    if "on_date" not in rows.columns:
        return rows
    others = [c for c in rows.columns if c != "on_date"]
    return rows.select(F.col("on_date").alias("first_day"), F.col("on_date").alias("last_day"), *others)


def over_days(spans: DataFrame) -> DataFrame:
    """One row for each day of the spans."""
    others = [c for c in spans.columns if c not in ("first_day", "last_day")]
    return spans.select(F.explode(F.sequence("first_day", "last_day")).alias("on_date"), *others)


def rows_on(spans: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """One row for each of the given days that a span holds."""
    others = [c for c in spans.columns if c not in ("first_day", "last_day")]
    held = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d.between(F.col("first_day"), F.col("last_day")))
    return spans.select(F.explode(held).alias("on_date"), *others)
