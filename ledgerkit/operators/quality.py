"""Load checks: NOT NULL, value rules, lengths and keys.

All checks of one table run as a single aggregate over its distinct rows, and
only a small list of counts reaches the driver.  Inside plans, a key that must
be unique is guarded with ``raise_error`` so that the check costs no extra
pass: the job that writes the result fails, and commits nothing, on the
first duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.schemas import TableSpec

CHECK_NAMES = ("not_null", "max_length", "positive", "non_negative", "unique_key")


class ValidationError(ValueError):
    """Raised when a load check fails; carries the failing checks and counts."""

    def __init__(self, table: str, failures: list[tuple[str, str, int]]):
        self.table = table
        self.failures = failures
        text = "; ".join(f"{check}({column}): {n} bad rows" for check, column, n in failures)
        super().__init__(f"{table}: {text}")


@dataclass(frozen=True)
class Check:
    check_name: str
    column_name: str
    bad: Column | None  # per-row predicate; None for the key check


def row_checks(spec: TableSpec) -> list[Check]:
    """The per-row checks of a table, in a stable order."""
    checks = [Check("not_null", c, F.col(c).isNull()) for c in spec.not_null]
    checks += [Check("max_length", c, F.length(F.col(c)) > n) for c, n in spec.max_length.items()]
    for c, rule in spec.rules.items():
        pred = F.col(c) <= 0 if rule == "positive" else F.col(c) < 0
        checks.append(Check(rule, c, pred))
    return checks


def check_report(distinct_rows: DataFrame, spec: TableSpec, key: Sequence[str] | None = None) -> DataFrame:
    """Count the distinct rows breaking each check of ``spec``, as a DataFrame.

    Columns ``table_name, check_name, column_name, bad_rows``, one row per
    check, including checks with no bad row.  The rows are grouped by key
    (the partial aggregate folds the per-row flags before the shuffle), then
    one global aggregate sums the flags and counts the rows of keys seen on
    more than one row.  NULL passes every rule but not-null, as a NULL
    predicate is not counted.
    """
    key = tuple(key if key is not None else spec.key)
    checks = row_checks(spec)
    flags = [F.count_if(c.bad).alias(f"_c{i}") for i, c in enumerate(checks)]
    if key:
        per_key = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), *flags)
        totals = per_key.agg(
            *[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(len(checks))],
            F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("_dup"),
        )
    else:
        totals = distinct_rows.agg(*flags, F.count(F.lit(1)).alias("_rows"))
    entries = [
        F.struct(F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).alias("column_name"), F.col(f"_c{i}").alias("bad"))
        for i, c in enumerate(checks)
    ]
    if key:
        entries.append(
            F.struct(F.lit("unique_key").alias("check_name"), F.lit(",".join(key)).alias("column_name"), F.col("_dup").alias("bad"))
        )
    return totals.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(spec.name).alias("table_name"),
        F.col("e.check_name").alias("check_name"),
        F.col("e.column_name").alias("column_name"),
        F.coalesce(F.col("e.bad"), F.lit(0)).cast("bigint").alias("bad_rows"),
    )


def check_counts(distinct_rows: DataFrame, spec: TableSpec, key: Sequence[str] | None = None) -> list[tuple[str, str, int]]:
    """The check report of one table collected as ``(check, column, bad rows)``."""
    return [(r.check_name, r.column_name, int(r.bad_rows)) for r in check_report(distinct_rows, spec, key).collect()]


def validate(distinct_rows: DataFrame, spec: TableSpec, key: Sequence[str] | None = None) -> None:
    """Raise :class:`ValidationError` naming every failed check and its count."""
    failures = [f for f in check_counts(distinct_rows, spec, key) if f[2] > 0]
    if failures:
        raise ValidationError(spec.name, failures)


def fail_if(condition: Column, message: Column | str) -> Column:
    """A boolean column that raises where ``condition`` holds, else true."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(F.lit(True))
