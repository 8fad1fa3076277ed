"""Repair of overlapping account and rate versions.

Two versions valid on one day make turnover, balances and Form 101 fail.  A
version ends the day before a newer one of the same account or currency
begins.  Two versions that begin on the same day contradict each other; no rule
can choose between them, so their table stays as it was until they are mended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.schemas import MD_ACCOUNT_D, MD_EXCHANGE_RATE_D
from ledgerkit.sources.store import Warehouse
from ledgerkit.sources.tables import SourceFolder

# The versioned tables and what they hold versions of.
VERSIONED = ((MD_ACCOUNT_D, "account_rk"), (MD_EXCHANGE_RATE_D, "currency_rk"))


def ended_versions(versions: DataFrame, key: str) -> DataFrame:
    """The distinct rows with their ``new_end_date`` and a ``status``: ``kept``, ``shortened`` or ``conflict``.

    Rows without an end, or with an end before their start, hold no day: they
    stay as they are and end no other version.
    """
    start, end = F.col("data_actual_date"), F.col("data_actual_end_date")
    live = F.coalesce(start <= end, F.lit(False))
    same_key = Window.partitionBy(key, "_live")
    later = same_key.orderBy(F.unix_date(start)).rangeBetween(1, Window.unboundedFollowing)
    return (
        versions.dropDuplicates()
        .withColumn("_live", live)
        .withColumn("_next", F.min(start).over(later))
        .withColumn("_same_start", F.count(F.lit(1)).over(Window.partitionBy(key, "_live", "data_actual_date")))
        .withColumn("new_end_date", F.when(F.col("_live"), F.least(end, F.date_sub("_next", 1))).otherwise(end))
        .withColumn(
            "status",
            F.when(F.col("_live") & (F.col("_same_start") > 1), "conflict")
            .when(F.col("new_end_date") < end, "shortened")
            .otherwise("kept"),
        )
        .drop("_live", "_next", "_same_start")
    )


def repair_versions(wh: Warehouse) -> DataFrame:
    """Give both tables their distinct rows with the new end dates; returns every row with what became of it.

    The tables change together.  One with a conflict is left as it was.
    """
    reports = []
    with wh.change() as change:
        for spec, key in VERSIONED:
            found = ended_versions(wh.read(spec), key)
            if found.where(F.col("status") == "conflict").isEmpty():
                change.replace(found.withColumn("data_actual_end_date", F.col("new_end_date")), spec)
            reports.append(found.select(
                F.lit(spec.name).alias("table_name"), F.col(key).alias("version_rk"),
                "data_actual_date", "data_actual_end_date", "new_end_date", "status",
            ))
    accounts, rates = reports
    return accounts.unionByName(rates)


def ledger_version_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """End account and rate versions where a newer one begins, and list what changed."""
    wh, source = Warehouse.scratch(spark, "versions"), SourceFolder(spark, source_dir)
    with wh.change() as change:
        for spec, _ in VERSIONED:
            change.replace(getattr(source, spec.name), spec)
    return repair_versions(wh)


# Reference SQL (DuckDB) for the end dates after the repair of ``{table}``, versions of ``{key}``.
ENDED_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM {table}),
n AS (SELECT *, row_number() OVER () AS id, COALESCE(data_actual_date <= data_actual_end_date, FALSE) AS live FROM v),
t AS (SELECT a.id, MIN(b.data_actual_date) FILTER (b.data_actual_date > a.data_actual_date) AS next_start,
             COUNT(*) FILTER (b.data_actual_date = a.data_actual_date) AS same_start
      FROM n a JOIN n b ON a.{key} = b.{key} AND a.live AND b.live GROUP BY a.id)
SELECT '{table}' AS table_name, {key} AS version_rk, data_actual_date, data_actual_end_date,
       CASE WHEN live AND next_start <= data_actual_end_date THEN next_start - 1 ELSE data_actual_end_date END AS new_end_date,
       CASE WHEN same_start > 1 THEN 'conflict' WHEN live AND next_start <= data_actual_end_date THEN 'shortened' ELSE 'kept' END AS status
FROM n LEFT JOIN t USING (id)
"""

# The same for both tables.
VERSION_REPAIR_SQL = " UNION ALL ".join(f"({ENDED_VERSIONS_SQL.format(table=spec.name, key=key)})" for spec, key in VERSIONED)
