"""Key profiles, duplicate rows and snapshot differences of snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.digest import digest

# Parts in which two snapshots are compared; the list of those that differ is broadcast.
DIFF_PARTS = 4096


def key_profile(
    df: DataFrame, date_col: str, key: str, min_rows: int = 1, approx_rsd: float | None = None
) -> DataFrame:
    """Rows and distinct non-NULL keys per snapshot date (NULL dates one group).

    Columns ``<date_col>, all_<key>, unique_<key>``.  A snapshot repeats keys
    exactly when ``all > unique``.  With ``approx_rsd`` the distinct count is
    a HyperLogLog++ estimate (standard error ``approx_rsd``), capped at the
    row count; its sketch merges map-side, so no task sees a whole snapshot.
    """
    if approx_rsd is None:
        unique = F.count_distinct(F.col(key))
    else:
        unique = F.approx_count_distinct(F.col(key), approx_rsd)
    out = df.groupBy(date_col).agg(F.count(F.lit(1)).alias(f"all_{key}"), unique.alias(f"unique_{key}"))
    if approx_rsd is not None:
        out = out.withColumn(f"unique_{key}", F.least(F.col(f"unique_{key}"), F.col(f"all_{key}")))
    if min_rows > 1:
        out = out.filter(F.col(f"all_{key}") >= min_rows)
    return out.select(
        date_col, F.col(f"all_{key}").cast("bigint"), F.col(f"unique_{key}").cast("bigint")
    )


def duplicate_key_rows(df: DataFrame, date_col: str, key: str, in_order: bool = False) -> DataFrame:
    """Every row whose key repeats within some snapshot date, on any date.

    A key repeats when it occurs on more than one row of one date group
    (NULL dates form one group).  Rows are then fetched by key alone, so
    clean snapshots of a repeating key come too; rows with a NULL key are
    never returned.  The repeating keys are a small distinct list joined
    back with a semi-join.  For reading, ``in_order`` sorts the rows by date and key.
    """
    repeating = (
        df.filter(F.col(key).isNotNull())
        .groupBy(date_col, key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter((F.col("_n") > 1) & F.col(key).isNotNull())
        .select(key)
        .distinct()
    )
    found = df.join(repeating, key, "left_semi")
    return found.orderBy(date_col, key) if in_order else found


def snapshot_diff(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``incoming`` not in ``current`` plus rows of ``current`` not in ``incoming``.

    Both sides are compared as sets of whole rows, NULL equal to NULL; each
    differing row appears once.  Only the incoming side is filtered by the
    caller, so rows of other dates in ``current`` all appear.

    The rows of both sides fall into the same parts by their hash.  Parts with
    equal digests hold the same rows and are left out before any row is
    shuffled, so snapshots that hardly differ cost little more than two scans.
    """
    cols = current.columns
    part = F.pmod(F.xxhash64(*cols), F.lit(DIFF_PARTS)).alias("_part")
    a, b = incoming.select(*cols, part), current.select(*cols, part)
    digests = lambda df, name: df.groupBy("_part").agg(digest(cols).alias(name))
    unequal = digests(a, "_a").join(digests(b, "_b"), "_part", "full").where(~F.col("_a").eqNullSafe(F.col("_b")))
    a, b = (df.join(F.broadcast(unequal.select("_part")), "_part", "left_semi").select(*cols) for df in (a, b))
    return a.subtract(b).unionByName(b.subtract(a))


def distinct_on(df: DataFrame, keys: list[str], order: list | None = None) -> DataFrame:
    """One row per key: the first by ``order``, else by all other columns.

    Ordering by the remaining columns makes the pick deterministic, so a
    rerun keeps the same row.  A window over the key; each key's rows sort
    in one task.
    """
    from pyspark.sql import Window

    rest = [c for c in df.columns if c not in keys]
    by = order if order is not None else [F.col(c).asc_nulls_last() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*by)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")
