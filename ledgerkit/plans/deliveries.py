"""Loading delivered CSV files, line by line, into the ledger tables.

Files arrive as rows ``file_rk, file_name, line_no, line``.  They apply in
the order of ``file_rk``, each wholly or not at all: its lines are parsed,
converted and staged, all checks run over the staged rows, and only a file
without a fault touches its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.quality import check_counts
from ledgerkit.plans.loaders import upsert
from ledgerkit.schemas import FT_BALANCE_F, FT_POSTING_F, LEDGER_EXTRACTS, TableSpec
from ledgerkit.sources.csv import convert_text
from ledgerkit.sources.store import Warehouse, empty_like_schema

# Field texts that mean NULL in delivered files.
NULL_FIELDS = ("", "NA", "N/A", "NULL", "null", "None", "NaN")
DATE_FORMATS = {FT_BALANCE_F.name: "dd.MM.yyyy", FT_POSTING_F.name: "dd-MM-yyyy"}
REPORT = (
    "file_rk bigint, file_name string, rows_read bigint, rows_distinct bigint, "
    "status string, rows_added bigint, rows_replaced bigint"
)


def parse_lines(lines: DataFrame, header: str, sep: str = ";") -> DataFrame:
    """The fields of CSV lines as text, under the lower-case names of ``header``; null texts become NULL."""
    names = [name.strip().strip('"').lower() for name in header.split(sep)]
    schema = ", ".join(f"`{name}` string" for name in names)
    fields = F.from_csv("line", schema, {"sep": sep, "quote": '"', "escape": '"'})
    rows = lines.select(fields.alias("fields")).select("fields.*")
    return rows.select([F.when(~F.col(f"`{n}`").isin(*NULL_FIELDS), F.col(f"`{n}`")).alias(n) for n in names])


def _convert_file(text: DataFrame, spec: TableSpec) -> tuple[DataFrame, list[tuple[str, str, int]]]:
    """Typed rows with all columns of the table, and how many values of each column don't convert."""
    style = DATE_FORMATS.get(spec.name, "yyyy-MM-dd")
    present = [(c, t) for c, t in spec.columns if c in text.columns]
    typed = {c: convert_text(F.col(c), t, style) for c, t in present}
    bad = text.agg(*[F.count_if(F.col(c).isNotNull() & typed[c].isNull()).alias(c) for c, _ in present]).first()
    rows = text.select([typed.get(c, F.lit(None)).cast(t).alias(c) for c, t in spec.columns])
    return rows, [("convert", c, bad[c]) for c, _ in present if bad[c]]


def upload_file(wh: Warehouse, lines: DataFrame, header: str, spec: TableSpec) -> tuple[int, int, str, int, int]:
    """Load one file's data lines: rows read, distinct rows, status, rows added and rows replaced.

    Lines with equal field texts count once.  A value that doesn't convert or
    a failed check rejects the file; the audit log then names the check, and
    the table stays as it was.  Keyed tables are upserted with the columns
    that the file has; postings are added.
    """
    wh.audit([("upload data", spec.name, spec.layer, "STARTED", None)])
    text = parse_lines(lines, header)
    read, distinct = lines.count(), text.dropDuplicates()
    rows, faults = _convert_file(distinct, spec)
    if not faults:
        staged = wh.stage(rows, spec)
        faults = [f for f in check_counts(staged, spec) if f[2]]
    if faults:
        value = "; ".join(f"{check}({column}): {n} bad rows" for check, column, n in faults)
        wh.audit([("upload data", spec.name, spec.layer, "REJECTED", value)])
        return read, distinct.count(), "rejected", 0, 0
    n = staged.count()
    if spec.key:
        table = wh.read(spec)
        # Keys are sorted and merged: a broadcast would gather all keys of the table in the driver.
        replaced = staged.join(table.select(*spec.key).hint("merge"), list(spec.key), "left_semi").count()
        present = [c for c in spec.names if c in text.columns]
        wh.merge(staged, spec, lambda rows: upsert(rows, staged.select(*present), spec.key, spec.names))
    else:
        replaced = 0
        wh.append(staged, spec)
    wh.audit([("upload data", spec.name, spec.layer, "COMPLETED", f"{n} records")])
    return read, n, "loaded", n - replaced, replaced


def upload_ledger_files(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load all files of the six ledger tables, and report what became of each.

    Identical rows of ``lines`` count once.  The posting table is emptied once,
    before its first file.  Only the files' headers come to the driver.
    """
    specs = {f"{spec.name}.csv": spec for spec in LEDGER_EXTRACTS}
    files = lines.where(F.col("file_name").isin(*specs) & (F.col("line_no") == 1)).distinct().orderBy("file_rk").collect()
    wh.create_tables(LEDGER_EXTRACTS)
    if any(specs[file.file_name] is FT_POSTING_F for file in files):
        wh.audit([("truncate table", FT_POSTING_F.name, FT_POSTING_F.layer, "STARTED", None)])
        wh.replace_all(empty_like_schema(wh.spark, FT_POSTING_F), FT_POSTING_F)
        wh.audit([("truncate table", FT_POSTING_F.name, FT_POSTING_F.layer, "COMPLETED", None)])
    report = []
    for file in files:
        own = lines.where((F.col("file_rk") == file.file_rk) & (F.col("line_no") > 1)).dropDuplicates()
        report.append((file.file_rk, file.file_name, *upload_file(wh, own, file.line, specs[file.file_name])))
    return wh.spark.createDataFrame(report, REPORT)


def ledger_files_upload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered ledger files of ``extract_line`` into empty tables, one report row a file."""
    lines = spark.read.parquet(f"{source_dir.rstrip('/')}/extract_line.parquet")
    return upload_ledger_files(Warehouse.scratch(spark, "deliveries"), lines)
