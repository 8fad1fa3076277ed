"""Table declarations: columns, types, keys, partitioning and load rules.

Every stored table has a fixed schema.  Parquet enforces none of the keys,
NOT NULL columns, lengths or value rules, so they are data here and the
load checks in :mod:`ledgerkit.operators.quality` enforce them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerkit.functions.money import MONEY, RATE

STR, DATE, LONG, INT = StringType(), DateType(), LongType(), IntegerType()


@dataclass(frozen=True)
class TableSpec:
    """A declared table.

    ``rules`` maps a column to ``"positive"`` or ``"non_negative"``; NULL
    passes every rule but not-null.  A table ``by_spans`` has a row for each
    ``on_date``, but stores days with equal values as one span.
    """

    name: str
    layer: str
    columns: tuple[tuple[str, DataType], ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    rules: dict[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    by_spans: bool = False

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, t, True) for c, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


MD_ACCOUNT_D = TableSpec(
    "md_account_d",
    "ds",
    (
        ("data_actual_date", DATE),
        ("data_actual_end_date", DATE),
        ("account_rk", LONG),
        ("account_number", STR),
        ("char_type", STR),
        ("currency_rk", LONG),
        ("currency_code", STR),
    ),
    key=("data_actual_date", "account_rk"),
    not_null=(
        "data_actual_date",
        "data_actual_end_date",
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        "currency_code",
    ),
    max_length={"account_number": 20, "char_type": 1, "currency_code": 3},
)

MD_CURRENCY_D = TableSpec(
    "md_currency_d",
    "ds",
    (
        ("currency_rk", LONG),
        ("data_actual_date", DATE),
        ("data_actual_end_date", DATE),
        ("currency_code", STR),
        ("code_iso_char", STR),
    ),
    key=("currency_rk", "data_actual_date"),
    not_null=("currency_rk", "data_actual_date"),
    max_length={"currency_code": 3, "code_iso_char": 3},
)

MD_EXCHANGE_RATE_D = TableSpec(
    "md_exchange_rate_d",
    "ds",
    (
        ("data_actual_date", DATE),
        ("data_actual_end_date", DATE),
        ("currency_rk", LONG),
        ("reduced_cource", RATE),
        ("code_iso_num", STR),
    ),
    key=("data_actual_date", "currency_rk"),
    not_null=("data_actual_date", "currency_rk"),
    max_length={"code_iso_num": 3},
    rules={"reduced_cource": "positive"},
)

MD_LEDGER_ACCOUNT_S = TableSpec(
    "md_ledger_account_s",
    "ds",
    (
        ("chapter", STR),
        ("chapter_name", STR),
        ("section_number", INT),
        ("section_name", STR),
        ("subsection_name", STR),
        ("ledger1_account", INT),
        ("ledger1_account_name", STR),
        ("ledger_account", INT),
        ("ledger_account_name", STR),
        ("characteristic", STR),
        ("is_resident", INT),
        ("is_reserve", INT),
        ("is_reserved", INT),
        ("is_loan", INT),
        ("is_reserved_assets", INT),
        ("is_overdue", INT),
        ("is_interest", INT),
        ("pair_account", STR),
        ("start_date", DATE),
        ("end_date", DATE),
        ("is_rub_only", INT),
        ("min_term", STR),
        ("min_term_measure", STR),
        ("max_term", STR),
        ("max_term_measure", STR),
        ("ledger_acc_full_name_translit", STR),
        ("is_revaluation", STR),
        ("is_correct", STR),
    ),
    key=("ledger_account", "start_date"),
    not_null=("ledger_account", "start_date"),
    # Text column lengths of the chart of accounts, in characters.
    max_length={
        "chapter": 1,
        "chapter_name": 16,
        "section_name": 22,
        "subsection_name": 21,
        "ledger1_account_name": 47,
        "ledger_account_name": 153,
        "characteristic": 1,
        "pair_account": 5,
        "min_term": 1,
        "min_term_measure": 1,
        "max_term": 1,
        "max_term_measure": 1,
        "ledger_acc_full_name_translit": 1,
        "is_revaluation": 1,
        "is_correct": 1,
    },
)

FT_BALANCE_F = TableSpec(
    "ft_balance_f",
    "ds",
    (("on_date", DATE), ("account_rk", LONG), ("currency_rk", LONG), ("balance_out", MONEY)),
    key=("on_date", "account_rk"),
    not_null=("on_date", "account_rk"),
    rules={"balance_out": "non_negative"},
)

POSTING_COLUMNS = ("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")

FT_POSTING_F = TableSpec(
    "ft_posting_f",
    "ds",
    (
        ("oper_date", DATE),
        ("credit_account_rk", LONG),
        ("debet_account_rk", LONG),
        ("credit_amount", MONEY),
        ("debet_amount", MONEY),
        ("load_ts", TimestampType()),
    ),
    not_null=("oper_date", "credit_account_rk", "debet_account_rk"),
    rules={"credit_amount": "non_negative", "debet_amount": "non_negative"},
    partition_by=("oper_date",),
)

# The six ledger extracts in load order.
LEDGER_EXTRACTS = (MD_ACCOUNT_D, MD_CURRENCY_D, MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S, FT_BALANCE_F, FT_POSTING_F)

TURNOVER_COLUMNS = ("credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")

DM_ACCOUNT_TURNOVER_F = TableSpec(
    "dm_account_turnover_f",
    "dm",
    (("on_date", DATE), ("account_rk", LONG)) + tuple((c, MONEY) for c in TURNOVER_COLUMNS),
    key=("on_date", "account_rk"),
    not_null=("on_date", "account_rk"),
    partition_by=("on_date",),
)

DM_ACCOUNT_BALANCE_F = TableSpec(
    "dm_account_balance_f",
    "dm",
    (("on_date", DATE), ("account_rk", LONG), ("balance_out", MONEY), ("balance_out_rub", MONEY)),
    key=("on_date", "account_rk"),
    not_null=("on_date", "account_rk"),
    by_spans=True,
)

# One row per posting day: its number of postings and a sketch of the accounts that they name.
DM_POSTING_ACTIVITY_F = TableSpec(
    "dm_posting_activity_f",
    "dm",
    (("on_date", DATE), ("posting_rows", LONG), ("accounts", BinaryType())),
    key=("on_date",),
    not_null=("on_date",),
    partition_by=("on_date",),
)

# What the postings of each day were when its turnover was last computed.
DM_POSTING_DIGEST_F = TableSpec("dm_posting_digest_f", "dm", (("on_date", DATE), ("digest", STR)), key=("on_date",))

F101_MEASURES = tuple(
    f"{m}_{b}"
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for b in ("rub", "val", "total")
)

F101_COLUMNS = (
    ("from_date", DATE),
    ("to_date", DATE),
    ("chapter", STR),
    ("ledger_account", STR),
    ("characteristic", STR),
) + tuple((m, MONEY) for m in F101_MEASURES)

DM_F101_ROUND_F = TableSpec(
    "dm_f101_round_f",
    "dm",
    F101_COLUMNS,
    key=("from_date", "to_date", "ledger_account"),
    not_null=("from_date", "to_date", "ledger_account"),
    max_length={"chapter": 1, "ledger_account": 5, "characteristic": 1},
    partition_by=("from_date", "to_date"),
)

# Reported amounts that late postings have changed since.
DM_F101_RESTATEMENT_F = TableSpec(
    "dm_f101_restatement_f",
    "dm",
    (
        ("from_date", DATE),
        ("to_date", DATE),
        ("ledger_account", STR),
        ("measure", STR),
        ("published_amount", MONEY),
        ("current_amount", MONEY),
        ("change_amount", MONEY),
    ),
    key=("from_date", "to_date", "ledger_account", "measure"),
)

DM_F101_ROUND_F_V2 = TableSpec(
    "dm_f101_round_f_v2",
    "dm",
    F101_COLUMNS,
    key=DM_F101_ROUND_F.key,
    not_null=DM_F101_ROUND_F.not_null,
    max_length=DM_F101_ROUND_F.max_length,
)

DATA_LOGS = TableSpec(
    "data_logs",
    "logs",
    (
        ("run_id", STR),
        ("seq", INT),
        ("datetime", TimestampType()),
        ("event", STR),
        ("object_name", STR),
        ("schema_name", STR),
        ("status", STR),
        ("value", STR),
    ),
    key=("run_id", "seq"),
)

DEAL_INFO = TableSpec(
    "deal_info",
    "rd",
    (
        ("deal_rk", LONG),
        ("deal_num", STR),
        ("deal_name", STR),
        ("deal_sum", MONEY),
        ("account_rk", LONG),
        ("client_rk", LONG),
        ("agreement_rk", LONG),
        ("deal_start_date", DATE),
        ("department_rk", LONG),
        ("product_rk", LONG),
        ("deal_type_cd", STR),
        ("effective_from_date", DATE),
        ("effective_to_date", DATE),
    ),
)

LOAN_HOLIDAY = TableSpec(
    "loan_holiday",
    "rd",
    (
        ("deal_rk", LONG),
        ("loan_holiday_type_cd", STR),
        ("loan_holiday_start_date", DATE),
        ("loan_holiday_finish_date", DATE),
        ("loan_holiday_fact_finish_date", DATE),
        ("loan_holiday_finish_flg", BooleanType()),
        ("loan_holiday_last_possible_date", DATE),
        ("effective_from_date", DATE),
        ("effective_to_date", DATE),
    ),
)

PRODUCT = TableSpec(
    "product",
    "rd",
    (
        ("product_rk", LONG),
        ("product_name", STR),
        ("effective_from_date", DATE),
        ("effective_to_date", DATE),
    ),
)

PRODUCT_V2 = TableSpec("product_v2", "rd", PRODUCT.columns)

LOAN_HOLIDAY_INFO_COLUMNS = (
    ("deal_rk", LONG),
    ("effective_from_date", DATE),
    ("effective_to_date", DATE),
    ("agreement_rk", LONG),
    ("account_rk", LONG),
    ("client_rk", LONG),
    ("department_rk", LONG),
    ("product_rk", LONG),
    ("product_name", STR),
    ("deal_type_cd", STR),
    ("deal_start_date", DATE),
    ("deal_name", STR),
    ("deal_number", STR),
    ("deal_sum", MONEY),
    ("loan_holiday_type_cd", STR),
    ("loan_holiday_start_date", DATE),
    ("loan_holiday_finish_date", DATE),
    ("loan_holiday_fact_finish_date", DATE),
    ("loan_holiday_finish_flg", BooleanType()),
    ("loan_holiday_last_possible_date", DATE),
)

LOAN_HOLIDAY_INFO = TableSpec("loan_holiday_info", "dm", LOAN_HOLIDAY_INFO_COLUMNS)

SOURCE_TABLES = {
    s.name: s
    for s in (
        MD_ACCOUNT_D,
        MD_CURRENCY_D,
        MD_EXCHANGE_RATE_D,
        MD_LEDGER_ACCOUNT_S,
        FT_BALANCE_F,
        FT_POSTING_F,
        DEAL_INFO,
        LOAN_HOLIDAY,
        PRODUCT,
        PRODUCT_V2,
    )
}
