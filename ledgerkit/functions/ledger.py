"""Column expressions of the ledger's business rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.functions.money import MONEY, RUBLE_CODES

# Account sides: Cyrillic capital A (U+0410) for an asset account and
# Cyrillic capital PE (U+041F) for a liability account.
ASSET = "А"
LIABILITY = "П"


def side_sign(char_type: Column | str) -> Column:
    """+1 for an asset, -1 for a liability, NULL for any other side.

    A Latin ``A`` is not an asset: its balance is NULL.
    """
    c = F.col(char_type) if isinstance(char_type, str) else char_type
    return F.when(c == ASSET, F.lit(1)).when(c == LIABILITY, F.lit(-1))


def ledger_code(account_number: Column | str) -> Column:
    """Ledger account: the first five characters of the account number."""
    c = F.col(account_number) if isinstance(account_number, str) else account_number
    return F.substring(c, 1, 5)


def currency_split(measure: str, currency_code: str, prefix: str) -> list[Column]:
    """Ruble, foreign and total sums of one measure.

    A bucket adds 0 for rows outside it, so it is 0 when the group has other
    rows and NULL only when every row of the group is in it and NULL.
    """
    m = F.col(measure)
    code = F.col(currency_code)
    zero = F.lit(0).cast(MONEY)
    return [
        F.sum(F.when(code.isin(*RUBLE_CODES), m).otherwise(zero)).cast(MONEY).alias(f"{prefix}_rub"),
        F.sum(F.when(~code.isin(*RUBLE_CODES), m).otherwise(zero)).cast(MONEY).alias(f"{prefix}_val"),
        F.sum(m).cast(MONEY).alias(f"{prefix}_total"),
    ]
