"""The ledger worked out row by row in plain Python, to compare the jobs with."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

DAY = dt.timedelta(days=1)
ZERO = Decimal("0.00000000")


def distinct_rows(folder: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return list({tuple(r.items()): r for r in rows}.values())


def total(values) -> Decimal | None:
    known = [v for v in values if v is not None]
    return sum(known, ZERO) if known else None


class Ledger:
    """Turnover, balances and Form 101 of one folder of extracts."""

    def __init__(self, folder: str):
        self.versions = defaultdict(list)
        for a in distinct_rows(folder, "md_account_d"):
            self.versions[a["account_rk"]].append(a)
        self.rates = defaultdict(list)
        for r in distinct_rows(folder, "md_exchange_rate_d"):
            if r["data_actual_end_date"]:
                self.rates[r["currency_rk"]].append(r)
        self.chart = {str(c["ledger_account"]): (c["chapter"], c["characteristic"]) for c in distinct_rows(folder, "md_ledger_account_s")}
        self.seed = {
            b["account_rk"]: (b["balance_out"], self.rubles(b["balance_out"], b["currency_rk"], b["on_date"]))
            for b in distinct_rows(folder, "ft_balance_f") if b["on_date"] == dt.date(2017, 12, 31)
        }
        self.turnover = self._turnover(folder)

    def version(self, account: int, day: dt.date) -> dict | None:
        return next((a for a in self.versions[account] if a["data_actual_date"] <= day <= a["data_actual_end_date"]), None)

    def rubles(self, amount: Decimal | None, currency: int | None, day: dt.date) -> Decimal | None:
        if amount is None:
            return None
        rate = next((r["reduced_cource"] for r in self.rates[currency] if r["data_actual_date"] <= day <= r["data_actual_end_date"]), None)
        return (amount * (1 if rate is None else rate)).quantize(ZERO, ROUND_HALF_UP)

    def _turnover(self, folder: str) -> dict[tuple, tuple]:
        columns = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]
        postings = {tuple(p[c] for c in columns) for p in pq.read_table(f"{folder}/ft_posting_f.parquet", columns=columns).to_pylist()}
        sums = defaultdict(lambda: [ZERO, ZERO])
        for day, credited, debited, credit, debit in postings:
            sums[day, credited][0] += credit or 0
            sums[day, debited][1] += debit or 0
        found = {}
        for (day, account), (credit, debit) in sums.items():
            currency = (self.version(account, day) or {}).get("currency_rk")
            found[day, account] = (credit, self.rubles(credit, currency, day), debit, self.rubles(debit, currency, day))
        return found

    def balances(self, until: dt.date, lag: int) -> dict[tuple, tuple]:
        """Every day's balances from the day before, as the daily job makes them."""
        before, day, found = self.seed, dt.date(2018, 1, 1), {}
        while day <= until:
            today = {}
            for account in self.versions:
                if version := self.version(account, day):
                    sign = {"А": 1, "П": -1}.get(version["char_type"])
                    moved = self.turnover.get((day - lag * DAY, account)) if account in before or not lag else None
                    credit, credit_rub, debit, debit_rub = moved or [ZERO] * 4
                    own, own_rub = before.get(account, (ZERO, ZERO))
                    today[account] = (None, None) if sign is None else ((own or ZERO) + sign * (debit - credit), (own_rub or ZERO) + sign * (debit_rub - credit_rub))
            found |= {(day, a): b for a, b in today.items()}
            before, day = today, day + DAY
        return found

    def form(self, start: dt.date, end: dt.date, lag: int) -> Counter:
        """The rows of Form 101 for one period."""
        balances = self.balances(end, lag) | {(dt.date(2017, 12, 31), a): b for a, b in self.seed.items()}
        parts = defaultdict(lambda: [[[], [], []] for _ in range(4)])

        def add(part: int, account: int, valid: dt.date, amount: Decimal | None) -> None:
            if version := self.version(account, valid):
                ruble = version["currency_code"] in ("643", "810")
                for bucket, value in enumerate((amount if ruble else ZERO, ZERO if ruble else amount, amount)):
                    parts[version["account_number"][:5]][part][bucket].append(value)

        for (day, account), (_, rub) in balances.items():
            if day == start - DAY:
                add(0, account, start, rub)
            if day == end:
                add(3, account, end, rub)
        for (day, account), (_, credit, _, debit) in self.turnover.items():
            if start <= day <= end:
                add(1, account, day, debit)
                add(2, account, day, credit)
        rows = Counter()
        for code, (opening, debits, credits, closing) in parts.items():
            if opening[2]:
                chapter, kind = self.chart.get(code, (None, None))
                turns = [total(b) or ZERO for b in debits + credits]
                rows[start, end, chapter, code, kind, *map(total, opening), *turns, *map(total, closing)] += 1
        return rows
