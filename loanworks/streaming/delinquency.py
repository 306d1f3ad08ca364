"""Alerts on loans that become seriously delinquent, from the payment ledger as it arrives.

Entries arrive in order of their day. A day is settled when the stream's
watermark has passed its end. Each loan keeps what is unpaid as state, and a
timer for the day on which it will have been late for too long unless it pays;
so an alert also comes on a day without entries. The watermark only moves with
arriving entries. ``end_day`` tells the stream that a day is over when nothing
else does.

Loans are looked after in groups: calling Python once for each of very many
loans would take far longer than the work itself.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanworks.functions.timeparts import MICROS_PER_DAY
from loanworks.plans.servicing import CLOSING_DAY, SERIOUS_DAYS
from loanworks.schemas import LOAN_LEDGER

ALERTS = "application_id long, alert_date date, overdue_cents long"
LOAN_GROUPS = 512
# By application: what is due and paid, the days on which the total due changed and those totals, (day, due, paid) of open
# days, and the day of the next alert if nothing more is paid. A loan that has had its alert keeps null.
GROUP_STATE = "loans string"
Entry = tuple[int, int, int]  # day, due, paid
LATENESS = "1 day"  # entries of a day may arrive in several files, but none after those of the day after the next
EPOCH = dt.date(1970, 1, 1)
MILLIS_PER_DAY = MICROS_PER_DAY // 1000


class LoanAccount:
    """What one loan owes and has paid, day by day; days are counted from 1970."""

    def __init__(self, due: int = 0, paid: int = 0, days: Iterable[int] = (), dues: Iterable[int] = ()):
        self.due, self.paid = due, paid
        self.days, self.dues = list(days), list(dues)  # the total due from each day on which it changed

    def book(self, day: int, due: int, paid: int) -> None:
        self.due += due
        self.paid += paid
        if due:
            self.days.append(day)
            self.dues.append(self.due)

    def serious_day(self) -> int | None:
        """The day on which the loan is seriously late if nothing more is paid."""
        since = next((day for day, due in zip(self.days, self.dues, strict=True) if due > self.paid), None)
        return None if since is None else since + SERIOUS_DAYS + 1

    def first_alert(self, entries: list[Entry]) -> tuple[int, int] | None:
        """When the loan first is seriously late if these are its only further entries, and what is overdue then."""
        ahead = LoanAccount(self.due, self.paid, self.days, self.dues)
        for day, due, paid in entries:
            serious = ahead.serious_day()
            if serious is not None and serious < day:
                break
            ahead.book(day, due, paid)
            serious = ahead.serious_day()  # a returned payment can make a loan late since long ago
            if serious is not None and serious <= day:
                return day, ahead.due - ahead.paid
        serious = ahead.serious_day()
        return None if serious is None else (serious, ahead.due - ahead.paid)


def _look_at(known: list, new: list[Entry], settled: int, closing: int) -> tuple[list | None, tuple[int, int] | None]:
    """What is kept of a loan after its ``new`` entries and the ``settled`` days, and its alert if it is due."""
    due, paid, days, dues, waiting, _ = known
    account = LoanAccount(due, paid, days, dues)
    totals: dict[int, tuple[int, int]] = {}
    for day, owed, got in [*waiting, *new]:
        before = totals.get(day, (0, 0))
        totals[day] = (before[0] + owed, before[1] + got)
    entries = [(day, *totals[day]) for day in sorted(totals)]
    alert = account.first_alert(entries)
    if alert and alert[0] <= min(settled, closing):
        return None, alert
    for entry in entries:
        if entry[0] <= settled:
            account.book(*entry)
    coming = alert[0] if alert and alert[0] <= closing else None
    return [account.due, account.paid, account.days, account.dues, [e for e in entries if e[0] > settled], coming], None


def _watch(closing: int):
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Add the new entries of a group of loans, and look again at those whose time has run out."""
        new: dict[int, list[Entry]] = {}
        for frame in frames:
            if pd.isna(key[0]):
                continue
            by_day = frame[frame["day"] <= closing].groupby(["application_id", "day"], as_index=False)[["due", "paid"]].sum()
            for loan, *entry in zip(*[by_day[c].tolist() for c in ("application_id", "day", "due", "paid")], strict=True):
                new.setdefault(loan, []).append(tuple(entry))
        if pd.isna(key[0]):
            return
        loans = {int(loan): known for loan, known in json.loads(state.get[0]).items()} if state.exists else {}
        settled = state.getCurrentWatermarkMs() // MILLIS_PER_DAY - 1
        alerts = []
        for loan in [*new, *(x for x, known in loans.items() if x not in new and known and (known[4] or (known[5] is not None and known[5] <= settled)))]:
            known = loans.get(loan, [0, 0, [], [], [], None])
            if known is not None:
                loans[loan], alert = _look_at(known, new.get(loan, []), settled, closing)
                if alert:
                    alerts.append((loan, EPOCH + dt.timedelta(days=alert[0]), alert[1]))
        state.update((json.dumps(loans, separators=(",", ":")),))
        coming = min((known[5] for known in loans.values() if known and known[5] is not None), default=None)
        if coming is not None:
            state.setTimeoutTimestamp((coming + 1) * MILLIS_PER_DAY)
        if alerts:
            yield pd.DataFrame(alerts, columns=["application_id", "alert_date", "overdue_cents"])

    return run


def ledger_entries(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming read of ledger files from ``landing``, oldest first."""
    return spark.readStream.schema(LOAN_LEDGER).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def end_day(spark: SparkSession, landing: str, day: dt.date = CLOSING_DAY) -> None:
    """Let the stream know that it has every entry up to ``day``, so that alerts due by then are given.

    Adds an entry without a loan or an amount to ``landing``, dated late enough to move the
    watermark past that day. Entries of earlier days that arrive after it are ignored.
    """
    at = dt.datetime.combine(day + dt.timedelta(days=3), dt.time(), dt.timezone.utc)
    spark.createDataFrame([(-1, None, "END", None, at)], LOAN_LEDGER).coalesce(1).write.mode("append").parquet(landing)


def delinquency_alerts(ledger: DataFrame, closing: dt.date = CLOSING_DAY) -> DataFrame:
    """The first day on which each loan is more than SERIOUS_DAYS days past due, and what it owes then.

    ``ledger`` is a stream of entries in order of ``booked_at``. Copies of an entry count
    once. Entries without a loan or an amount do not count, nor do those after
    ``closing``. A loan raises one alert, even if it recovers and falls behind again.
    """
    # Entries that do not count stay in the stream, because they move the watermark too.
    amount = lambda kind: F.coalesce(F.when(F.col("entry_type") == kind, F.col("amount_cents").cast("long")), F.lit(0)).alias(kind.lower())
    day = F.floor(F.unix_micros("booked_at") / MICROS_PER_DAY).alias("day")
    entries = ledger.withWatermark("booked_at", LATENESS).dropDuplicates(["entry_id", "booked_at"])
    loan = F.col("application_id")
    group = F.when(loan.isNotNull(), F.pmod(F.xxhash64(loan), F.lit(LOAN_GROUPS))).alias("loans")
    # Missing applications get a number, so that the others stay whole numbers in pandas; their group is left out.
    numbered = F.coalesce(loan, F.lit(0)).alias("application_id")
    return entries.select(group, numbered, "booked_at", day, amount("DUE"), amount("PAID")).groupBy("loans").applyInPandasWithState(
        _watch((closing - EPOCH).days), ALERTS, GROUP_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def watch_ledger(ledger: DataFrame, output: str, checkpoint: str, closing: dt.date = CLOSING_DAY, available_now: bool = True) -> StreamingQuery:
    """Append each alert to the Parquet table ``output``, once, also over restarts with the same ``checkpoint``."""
    writer = (
        delinquency_alerts(ledger, closing).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", output)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
