"""Month-end balances, card statements, recurring charges and the rule backtest against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

import pytest

from booksmith.jobs import dashboard, ledger, reports
from booksmith.operators import backtest
from booksmith.operators import dashboard as views
from booksmith.schemas import LEDGER_SCHEMA, REFRESHED_SCHEMA

ZERO = Decimal("0.00")


def next_month(month):
    return (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


@pytest.fixture(scope="module")
def rows(spark):
    """A made-up refreshed ledger with undated rows, null amounts and quiet months."""
    random, made = Random(2), []
    accounts = {f"A{i}": (random.choice(["Cash", "Credit", "Credit", "credit "]), random.choice([None, 0, 1, 15, 29, 30, 31]), random.choice([None, 0.0, 500.0]))
                for i in range(30)}
    for i in range(2500):
        account = random.choice(list(accounts))
        kind, day, limit = accounts[account]
        start = dt.date(2023, 1, 1) + dt.timedelta(days=31 * int(account[1:]) % 200)
        date = random.choice([None] + [start + dt.timedelta(days=random.choice([0, 30, 61, 91, 200, 320, random.randint(0, 400)]))] * 30)
        amount = random.choice([None] + [Decimal(random.randint(-5000, 4000)) / 100] * 20)
        made.append((i, date, account, random.choice(["Gym", "Gym", "Shop", "Adjustment"]), amount and abs(amount), amount, "Expense", "", "", "",
                     random.random() < 0.02, False, kind, "", day, random.choice([True]), limit))
    made.append((9999, None, "only undated", "Gym", Decimal(1), Decimal(1), "Income", "", "", "", False, False, "Credit", "", 5, None, 1.0))
    return made


@pytest.fixture(scope="module")
def refreshed(spark, rows):
    return spark.createDataFrame(rows, REFRESHED_SCHEMA).repartition(5)


def by_account(rows):
    found = defaultdict(list)
    for r in rows:
        found[r[2]].append((r[1], r[5] or ZERO, r))
    return {a: x for a, x in found.items() if any(d for d, _, _ in x)}


def test_month_end_balances(refreshed, rows):
    last, expected = max(r[1] for r in rows if r[1]), []
    for account, booked in by_account(rows).items():
        month = min(d for d, _, _ in booked if d).replace(day=1)
        while month <= last:
            until = next_month(month)
            expected.append((account, booked[0][2][12], month, sum((a for d, a, _ in booked if d and month <= d < until), ZERO),
                             sum((a for d, a, _ in booked if not d or d < until), ZERO)))
            month = until
    assert sorted(map(tuple, views.monthly_account_balances(refreshed).collect())) == sorted(expected)
    assert views.monthly_account_balances(refreshed.where("false")).collect() == []


def test_card_statements(refreshed, rows):
    last, expected = max(r[1] for r in rows if r[1]), []
    for account, booked in by_account(rows).items():
        kind, day, limit = booked[0][2][12], booked[0][2][14], booked[0][2][16]
        if kind != "Credit" or not day:
            continue
        first, month, before, owed_before = min(d for d, _, _ in booked if d), min(d for d, _, _ in booked if d).replace(day=1), dt.date.min, None
        while month <= last:
            closing = min(month + dt.timedelta(days=day - 1), next_month(month) - dt.timedelta(days=1))
            month = next_month(month)
            if closing < first:
                before = closing
                continue
            if closing > last:
                break
            inside = [a for d, a, _ in booked if d and before < d <= closing]
            spent, paid = -sum((a for a in inside if a < 0), ZERO), sum((a for a in inside if a > 0), ZERO)
            owed = -sum((a for d, a, _ in booked if not d or d <= closing), ZERO)
            carried = max(owed_before - paid, ZERO) if owed_before is not None else ZERO
            expected.append((account, closing, True, spent, paid, owed, carried, float(owed) / limit if limit else None))
            before, owed_before = closing, owed
    found = sorted(map(tuple, views.card_statements(refreshed).collect()))
    assert [r[:7] for r in found] == [r[:7] for r in sorted(expected)]
    assert [r[7] for r in found] == pytest.approx([r[7] for r in sorted(expected)])
    assert len(found) > 50


def test_recurring_charges(refreshed, rows):
    charges, flagged, expected = defaultdict(Counter), set(), []
    for r in rows:
        if r[3] != "Adjustment":
            flagged |= {(r[2], r[3])} if r[10] else set()
            if r[1] and r[5] and r[5] < 0:
                charges[r[2], r[3]][r[1]] += -r[5]
    for key, days in charges.items():
        series = [max(days)]
        while earlier := [d for d in days if d < series[-1]]:
            if not 25 <= (series[-1] - max(earlier)).days <= 35:
                break
            series.append(max(earlier))
        if len(series) >= 2:
            expected.append((*key, len(series), series[-1], series[0], days[series[0]], key in flagged))
    assert sorted(map(tuple, views.find_subscriptions(refreshed, least_days=2).collect())) == sorted(expected)
    assert len(expected) > 5


def test_last_month_end_equals_the_reported_balance(spark, sf001):
    balances = dashboard.monthly_account_balances(spark, sf001).toPandas()
    latest = balances.sort_values("month").groupby("account").last()
    assert latest["month"].nunique() == 1
    checked = reports.verify_reconciled(spark, sf001).toPandas()
    assert len(checked) and (latest.loc[checked["account"], "closing_balance"].to_numpy() == checked["balance"].to_numpy()).all()


def test_backtest(spark):
    random, made = Random(6), []
    pairs = [("Food", "Shop"), ("Food", "Cafe"), ("", ""), ("Fun", "Event"), ("Food", "")]
    for i in range(1500):
        date = random.choice([None] + [dt.date(2023, random.randint(1, 9), random.randint(1, 28))] * 20)
        made.append((i, date, random.choice("AB"), random.choice("xyz"), None, None, random.choice(["Expense", "Income"]), *random.choices(pairs, [5, 4, 3, 3, 1])[0], "",
                     False, False, "", "", None, None))
    expected = defaultdict(Counter)
    for r in made:
        if r[1] and r[7] and r[8]:
            month = r[1].replace(day=1)
            votes = Counter(e[7:9] for e in made if e[1] and e[1] < month and (e[2], e[3], e[6]) == (r[2], r[3], r[6]))
            top = [p for p, n in votes.items() if n == max(votes.values())]
            kind = "tied" if len(top) > 1 else "none" if not top or not top[0][0] or top[0][1] == "Event" else "right" if top[0] == r[7:9] else "wrong"
            expected[month][kind] += 1
    booked = spark.createDataFrame(made, LEDGER_SCHEMA)
    found = {r.month: r for r in backtest.backtest_rules(booked).collect()}
    assert {m: (r.n_scored, r.n_correct, r.n_wrong, r.n_tied, r.n_no_rule) for m, r in found.items()} == {
        m: (c.total(), c["right"], c["wrong"], c["tied"], c["none"]) for m, c in expected.items()}
    earlier = {r.month: r for r in backtest.backtest_rules(booked.where("txn_date < '2023-06-01'")).collect()}
    assert earlier and all(found[m] == r for m, r in earlier.items())


def test_refresh_from_stored_files(spark, sf001, tmp_path):
    rows = ledger.refresh_from_exports_folder(spark, sf001, str(tmp_path / "new")).select("id", "txn_date").toPandas()
    assert sorted(rows["id"]) == list(range(len(rows)))
    with pytest.raises(ValueError, match="already holds a ledger"):
        ledger.refresh_from_exports_folder(spark, sf001, str(tmp_path / "new"))
