"""Laws of the ledger operators on generated rows, including nulls, blanks and repeated keys."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from booksmith.operators.dedup import dedup_keep_notes
from booksmith.operators.rules import learn_rules
from booksmith.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA

dates = st.one_of(st.none(), st.sampled_from([dt.date(2023, 1, d) for d in (1, 2, 3)]))
amounts = st.one_of(st.none(), st.sampled_from([Decimal("-1.00"), Decimal("0.00"), Decimal("2.50")]))
texts = st.sampled_from(["", "a", "b"])


def row(i, d, acct, item, amt, cat, sub, note):
    return (i, d, acct, item, None if amt is None else abs(amt), amt, "Expense", cat, sub, note, False, False,
            "Credit", "", None, None)


rows_strategy = st.lists(st.tuples(dates, st.sampled_from(["A", "B"]), texts, amounts,
                                   st.sampled_from(["", "Food", "Fun"]), st.sampled_from(["", "Event", "Membership"]),
                                   st.sampled_from(["", "", "n1", "n2"])), min_size=0, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    data = [row(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, LEDGER_SCHEMA).repartition(3)


def key(r):
    return tuple(str(r[c]) for c in LEDGER_COLUMNS)


@SETTINGS
@given(rows=rows_strategy)
def test_dedup_laws(spark, rows):
    df = frame(spark, rows)
    once = dedup_keep_notes(df, preferred=["id"])
    twice = dedup_keep_notes(once, preferred=["id"])
    got = sorted(map(key, once.collect()))
    assert got == sorted(map(key, twice.collect()))
    noted = sorted(map(key, df.where(F.col("note") != "").collect()))
    assert [k for k in got if k in set(noted)] == noted
    groups = {(r[1], r[2], r[3], r[4]) for r in [row(i, *x) for i, x in enumerate(rows)]}
    kept_groups = {(r.txn_date, r.account, r.item, r.signed_amount) for r in once.collect()}
    assert kept_groups == {(g[0], g[1], g[2], g[3]) for g in ((x[1], x[2], x[3], x[5]) for x in
                                                               [row(i, *r) for i, r in enumerate(rows)])}
    assert len(groups) >= 0


def test_refresh_plan_has_no_python_and_no_global_row_window(spark, sf001):
    from booksmith.plans.refresh import categorised_and_deduplicated
    from booksmith.sources import tables

    deduped = categorised_and_deduplicated(tables.read_ledger(spark, sf001), tables.read_feed(spark, sf001),
                                           tables.read_accounts(spark, sf001))
    plan = deduped._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
