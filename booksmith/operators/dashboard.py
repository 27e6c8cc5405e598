"""Summaries of the ledger for the spending dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booksmith.schemas import MONEY
from booksmith.settings import DEFAULT_SETTINGS, RefreshSettings


def cash_flow(ledger: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Dated rows that are money in or out, not balance adjustments."""
    adjustments = (settings.adjustment_income_type, settings.adjustment_expense_type)
    return ledger.where(F.col("txn_date").isNotNull() & ~F.col("txn_type").isin(*adjustments))


def monthly_category_totals(ledger: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per calendar month and category pair: rows, money in, money spent and the net."""
    signed = F.col("signed_amount")
    return (cash_flow(ledger, settings)
            .groupBy(F.trunc("txn_date", "month").alias("month"), "category", "subcategory")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum(F.when(signed > 0, signed)), F.lit(0)).cast(MONEY).alias("money_in"),
                 F.coalesce(-F.sum(F.when(signed < 0, signed)), F.lit(0)).cast(MONEY).alias("money_out"),
                 F.coalesce(F.sum(signed), F.lit(0)).cast(MONEY).alias("net")))


def subscription_summary(ledger: DataFrame) -> DataFrame:
    """Per account and item flagged as a subscription: charges, span, latest charge and total."""
    latest = F.max(F.struct("txn_date", "id", "signed_amount"))
    return (ledger.where(F.col("is_subscription") & F.col("txn_date").isNotNull())
            .groupBy("account", "item")
            .agg(F.count(F.lit(1)).alias("n_charges"), F.min("txn_date").alias("first_date"),
                 latest.alias("_latest"), F.sum("signed_amount").cast(MONEY).alias("total"))
            .select("account", "item", "n_charges", "first_date",
                    F.col("_latest.txn_date").alias("last_date"),
                    F.col("_latest.signed_amount").alias("last_amount"), "total"))


def monthly_account_balances(ledger: DataFrame) -> DataFrame:
    """Booked balance of every account at each month's end, quiet months included.

    Months run from the account's first dated row to the latest date of all accounts. Rows without a date
    count in every balance; an account with no other rows is left out. Null amounts count as 0.
    """
    sums = (ledger.groupBy("account", F.trunc("txn_date", "month").alias("month"))
            .agg(F.max("account_type").alias("account_type"), F.coalesce(F.sum("signed_amount"), F.lit(0)).cast("decimal(38,2)").alias("total")))
    last_month = ledger.agg(F.trunc(F.max("txn_date"), "month")).scalar()
    # From here on there is one row per account and month, however many rows a busy account has.
    account = Window.partitionBy("account")
    in_order = account.orderBy("month")
    # Null sorts first, so the running total holds the undated rows from the start.
    booked = (sums.withColumn("closing", F.sum("total").over(in_order)).withColumn("next_month", F.lead("month").over(in_order))
              .where(F.col("month").isNotNull()))
    until = F.coalesce(F.add_months("next_month", -1), last_month)
    months = booked.select("*", F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("at"))
    change = F.when(F.col("at") == F.col("month"), F.col("total")).otherwise(F.lit(0))
    return months.select("account", "account_type", F.col("at").alias("month"), change.cast(MONEY).alias("net_change"), F.col("closing").cast(MONEY).alias("closing_balance"))


def _closing_on_or_after(day: F.Column, statement_day: F.Column) -> F.Column:
    """The first statement closing that isn't before a day; short months close on their last day."""
    def in_month(first: F.Column) -> F.Column:
        return F.least(F.date_add(first, statement_day - 1), F.last_day(first))

    this_month = F.trunc(day, "month")
    return F.when(day <= in_month(this_month), in_month(this_month)).otherwise(in_month(F.add_months(this_month, 1)))


def card_statements(ledger: DataFrame) -> DataFrame:
    """Every closed statement of each credit card with a statement day from 1 to 31.

    A statement covers the days after the previous closing up to its own. Statements without a transaction
    are there too, from the card's first dated row to the last closing that the ledger's latest date reaches.
    Rows without a date count in what is owed from the start. Null amounts count as 0.
    """
    signed, day = F.col("signed_amount"), F.col("statement_day")
    cards = ledger.where((F.col("account_type") == "Credit") & day.between(1, 31))
    sums = (cards.groupBy("account", "statement_day", _closing_on_or_after(F.col("txn_date"), day).alias("closing"))
            .agg(F.max("pay_in_full").alias("pay_in_full"), F.max("credit_limit").alias("credit_limit"),
                 *[F.coalesce(F.sum(F.when(sign, F.abs(signed))), F.lit(0)).cast("decimal(38,2)").alias(name) for name, sign in (("spent", signed < 0), ("paid_in", signed > 0))]))
    last_date = ledger.agg(F.max("txn_date")).scalar()
    in_order = Window.partitionBy("account").orderBy("closing")
    booked = (sums.withColumn("owed", F.sum(F.col("spent") - F.col("paid_in")).over(in_order)).withColumn("next_closing", F.lead("closing").over(in_order))
              .withColumn("first_closing", F.min("closing").over(Window.partitionBy("account"))).where(F.col("closing").isNotNull()))
    until = F.coalesce(F.add_months(F.trunc("next_closing", "month"), -1), F.greatest(F.trunc(last_date, "month"), F.trunc("closing", "month")))
    months = booked.select("*", F.explode(F.sequence(F.trunc("closing", "month"), until, F.expr("interval 1 month"))).alias("at"))
    closed = months.withColumn("closing_date", _closing_on_or_after(F.col("at"), day)).where(F.col("closing_date") <= last_date)
    busy = F.col("closing_date") == F.col("closing")
    amounts = {name: F.when(busy, F.col(name)).otherwise(F.lit(0)) for name in ("spent", "paid_in")}
    # What was owed before, less what was paid since, is what is owed now without the new spending.
    carried = F.when(F.col("closing_date") == F.col("first_closing"), F.lit(0)).otherwise(F.greatest(F.col("owed") - amounts["spent"], F.lit(0)))
    return closed.select("account", "closing_date", "pay_in_full", *[c.cast(MONEY).alias(n) for n, c in amounts.items()], F.col("owed").cast(MONEY).alias("owed"),
                         carried.cast(MONEY).alias("carried_over"), F.when(F.col("credit_limit") > 0, F.col("owed").cast("double") / F.col("credit_limit")).alias("limit_used"))


def find_subscriptions(ledger: DataFrame, settings: RefreshSettings = DEFAULT_SETTINGS, least_days: int = 4) -> DataFrame:
    """Charges that recur every month up to now: per account and item, the latest series of charge days.

    In a series each charge day comes 25 to 35 days after the one before it. Several charges on a day count
    as one charge day. `flagged` tells whether any row of the item is marked as a subscription.
    """
    spent = F.when((F.col("signed_amount") < 0) & F.col("txn_date").isNotNull(), -F.col("signed_amount"))
    days = (ledger.where(F.col("item") != settings.adjustment_item)
            .groupBy("account", "item", F.when(spent.isNotNull(), F.col("txn_date")).alias("day"))
            .agg(F.sum(spent).alias("amount"), F.max("is_subscription").alias("flagged")))
    item = Window.partitionBy("account", "item")
    gap = F.datediff("day", F.lag("day").over(item.orderBy("day")))
    # Null days sort first: they have no charges but may carry the flag.
    series = (days.withColumn("flagged", F.max("flagged").over(item)).withColumn("starts", F.coalesce(~gap.between(25, 35), F.lit(True)).cast("int"))
              .where(F.col("day").isNotNull()).withColumn("later", F.sum("starts").over(item.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1))))
    return (series.where(F.coalesce("later", F.lit(0)) == 0).groupBy("account", "item")
            .agg(F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                 F.max_by("amount", "day").cast(MONEY).alias("last_amount"), F.max("flagged").alias("flagged"))
            .where(F.col("n_days") >= least_days))
