"""Literal values the ledger refresh depends on, gathered as settings.

The defaults reproduce the behaviour of the household-books scripts this
library re-expresses; callers may override any of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RefreshSettings:
    # Days before the ledger's latest date that exported rows may still arrive.
    lookback_days: int = 5
    # A learned rule whose winning subcategory is this value is discarded.
    excluded_rule_subcategory: str = "Event"
    # Filling a blank row with this subcategory marks it as a subscription.
    subscription_subcategory: str = "Membership"
    # Feed rows of this account type are not appended (their balance is reconciled instead).
    excluded_feed_account_type: str = "Investment"
    # Account types whose booked totals are reconciled with reported balances.
    reconciled_account_types: tuple[str, ...] = ("Investment", "Loan")
    # Adjustment row labels: item, subcategory, and the types for a positive / other gap.
    adjustment_item: str = "Adjustment"
    adjustment_subcategory: str = "Balance Change"
    adjustment_income_type: str = "Income3"
    adjustment_expense_type: str = "Expense3"
    # Transaction types of exported rows: negative amounts are expenses, the rest income.
    expense_type: str = "Expense"
    income_type: str = "Income"
    # Text cells that mean "blank" in the stored ledger.
    blank_tokens: tuple[str, ...] = ("NaN", "nan")
    # Hash buckets that split one date's rows when numbering the ledger.
    id_buckets: int = 64


DEFAULT_SETTINGS = RefreshSettings()


@dataclass(frozen=True)
class SyncSettings:
    # A file with this name is always uploaded: the local ledger is the master copy.
    pinned_names: tuple[str, ...] = ("Master Ledger.xlsx",)


@dataclass(frozen=True)
class ClassifierSettings:
    years: tuple[int, ...] = (2022, 2023)
    test_fraction: float = 0.2
    seed: int = 42
    num_trees: int = 100
    max_depth: int = 8
    # How tree models take the categorical fields: "categorical" features or "indicators".
    tree_encoding: str = "categorical"
    label_separator: str = ":"
    categorical: tuple[str, ...] = ("account", "item", "txn_type", "account_type")
    # Fields with an open-ended number of values, and the buckets that each is hashed into.
    hashed: tuple[str, ...] = ("account", "item")
    hash_buckets: int = 512
    # Partitions of the training rows, and each tree task's memory for split statistics: both
    # decide what the trees see together, so they don't follow the machine.
    training_partitions: int = 32
    tree_memory_mb: int = 32
    numeric: tuple[str, ...] = ("signed_amount", "year", "month", "day", "weekday")
    extra_models: tuple[str, ...] = field(default=("decision_tree", "logistic"))
