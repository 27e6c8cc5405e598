"""booksmith: household books kept at scale, as Spark jobs.

The library folds overlapping bank exports into a master ledger, learns
categories from history, removes duplicates while keeping annotated rows,
posts adjustments that reconcile booked totals with reported balances,
reads balances out of stored net-worth pages, plans folder syncs and trains
a category classifier.  Every step is a DataFrame -> DataFrame function;
reading and writing happen at the edges (``sources``), composite runs live
in ``plans``, incremental runs in ``streaming`` and table-bound entry points
in ``jobs``.
"""

__version__ = "0.1.0"
