"""Tables written to the cluster's shared folder between the steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from booksmith.session import new_output_dir


def staged(frame: DataFrame, kind: str) -> DataFrame:
    """The same rows, read back from files in the shared folder.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and the optimizer
    knows the table's true size.
    """
    path = new_output_dir(frame.sparkSession, f"stages/{kind}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
