"""Keep a small intermediate result so several consumers read it once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginflow.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder.

    Used for report-sized aggregates (one row per product, brand or channel)
    that both a report and its benchmark or total read: the order lines are
    scanned once, and the saved copy survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
