"""Previewing a few rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; by ``order_by`` when given (a top-n, not a global sort),
    otherwise whichever rows Spark reaches first."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def log_preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None,
                logger: logging.Logger | None = None) -> list:
    """Fetch at most ``n`` rows of ``df`` (a bounded action) and log them, one per line."""
    rows = preview(df, n, order_by).collect()
    log = logger or logging.getLogger("enrichflow")
    log.info("preview of %d row(s): %s", len(rows), ", ".join(df.columns))
    for row in rows:
        log.info("  %s", tuple(row))
    return rows
