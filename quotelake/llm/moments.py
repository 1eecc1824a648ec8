"""Sums of array-valued measures over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals(rows: DataFrame, measure: Callable[[pd.DataFrame], np.ndarray], kind: str = "double") -> np.ndarray:
    """Add up ``measure`` (batch of rows to a flat array of fixed length) over
    all rows.  Tasks add their batches, Spark adds the tasks' sums entry by
    entry, and the driver gets one array.  ``kind`` is the SQL type of an entry.
    A table without rows gives an empty array.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"entry": np.arange(len(total)), "value": total})

    found = (rows.mapInPandas(add, f"entry int, value {kind}")
             .groupBy("entry").agg(F.sum("value").alias("value")).toPandas())
    return found.sort_values("entry")["value"].to_numpy()


def stacked(vectors: pd.Series) -> np.ndarray:
    """Integer vectors of one length as the rows of a matrix."""
    return np.stack(vectors.to_numpy()).astype(np.int64) if len(vectors) else np.empty((0, 0), np.int64)
