"""Labelled rows for training, and the split that keeps a quarter of them for tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def training_sample(rows: DataFrame, size: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``size`` rows outside the held-out quarter, chosen by a hash of their id; all if there are fewer."""
    own = rows.where(~held_out(doc_id))
    total = max(1, own.count())
    return own.where(F.pmod(F.xxhash64(doc_id, F.lit(1)), F.lit(total)) < size)
