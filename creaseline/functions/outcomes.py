"""The outcome model: seven run values and the wicket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run values off the bat that form the outcome vector.
RUN_VALUES = list(range(7))

# Dismissal kinds that count as the bowler's wicket. A run out and a retired
# batter are not wickets.
WICKET_KINDS = ["lbw", "caught", "caught and bowled", "bowled", "stumped",
                "hit wicket", "obstructing the field"]


def is_wicket_kind(kind: Column) -> Column:
    """True exactly for a wicket kind (already trimmed and lower-cased)."""
    return F.coalesce(kind.isin(*WICKET_KINDS), F.lit(False))


def prob_cols(prefix: str = "p") -> list[str]:
    return [f"{prefix}{r}" for r in RUN_VALUES]
