"""Numeric expressions: rounding, reproducible draws and score normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round4(x: Column) -> Column:
    """Round half up to four decimals, robust to binary near-ties.

    ``floor(x * 1e4 + 0.5 + 1e-7) / 1e4``: the tiny bias makes values such as
    0.12345 (stored as 0.1234499..) round up, as decimal rounding would.
    """
    return F.floor(x * F.lit(1e4) + F.lit(0.5) + F.lit(1e-7)).cast("double") / F.lit(1e4)


def uniform_from_key(seed: Column | str | int, *keys: Column) -> Column:
    """A reproducible number in [0, 1) from a seed and a row key.

    The first 8 hex digits of ``md5(seed ':' key ...)`` read as an unsigned
    32-bit integer, divided by 2^32. Same seed and key, same draw, on any
    partitioning.
    """
    s = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat_ws(":", s, *[k.cast("string") for k in keys]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)


def cumulative(cols: list[Column]) -> list[Column]:
    """Prefix sums, added left to right."""
    out, acc = [], None
    for c in cols:
        acc = c if acc is None else acc + c
        out.append(acc)
    return out


def sampled_runs(cdf: list[Column], u: Column) -> Column:
    """Inverse-CDF draw: the number of entries ``c <= u * c_last``.

    Scaling by the last entry makes rounding in the CDF harmless; an all-zero
    distribution draws nothing (null).
    """
    last = cdf[-1]
    target = u * last
    count = None
    for c in cdf:
        term = F.when(c <= target, F.lit(1)).otherwise(F.lit(0))
        count = term if count is None else count + term
    return F.when(last > 0, count.cast("int"))


def _finite(c: Column) -> Column:
    return ~(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))


def normalize_runs(scores: list[Column]) -> list[Column]:
    """Turn seven raw run scores into probabilities.

    Every score is shifted by ``abs(min)`` (also when the minimum is positive),
    then divided by the shifted total; a zero total gives seven zeros, and any
    non-finite score gives nulls.
    """
    m = F.least(*scores)
    shifted = [s + F.abs(m) for s in scores]
    total = None
    for s in shifted:
        total = s if total is None else total + s
    all_finite = None
    for s in scores:
        f = _finite(s)
        all_finite = f if all_finite is None else (all_finite & f)
    return [F.when(all_finite, F.when(total == 0, F.lit(0.0)).otherwise(s / total)) for s in shifted]


def damp_wicket(w: Column, cap: float = 0.5, factor: float = 0.7) -> Column:
    """Bring a raw wicket score into [0, cap].

    Negative becomes 0; at most ``cap`` is kept; above it is multiplied by
    ``factor`` until it is at most ``cap`` (so 0.51 gives 0.357). Non-finite
    scores give null. The number of multiplications is computed in closed form
    and then applied one multiplication at a time so the result equals
    repeated multiplication bit for bit.
    """
    steps = F.ceil(F.log(F.lit(cap) / w) / F.log(F.lit(factor))).cast("int")
    repeated = F.aggregate(
        F.sequence(F.lit(0), F.greatest(steps, F.lit(0)) + F.lit(1)), w,
        lambda acc, _: F.when(acc > F.lit(cap), acc * F.lit(factor)).otherwise(acc))
    return (F.when(~_finite(w), F.lit(None).cast("double"))
            .when(w < 0, F.lit(0.0))
            .when(w <= F.lit(cap), w)
            .otherwise(repeated))
