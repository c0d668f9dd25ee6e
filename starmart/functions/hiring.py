"""Hiring rules as column expressions: outcome flag, experience bands, labels, rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.defaults import (
    HIRED_LABEL, HIRED_THRESHOLD, NOT_HIRED_LABEL, YOE_BAND_LABELS, YOE_BIN_EDGES,
)
from starmart.functions.text import _col


def hired_flag(code_score: Column | str, interview_score: Column | str,
               threshold: float = HIRED_THRESHOLD) -> Column:
    """1 when both scores are at least ``threshold``; 0 otherwise, also when a score is null."""
    a, b = _col(code_score), _col(interview_score)
    return F.when((a >= threshold) & (b >= threshold), F.lit(1)).otherwise(F.lit(0))


def yoe_band_bins(yoe: Column | str, edges: Sequence[float] = YOE_BIN_EDGES,
                  labels: Sequence[str] = YOE_BAND_LABELS) -> Column:
    """Right-closed bins (edges[i], edges[i+1]] named by ``labels``; values
    outside all bins get no band (null)."""
    yoe = _col(yoe)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (yoe > lo) & (yoe <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def yoe_band_case(yoe: Column | str) -> Column:
    """Reporting experience range: '0-2' below 3 (negatives included),
    '3-5', '6-10', and '11+' for everything else."""
    yoe = _col(yoe)
    return (F.when(yoe < 3, F.lit("0-2"))
            .when(yoe.between(3, 5), F.lit("3-5"))
            .when(yoe.between(6, 10), F.lit("6-10"))
            .otherwise(F.lit("11+")))


def band_rank(label: Column | str, labels: Sequence[str] = YOE_BAND_LABELS) -> Column:
    """Sort rank of an experience range; unlisted labels sort last."""
    label = _col(label)
    expr = None
    for i, name in enumerate(labels[:-1], start=1):
        expr = F.when(label == name, F.lit(i)) if expr is None else expr.when(label == name, F.lit(i))
    return expr.otherwise(F.lit(len(labels)))


def hired_label(hired: Column | str) -> Column:
    """'Hired' for the stored outcome 1, 'Not hired' for any other value."""
    return F.when(_col(hired) == 1, F.lit(HIRED_LABEL)).otherwise(F.lit(NOT_HIRED_LABEL))


def rate_pct(part: Column | str, total: Column | str) -> Column:
    """100 * part / total, the exact ratio rounded half up to 2 decimals.

    Computed in integers as floor((20000 * part + total) / (2 * total)) / 100,
    so binary fractions cannot flip a tie. ``total`` must be positive.
    """
    p, n = _col(part).cast("long"), _col(total).cast("long")
    num = p * 20000 + n
    den = n * 2
    floor_q = F.call_function("div", num - F.pmod(num, den), den)
    return floor_q / F.lit(100.0)


def mean_half_up(x: Column | str, scale: int = 2) -> Column:
    """Aggregate: mean of the non-null values, rounded half up to ``scale``.

    Rounding works on the shortest decimal text of the mean, so 4.125 gives
    4.13 although many such ties have no exact binary form.
    """
    return F.round(F.avg(_col(x)), scale)
