"""Per-row scores of a postal-code month.

Each function takes count columns and returns a ``DoubleType`` column. The ``+ 1`` in the
denominators is part of each definition: it keeps the score defined when a feed is silent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sync_gap(bio_total: Column | str = "bio_total", demo_total: Column | str = "demo_total") -> Column:
    """Feed sync gap ``|bio - demo| / (bio + demo + 1)``, in [0, 1) and symmetric.

    Enrolment plays no part. A score above 0.8 means the larger feed exceeds nine times the
    smaller one plus four.
    """
    b, d = _c(bio_total), _c(demo_total)
    return F.abs(b - d).cast("double") / (b + d + F.lit(1))


def identity_churn(
    demo_adult: Column | str = "demo_adult",
    bio_adult: Column | str = "bio_adult",
    total_txn: Column | str = "total_txn",
) -> Column:
    """Adult update share ``(demo_adult + bio_adult) / (total_txn + 1)``."""
    return (_c(demo_adult) + _c(bio_adult)).cast("double") / (_c(total_txn) + F.lit(1))


def bio_distress(bio_adult: Column | str = "bio_adult", demo_adult: Column | str = "demo_adult") -> Column:
    """Smoothed adult biometric-to-demographic ratio ``bio_adult / (demo_adult + 1)``."""
    return _c(bio_adult).cast("double") / (_c(demo_adult) + F.lit(1))


def enrol_saturation(enrol_total: Column | str = "enrol_total", total_txn: Column | str = "total_txn") -> Column:
    """New-enrolment share ``enrol_total / (total_txn + 1)``; a low value means saturated."""
    return _c(enrol_total).cast("double") / (_c(total_txn) + F.lit(1))


def child_compliance(bio_child: Column | str = "bio_child", demo_child: Column | str = "demo_child") -> Column:
    """Child biometric compliance ``bio_child / (bio_child + demo_child + 1)``; 0 with no child activity."""
    b, d = _c(bio_child), _c(demo_child)
    return b.cast("double") / (b + d + F.lit(1))


def biometric_only(demo_adult: Column | str = "demo_adult") -> Column:
    """A month with no demographic adult activity, whatever the biometric activity."""
    return _c(demo_adult) == 0


def guarded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unsmoothed ``numerator / denominator`` when the denominator is positive, else null.

    Guarded so that ANSI mode never sees a division by zero.
    """
    n, d = _c(numerator), _c(denominator)
    return F.when(d > 0, n.cast("double") / d)


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places, ties to even, as ``rint(x * 10^d) / 10^d``.

    This matches NumPy and pandas rounding of binary doubles; Spark's ``round`` and
    ``bround`` work on the decimal expansion and can disagree on values such as 0.285.
    """
    scale = float(10**digits)
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)
