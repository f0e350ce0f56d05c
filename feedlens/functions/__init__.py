"""Column-level building blocks: date parsing, the per-row scores and rounding."""

from feedlens.functions.dates import month_of, month_text, parse_day
from feedlens.functions.scores import (
    bio_distress,
    biometric_only,
    child_compliance,
    enrol_saturation,
    guarded_ratio,
    identity_churn,
    round_half_even,
    sync_gap,
)

__all__ = [
    "parse_day",
    "month_of",
    "month_text",
    "sync_gap",
    "identity_churn",
    "bio_distress",
    "biometric_only",
    "enrol_saturation",
    "child_compliance",
    "guarded_ratio",
    "round_half_even",
]
