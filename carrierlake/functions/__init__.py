"""Column helpers: decoders, derived measures and exact decimal rounding."""

from carrierlake.functions.columns import (
    age_band,
    churn_category,
    churn_risk_score,
    date_lit,
    dec,
    decode_flag,
    epoch_days_to_date,
    epoch_ms_to_timestamp,
    full_name,
    is_live,
    mean_half_up,
    month_start,
    normalize_email,
    pct_half_up,
    poor_quality,
    priority_weight,
    round_money,
    rounded_ratio,
    tenure_days,
    timestamp_to_epoch_ms,
    utc_date,
)

__all__ = [
    "age_band", "churn_category", "churn_risk_score", "date_lit", "dec", "decode_flag",
    "epoch_days_to_date", "epoch_ms_to_timestamp", "full_name", "is_live", "mean_half_up",
    "month_start", "normalize_email", "pct_half_up", "poor_quality", "priority_weight",
    "round_money", "rounded_ratio", "tenure_days", "timestamp_to_epoch_ms", "utc_date",
]
