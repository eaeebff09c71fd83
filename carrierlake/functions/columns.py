"""Column -> Column helpers used by the staging, model and event jobs.

All helpers build JVM-side expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value: str | int, precision: int = 18, scale: int | None = None) -> Column:
    """A decimal literal (a Python float literal would turn arithmetic into doubles)."""
    d = Decimal(str(value))
    if scale is None:
        scale = max(0, -d.as_tuple().exponent)
    return F.lit(d).cast(f"decimal({precision},{scale})")


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value))


def is_live(op: ColumnOrName = "_cdc_op") -> Column:
    """A row is live unless its change op is 'd'; a NULL op counts as live."""
    return ~_c(op).eqNullSafe(F.lit("d"))


def decode_flag(c: ColumnOrName) -> Column:
    """Small-integer flag to boolean: 1 is true, other values false, NULL stays NULL."""
    return _c(c) == F.lit(1)


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def normalize_email(c: ColumnOrName) -> Column:
    """Trims surrounding blanks and lower-cases; NULL stays NULL."""
    return F.lower(F.trim(_c(c)))


def epoch_days_to_date(c: ColumnOrName) -> Column:
    return F.date_from_unix_date(_c(c).cast("int"))


def epoch_ms_to_timestamp(c: ColumnOrName) -> Column:
    return F.timestamp_millis(_c(c))


def timestamp_to_epoch_ms(c: ColumnOrName) -> Column:
    return F.unix_millis(_c(c))


def month_start(d: ColumnOrName) -> Column:
    return F.trunc(_c(d), "month")


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def tenure_days(signup: ColumnOrName, churn: ColumnOrName, as_of: str) -> Column:
    """Days from signup to churn, or to ``as_of`` for customers still active."""
    return F.datediff(F.coalesce(_c(churn), date_lit(as_of)), _c(signup))


def rounded_ratio(num: ColumnOrName, den: ColumnOrName, out_scale: int,
                  num_scale: int = 0, precision: int = 18) -> Column:
    """``num / den`` rounded to ``out_scale`` places, halves away from zero, exactly.

    ``num`` must hold an exact value with at most ``num_scale`` decimal places
    (an integer count or sum, or a decimal sum).  The quotient is formed in
    integer arithmetic, so there is no intermediate rounding step that could
    move a value across a half.  NULL when ``den`` is 0 or NULL.
    """
    n = (_c(num) * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    d = _c(den).cast("decimal(38,0)")
    shift = out_scale - num_scale
    if shift >= 0:
        n = (n * F.lit(10 ** shift)).cast("decimal(38,0)")
    else:
        d = (d * F.lit(10 ** (-shift))).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * F.lit(2) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q).cast("decimal(20,0)")
    scaled = signed * F.lit(Decimal(1).scaleb(-out_scale)) if out_scale else signed
    return F.when(d == 0, F.lit(None)).otherwise(scaled).cast(f"decimal({precision},{out_scale})")


def mean_half_up(c: ColumnOrName, out_scale: int, in_scale: int = 0, precision: int = 18) -> Column:
    """Aggregate: mean of non-NULL values, rounded exactly; NULL when there are none."""
    col = _c(c)
    return rounded_ratio(F.sum(col), F.count(col), out_scale, in_scale, precision)


def pct_half_up(part: ColumnOrName, whole: ColumnOrName, out_scale: int = 2, precision: int = 12) -> Column:
    """100 x part / whole, rounded exactly; NULL when whole is 0."""
    return rounded_ratio(_c(part) * F.lit(100), whole, out_scale, 0, precision)


def round_money(c: ColumnOrName, precision: int = 18) -> Column:
    """Round a decimal to cents, halves away from zero."""
    return F.round(_c(c), 2).cast(f"decimal({precision},2)")


def age_band(age: ColumnOrName) -> Column:
    """Age band; below 25 (under 18 included) is '18-24', NULL falls into '65+'."""
    a = _c(age)
    return (F.when(a < 25, "18-24").when(a < 35, "25-34").when(a < 45, "35-44")
            .when(a < 55, "45-54").when(a < 65, "55-64").otherwise("65+"))


# Churn-reason keyword rules, first match wins (case-insensitive substring):
# (keywords, category)
CHURN_CATEGORY_RULES = (
    (("price", "competitor"), "Price / Competitor"),
    (("network", "quality"), "Network Quality"),
    (("service", "support"), "Customer Service"),
    (("relocation", "move"), "Relocation"),
    (("financial", "billing"), "Financial"),
)
OTHER_CATEGORY = "Other"


def churn_category(reason: ColumnOrName) -> Column:
    """Classify a free-text churn reason; anything unmatched, NULL included, is 'Other'."""
    r = F.lower(_c(reason))
    expr = None
    for keywords, category in CHURN_CATEGORY_RULES:
        cond = None
        for k in keywords:
            hit = r.contains(k)
            cond = hit if cond is None else (cond | hit)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(OTHER_CATEGORY)


def churn_risk_score(tickets_last_90d: ColumnOrName, poor_network_pct: ColumnOrName,
                     avg_satisfaction: ColumnOrName, tenure: ColumnOrName,
                     plan_type: ColumnOrName) -> Column:
    """Five-signal churn-risk score, clamped to 0-100 and rounded to an integer.

    Missing ticket counts and network percentages count as 0; a missing mean
    satisfaction counts as 5 (no points).  All arithmetic is decimal, so the
    final rounding sees the exact sum.
    """
    t90 = F.coalesce(_c(tickets_last_90d).cast("decimal(20,0)"), dec(0, 20, 0))
    poor = F.coalesce(_c(poor_network_pct).cast("decimal(10,2)"), dec("0.00", 10, 2))
    sat = F.coalesce(_c(avg_satisfaction).cast("decimal(10,2)"), dec("5.00", 10, 2))
    days = _c(tenure)
    ticket_pts = F.least(dec(25, 20, 0), t90 * dec(5, 2, 0))
    network_pts = F.least(dec(25, 10, 0), poor / dec(2, 2, 0))
    satisfaction_pts = F.when(sat < dec(3, 2, 0), (dec(3, 2, 0) - sat) * dec(10, 3, 0)).otherwise(dec(0, 2, 0))
    tenure_pts = F.when(days < 90, dec(15, 2, 0)).when(days < 180, dec(8, 2, 0)).otherwise(dec(0, 2, 0))
    prepaid_pts = F.when(F.coalesce(_c(plan_type) == F.lit("Prepaid"), F.lit(False)), dec(5, 2, 0)).otherwise(dec(0, 2, 0))
    total = (ticket_pts + network_pts + satisfaction_pts + tenure_pts + prepaid_pts).cast("decimal(20,6)")
    clamped = F.greatest(dec(0, 20, 6), F.least(dec(100, 20, 6), total))
    return F.round(clamped, 0).cast("int")


def poor_quality(signal: ColumnOrName, speed: ColumnOrName, outage: ColumnOrName,
                 dropped: ColumnOrName) -> Column:
    """A reading is poor when any measure crosses its threshold; NULL never trips a test."""
    tests = [_c(signal) < dec("-85", 6, 0), _c(speed) < dec(10, 6, 0),
             _c(outage) > F.lit(20), _c(dropped) > F.lit(3)]
    out = None
    for t in tests:
        t = F.coalesce(t, F.lit(False))
        out = t if out is None else (out | t)
    return out


# Ticket priority weights (the position of each value in the priority domain).
PRIORITY_WEIGHTS = (("Low", 1), ("Medium", 2), ("High", 3), ("Critical", 4))


def priority_weight(priority: ColumnOrName) -> Column:
    p = _c(priority)
    expr = None
    for name, w in PRIORITY_WEIGHTS:
        expr = F.when(p == name, F.lit(w)) if expr is None else expr.when(p == name, F.lit(w))
    return expr.otherwise(F.lit(0))
