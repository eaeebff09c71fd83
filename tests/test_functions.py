"""Hand-worked cases for the column helpers and small model rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carrierlake.functions import (
    age_band,
    churn_category,
    churn_risk_score,
    epoch_days_to_date,
    epoch_ms_to_timestamp,
    full_name,
    normalize_email,
    rounded_ratio,
)


def one(spark, col, schema, row):
    return spark.createDataFrame([row], schema).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("t90,poor,sat,tenure,plan,score", [
    (None, None, None, 200, "Postpaid", 0),
    (1, "25", "2.5", 89, "Prepaid", 43),
    (7, "100", "1", 10, "Prepaid", 90),
    (0, "0", "3", 90, None, 8),
    (0, "0", "3", 180, "Prepaid", 5),
    (0, "0.99", "2.95", 400, "Postpaid", 1),
])
def test_risk_score(spark, t90, poor, sat, tenure, plan, score):
    schema = "t bigint, p decimal(7,2), s decimal(10,2), d int, pt string"
    row = (t90, None if poor is None else Decimal(poor), None if sat is None else Decimal(sat), tenure, plan)
    got = one(spark, churn_risk_score("t", "p", "s", "d", "pt"), schema, row)
    assert got == score


@pytest.mark.parametrize("reason,category", [
    ("Better price from competitor", "Price / Competitor"),
    ("Poor network quality", "Network Quality"),
    ("Customer service dissatisfaction", "Customer Service"),
    ("Relocation", "Relocation"),
    ("Financial difficulties", "Financial"),
    ("Switched to family plan elsewhere", "Other"),
    ("Device incompatibility", "Other"),
    ("Excessive billing issues", "Financial"),
    ("No longer needs service", "Customer Service"),
    ("  WE MOVED abroad ", "Relocation"),
    ("", "Other"),
    (None, "Other"),
])
def test_churn_category(spark, reason, category):
    assert one(spark, churn_category("r"), "r string", (reason,)) == category


@pytest.mark.parametrize("age,band", [(17, "18-24"), (24, "18-24"), (25, "25-34"), (64, "55-64"), (65, "65+"),
                                      (None, "65+")])
def test_age_band(spark, age, band):
    assert one(spark, age_band("a"), "a int", (age,)) == band


def test_decoders(spark):
    assert one(spark, epoch_days_to_date("d"), "d bigint", (19753,)) == dt.date(2024, 1, 31)
    ts = one(spark, epoch_ms_to_timestamp("t"), "t bigint", (1706659200123,))
    assert ts == dt.datetime(2024, 1, 31, 0, 0, 0, 123000)
    assert one(spark, full_name("a", "b"), "a string, b string", ("Ann", None)) is None
    assert one(spark, full_name("a", "b"), "a string, b string", ("Ann", "Lee")) == "Ann Lee"
    assert one(spark, normalize_email("e"), "e string", ("  Ann.Lee@Example.COM ",)) == "ann.lee@example.com"


@pytest.mark.parametrize("num,den,scale,in_scale,want", [
    (100, 30, 1, 0, "3.3"),
    (-100, 30, 1, 0, "-3.3"),
    (1, 8, 2, 0, "0.13"),
    (-1, 8, 2, 0, "-0.13"),
    ("1.005", 1, 2, 3, "1.01"),
    (5, 0, 2, 0, None),
    (2, 3, 2, 0, "0.67"),
])
def test_rounded_ratio_halves_away_from_zero(spark, num, den, scale, in_scale, want):
    schema = f"n decimal(20,{in_scale}), d bigint"
    got = one(spark, rounded_ratio("n", "d", scale, in_scale), schema, (Decimal(str(num)), den))
    assert got == (None if want is None else Decimal(want))


def test_plan_catalog(spark):
    from carrierlake.sources.tables import plan_catalog
    rows = {r.plan_id: (r.plan_type, r.monthly_fee, r.data_limit_gb) for r in plan_catalog(spark).collect()}
    assert len(rows) == 8
    assert rows[1] == ("Prepaid", Decimal("9.99"), Decimal("2.00"))
    assert rows[6] == ("Postpaid", Decimal("69.99"), None)
