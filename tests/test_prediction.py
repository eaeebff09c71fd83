"""Churn predictions: who is judged, how well, and that nothing later than the date counts."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carrierlake.plans.models import Models
from carrierlake.plans.prediction import predict_churn, signals
from carrierlake.session import scratch_path
from carrierlake.sources.tables import FrameSource, TableSource
from carrierlake.specs import TABLE_NAMES
from tests.conftest import data_dir


def area(rows, score):
    """The share of pairs of a churned and a kept customer that the score ranks rightly."""
    ranked = sorted(rows, key=score)
    churned = [i for i, r in enumerate(ranked) if r["churned"]]
    return (sum(churned) - sum(range(len(churned)))) / (len(churned) * (len(rows) - len(churned)))


def test_predictions_rank_and_add_up(spark):
    m = Models(spark, os.path.join(data_dir(), "sf0.1"))
    out = scratch_path(spark, "prediction-test")
    found = predict_churn(m, out)
    rows = found.join(m.customers.select("customer_id", "signup_date"), "customer_id").collect()
    expected = m.customers.where("signup_date <= '2024-06-30' and (churn_date > '2024-06-30' or churn_date is null and not is_churned)")
    assert len(rows) == expected.count() and all(0 <= r["churn_probability"] <= 1 for r in rows)
    assert sum(r["churned"] for r in rows) == expected.where("churn_date <= '2024-09-30'").count() >= 200
    by_time = area(rows, lambda r: r["signup_date"])
    assert area(rows, lambda r: r["churn_probability"]) >= max(by_time, 1 - by_time) - 0.05
    assert abs(sum(r["churn_probability"] for r in rows) / sum(r["churned"] for r in rows) - 1) < 0.2
    assert PipelineModel.load(f"{out}/model").stages[1].numFeatures > 10
    assert spark.read.parquet(f"{out}/current").count() == m.customers.where("churn_date is null and not is_churned").count()


def test_later_records_change_no_measure(spark, odd):
    t = TableSource(spark, odd)
    late = {"usage_records": "billing_month", "billing_records": "billing_month", "support_tickets": "ticket_date",
            "network_quality": "event_date", "customer_subscriptions": "start_date"}
    day = F.unix_date(F.to_date(F.lit("2024-06-30")))
    cut = {n: t.raw(n).where(F.col(late[n]) <= day) if n in late else t.raw(n) for n in TABLE_NAMES}
    cut["customer_subscriptions"] = cut["customer_subscriptions"].withColumn("is_active", F.lit(0)).withColumn("end_date", F.lit(None))
    a = signals(Models(spark, odd), "2024-06-30")
    b = signals(Models(spark, "", tables=FrameSource(spark, cut)), "2024-06-30")
    def rounded(df):
        return sorted(str([round(x, 6) if isinstance(x, float) else x for x in r]) for r in df.collect())
    assert rounded(a) == rounded(b) != []
