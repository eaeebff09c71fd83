"""Samples and estimates: sizes, membership, reproducibility, accuracy."""

import os

from pyspark.sql import functions as F

from carrierlake import queries as q
from carrierlake.plans import reports
from carrierlake.sources.tables import TableSource


def test_samples_are_exact_size_distinct_eligible_and_reproducible(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = TableSource(spark, folder)
    eligible = {r.customer_id for r in q.active_customer_plans(spark, folder).collect()}
    for n in (10, 100000):
        a = [r.customer_id for r in reports.active_customer_sample(
            t.customers, t.customer_subscriptions, t.subscription_plans, n=n, seed=7).collect()]
        b = [r.customer_id for r in reports.active_customer_sample(
            t.customers, t.customer_subscriptions, t.subscription_plans, n=n, seed=7).collect()]
        assert len(a) == min(n, len(eligible)) and len(set(a)) == len(a) and set(a) <= eligible
        assert sorted(a) == sorted(b)
    other = {r.customer_id for r in reports.active_customer_sample(
        t.customers, t.customer_subscriptions, t.subscription_plans, n=10, seed=8).collect()}
    assert len(other) == 10
    tickets = q.open_ticket_sample(spark, folder).collect()
    open_ids = {r.ticket_id: r.customer_id for r in t.support_tickets.where(
        F.col("status").isin("Open", "In Progress") & ~F.col("_cdc_op").eqNullSafe("d")).collect()}
    assert len(tickets) == min(200, len(open_ids))
    assert all(open_ids[r.ticket_id] == r.customer_id for r in tickets)


def test_approximate_distinct_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    revenue = q.fct_monthly_revenue(spark, folder)
    exact = {(r.billing_month, r.plan_type): r.n for r in revenue.groupBy("billing_month", "plan_type").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    approx = {(r.billing_month, r.plan_type): (r.approx_customers, r.invoices)
              for r in q.approx_monthly_active_customers(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k][0] - n) <= 0.05 * n, (k, approx[k], n)
