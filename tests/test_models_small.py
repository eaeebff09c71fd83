"""Small hand-built tables for the model rules (values made up for the tests)."""

import datetime as dt
from decimal import Decimal

from carrierlake.plans import marts, reports
from carrierlake.plans.intermediate import latest_subscription

D = dt.date


def test_latest_subscription_tie_takes_highest_id(spark):
    subs = spark.createDataFrame([
        ("C1", 10, 1, D(2024, 1, 1), 12, True, True),
        ("C1", 11, 2, D(2024, 1, 1), 12, True, True),
        ("C1", 9, 3, D(2024, 3, 1), 12, False, True),
        ("C2", 20, 4, D(2023, 1, 1), None, True, None),
    ], "customer_id string, subscription_id bigint, plan_id int, start_date date, contract_length int, "
       "is_active boolean, auto_renew boolean")
    got = {r.customer_id: r.subscription_id for r in latest_subscription(subs).collect()}
    assert got == {"C1": 11, "C2": 20}
    got_any = {r.customer_id: r.subscription_id for r in latest_subscription(subs, active_only=False).collect()}
    assert got_any == {"C1": 9, "C2": 20}


def test_active_month_spine_both_ends(spark):
    customers = spark.createDataFrame([
        ("C1", D(2023, 11, 30), D(2024, 1, 1)),
        ("C2", D(2024, 12, 15), None),
        ("C3", D(2024, 5, 10), D(2024, 4, 1)),
    ], "customer_id string, signup_date date, churn_date date")
    got = sorted((r.customer_id, r.billing_month) for r in reports.active_month_spine(customers).collect())
    assert got == [("C1", D(2023, 11, 1)), ("C1", D(2023, 12, 1)), ("C1", D(2024, 1, 1)), ("C2", D(2024, 12, 1))]


def test_invoice_rating_example(spark):
    spine = spark.createDataFrame([("C1", D(2024, 1, 1)), ("C2", D(2024, 1, 1)), ("C3", D(2024, 1, 1))],
                                  "customer_id string, billing_month date")
    subs = spark.createDataFrame([("C1", 1, 1, D(2023, 1, 1)), ("C2", 2, 6, D(2023, 1, 1))],
                                 "customer_id string, subscription_id bigint, plan_id int, start_date date") \
        .selectExpr("*", "12 AS contract_length", "true AS is_active", "true AS auto_renew")
    plans = spark.createDataFrame([(1, Decimal("9.99"), Decimal("2.00")), (6, Decimal("69.99"), None)],
                                  "plan_id int, monthly_fee decimal(10,2), data_limit_gb decimal(10,2)")
    usage = spark.createDataFrame([(1, "C1", D(2024, 1, 1), Decimal("2.35"), 10),
                                   (2, "C2", D(2024, 1, 1), Decimal("500.00"), 10)],
                                  "usage_id bigint, customer_id string, billing_month date, "
                                  "data_used_gb decimal(10,2), call_minutes_used int")
    got = {r.customer_id: (r.plan_id, r.base_charge, r.overage_charge, r.total_amount)
           for r in reports.invoice_rating(spine, subs, plans, usage).collect()}
    assert got == {"C1": (1, Decimal("9.99"), Decimal("3.50"), Decimal("13.49")),
                   "C2": (6, Decimal("69.99"), Decimal("0.00"), Decimal("69.99")),
                   "C3": (None, Decimal("29.99"), Decimal("0.00"), Decimal("29.99"))}


def test_summary_with_two_overdue_invoices_in_churn_month(spark):
    revenue = spark.createDataFrame([
        (1, "C1", D(2024, 3, 1), Decimal("10.00"), Decimal("0.00"), Decimal("0.00"), Decimal("10.00"), "Overdue",
         True, None, None, "Prepaid", "CA", True),
        (2, "C1", D(2024, 3, 1), Decimal("20.00"), None, Decimal("0.00"), Decimal("20.00"), "Overdue",
         True, None, None, "Prepaid", "CA", True),
    ], "bill_id bigint, customer_id string, billing_month date, base_charge decimal(10,2), "
       "overage_charge decimal(10,2), discount_amount decimal(10,2), total_amount decimal(10,2), "
       "payment_status string, is_overdue boolean, data_used_gb decimal(10,2), call_minutes_used int, "
       "plan_type string, state string, is_churn_month boolean")
    r = marts.mart_churn_summary(revenue).first()
    assert (r.active_customers, r.churned_customers, r.total_revenue, r.arpu, r.lost_revenue, r.churn_rate_pct,
            r.overdue_rate_pct, r.overage_revenue) == (1, 2, Decimal("30.00"), Decimal("15.00"), Decimal("30.00"),
                                                       Decimal("200.00"), Decimal("200.00"), Decimal("0.00"))


def test_avg_tickets_counts_ticketless_customers(spark):
    customers = spark.createDataFrame([("A", 0, "r"), ("B", 0, "r"), ("C", 1, None), ("D", 0, "d")],
                                      "customer_id string, is_churned smallint, _cdc_op string")
    tickets = spark.createDataFrame([(1, "B", "r"), (2, "B", None), (3, "B", "c"), (4, "A", "d")],
                                    "ticket_id bigint, customer_id string, _cdc_op string")
    got = {r.is_churned: r.avg_tickets for r in reports.avg_tickets_by_churn(customers, tickets).collect()}
    assert got == {0: Decimal("1.50"), 1: Decimal("0.00")}
