"""Physical-plan checks: JVM-side expressions, no cartesian products, filters pushed into scans."""

import contextlib
import io
import os

import pytest

from carrierlake import queries as q

PLAN_QUERIES = ["stg_customers", "int_customers_enriched", "int_customer_support_summary",
                "int_customer_network_summary", "fct_monthly_revenue", "dim_customers", "fct_churn_events",
                "mart_churn_summary", "lifetime_revenue", "churn_rate_by_plan_type", "avg_tickets_by_churn",
                "network_quality_by_state_month", "open_ticket_backlog", "invoice_rating", "constraint_violations",
                "usage_accumulate", "billing_apply_upsert", "ticket_close", "churn_apply",
                "revenue_at_risk_by_segment"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_shape(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = plan_text(getattr(q, name)(spark, folder))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                   "PythonUDF"):
        assert banned not in text, banned
    # Windows, where used, are partitioned (a window without PARTITION BY gathers all rows in one task).
    for line in text.splitlines():
        if line.startswith("Arguments:") and "windowspecdefinition(" in line.replace(" ", "").lower():
            assert "partitionby" in line.replace(" ", "").lower() or "row_number" not in line.lower(), line


def test_live_filter_reaches_the_scan(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = plan_text(q.stg_network_quality(spark, folder))
    assert "ReadSchema" in text
    scan = [ln for ln in text.splitlines() if ln.startswith("PushedFilters")]
    assert scan and "_cdc_op" in scan[0]


def test_scan_reads_only_needed_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = plan_text(q.monthly_revenue_trend(spark, folder))
    schema = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")][0]
    assert "first_name" not in schema and "payment_status" not in schema and "total_amount" in schema
