"""Set-based event application against the one-at-a-time reference applier."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from carrierlake import queries as q
from carrierlake.sources.tables import TableSource
from tests import brute_events


def _pd(spark, folder, name):
    return TableSource(spark, folder).read(name).toPandas()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    t = {n: _pd(spark, folder, n) for n in ("business_events", "customers", "usage_records", "support_tickets",
                                            "customer_subscriptions", "billing_records")}
    expected = brute_events.apply(t["business_events"], t["customers"], t["usage_records"],
                                  t["support_tickets"], t["customer_subscriptions"])
    expected["billing_upsert"] = brute_events.billing_upsert(t["billing_records"], expected["billing"])
    return folder, expected


def test_reject_reasons(spark, case):
    folder, expected = case
    got = {r.event_id: r.reason for r in q.event_rejects(spark, folder).collect()}
    assert got == expected["reasons"]


def test_billing_upsert(spark, case):
    folder, expected = case
    got = {(r.customer_id, r.billing_month): (r.base_charge, r.overage_charge, r.discount_amount, r.total_amount,
                                              r.payment_status, r.payment_date, r.contributions)
           for r in q.billing_apply_upsert(spark, folder).collect()}
    assert got == expected["billing_upsert"]


def test_billing_append_and_ticket_close(spark, case):
    folder, expected = case
    appended = q.billing_apply_append(spark, folder).where("source_event_id IS NOT NULL")
    assert sorted(r.source_event_id for r in appended.collect()) == sorted(e for _, _, e, _ in expected["billing"])
    closed = {r.ticket_id: (r.closed_by_event, r.resolution_days, r.satisfaction_score)
              for r in q.ticket_close(spark, folder).collect() if r.closed_by_event is not None}
    assert closed == expected["closes"]


def test_signup_decisions(spark, case):
    folder, expected = case
    got = {r.event_id: (r.customer_id, r.customer_inserted, r.subscription_inserted)
           for r in q.signup_apply(spark, folder).collect()}
    assert got == expected["signups"]


def test_usage_accumulate(spark, case):
    folder, expected = case
    got = {(r.customer_id, r.billing_month): [r.data_used_gb, r.call_minutes_used, r.sms_sent, r.intl_calls_min,
                                             r.roaming_days]
           for r in q.usage_accumulate(spark, folder).collect()}
    want = {k: [None if v[0] is None else Decimal(v[0]).quantize(Decimal("0.01"))] + [
        None if x is None else int(x) for x in v[1:]] for k, v in expected["usage"].items()}
    assert got == want


def test_churn_apply(spark, case):
    folder, expected = case
    got = {r.customer_id: (r.churn_date, r.churn_reason, r.subscriptions_ended)
           for r in q.churn_apply(spark, folder).collect()}
    assert got == expected["churn"]


def test_new_ids_follow_existing(spark, sf001):
    tickets = q.ticket_open(spark, sf001).toPandas().sort_values("source_event_id")
    start = TableSource(spark, sf001).support_tickets.agg({"ticket_id": "max"}).first()[0]
    assert list(tickets["ticket_id"]) == list(range(start + 1, start + 1 + len(tickets)))
    bills = q.billing_apply_append(spark, sf001).toPandas()
    new = bills[bills["source_event_id"].notna()].sort_values("source_event_id")
    start = TableSource(spark, sf001).billing_records.agg({"bill_id": "max"}).first()[0]
    assert list(new["bill_id"]) == list(range(start + 1, start + 1 + len(new)))
    assert bills["bill_id"].is_unique
    assert not pd.isna(new["overage_charge"]).any()


def test_network_readings_carry_their_event(spark, case):
    """One reading for each applied network event, on its day and with its measures; counts that are missing are 0."""
    folder, expected = case
    events = _pd(spark, folder, "business_events").drop_duplicates("event_id")
    events = events[(events.event_type == "network") & ~events.event_id.isin(list(expected["reasons"]))]
    want = {e: (n["customer_id"], t.date(), n["signal_strength"], n["dropped_calls"] or 0, n["data_speed_mbps"], n["outage_minutes"] or 0)
            for e, t, n in zip(events.event_id, events.ts, events.network, strict=True)}
    rows = q.network_reading_append(spark, folder).collect()
    assert len(rows) == len(want) and want == {
        r.source_event_id: (r.customer_id, r.event_date, r.signal_strength, r.dropped_calls, r.data_speed_mbps, r.outage_minutes) for r in rows}
