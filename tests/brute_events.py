"""A one-event-at-a-time applier used as the reference for the set-based event jobs.

It walks the events in event_id order with plain Python dictionaries, exactly
as a row-by-row application against a database would.  Only for tests: it
holds whole tables in memory.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

KINDS = ("usage", "billing", "support_open", "support_close", "network", "new_customer", "churn")
NEEDS_CUSTOMER = ("usage", "billing", "support_open", "network", "churn")
LIMIT = Decimal("9999.99")


def _norm(email):
    if email is None:
        return None
    return email.strip(" ").lower()


def _live(df: pd.DataFrame) -> pd.DataFrame:
    return df[df["_cdc_op"].fillna("") != "d"]


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def apply(events: pd.DataFrame, customers: pd.DataFrame, usage: pd.DataFrame, tickets: pd.DataFrame,
          subs: pd.DataFrame) -> dict:
    ev = events.drop_duplicates("event_id").sort_values("event_id")
    live_c = _live(customers)
    known = {cid: -1 for cid in live_c["customer_id"]}
    emails = {_norm(e) for e in live_c["email"] if _none(e) is not None}
    live_tickets = set(_live(tickets)["ticket_id"])
    next_ticket = int(tickets["ticket_id"].max()) + 1
    added, churn_days = [], []
    totals = {}
    u = _live(usage).sort_values("usage_id")
    for r in u.itertuples():
        month = pd.Timestamp("1970-01-01") + pd.Timedelta(days=int(r.billing_month))
        totals[(r.customer_id, month.date())] = [
            _none(r.data_used_gb), _none(r.call_minutes_used), _none(r.sms_sent), _none(r.intl_calls_min),
            _none(r.roaming_days)]
    outcomes, signups, churn, reasons, billing, closes = {}, {}, {}, {}, [], {}
    for r in ev.itertuples():
        t = r.event_type
        payload = _none(getattr(r, t)) if t in KINDS else None
        cid = None
        if payload is not None and t != "support_close":
            cid = payload["customer_id"]
        if t not in KINDS:
            outcomes[r.event_id], reasons[r.event_id] = "rejected", "unknown_type"
            continue
        if payload is None:
            outcomes[r.event_id], reasons[r.event_id] = "rejected", "missing_payload"
            continue
        if t in NEEDS_CUSTOMER and cid not in known:
            outcomes[r.event_id], reasons[r.event_id] = "rejected", "unknown_customer"
            continue
        gb = _none(payload["data_used_gb"]) if t == "usage" else None
        if t == "usage" and gb is not None and Decimal(gb) > LIMIT:
            outcomes[r.event_id], reasons[r.event_id] = "rejected", "overflow"
            continue
        if t == "new_customer":
            e = _norm(_none(payload["email"]))
            id_taken = cid in known
            email_taken = e is not None and e in emails
            ins = cid is not None and not id_taken and not email_taken
            signups[r.event_id] = (cid, ins, ins or id_taken)
            if ins or id_taken:
                added.append((cid, r.event_id, pd.Timestamp(r.ts).date()))
            if ins:
                known[cid] = r.event_id
                emails.add(e)
            outcomes[r.event_id] = "applied" if (ins or id_taken) else "ignored"
            continue
        if t == "support_close":
            outcomes[r.event_id] = "applied" if payload["ticket_id"] in live_tickets else "ignored"
            if payload["ticket_id"] in live_tickets:
                closes[payload["ticket_id"]] = (r.event_id, _none(payload["resolution_days"]),
                                                _none(payload["satisfaction_score"]))
            continue
        if t == "support_open":
            live_tickets.add(next_ticket)
            next_ticket += 1
        if t == "billing":
            month = pd.Timestamp(r.ts).date().replace(day=1)
            billing.append((cid, month, r.event_id, payload))
        if t == "usage":
            ts = pd.Timestamp(r.ts)
            key = (cid, ts.date().replace(day=1))
            row = totals.setdefault(key, [Decimal("0"), 0, 0, 0, 0])
            inc = [None if gb is None else Decimal(gb).quantize(Decimal("0.01"), ROUND_HALF_UP),
                   _none(payload["call_minutes_used"]), _none(payload["sms_sent"]),
                   _none(payload["intl_calls_min"]), _none(payload["roaming_days"])]
            for i in range(5):
                if row[i] is not None and inc[i] is not None:
                    row[i] = row[i] + inc[i]
        if t == "churn":
            churn_days.append((cid, r.event_id, pd.Timestamp(r.ts).date()))
            first = churn.get(cid, (None, None, pd.Timestamp(r.ts)))[2]
            churn[cid] = (pd.Timestamp(r.ts).date(), _none(payload["churn_reason"]), first)
        outcomes[r.event_id] = "applied"
    live_s = _live(subs)
    ended = {}
    for cid, (_, _, first) in churn.items():
        s = live_s[(live_s["customer_id"] == cid) & (live_s["is_active"] == 1)]
        first_day = (pd.Timestamp(first).normalize() - pd.Timestamp("1970-01-01")).days
        ended[cid] = int((s["start_date"] <= first_day).sum())
    for cid, signed_up, start in added:
        day = next((d for c, e, d in churn_days if c == cid and e > signed_up), None)
        ended[cid] = ended.get(cid, 0) + (day is not None and start <= day)
    return {"outcomes": outcomes, "signups": signups, "usage": totals, "reasons": reasons, "billing": billing,
            "closes": closes, "churn": {c: (v[0], v[1], ended[c]) for c, v in churn.items()}}


def billing_upsert(bills: pd.DataFrame, billing_events: list) -> dict:
    """(customer, month) -> (base, overage, discount, total, status, payment date, contributions)."""
    out = {}
    for r in _live(bills).sort_values("bill_id").itertuples():
        month = (pd.Timestamp("1970-01-01") + pd.Timedelta(days=int(r.billing_month))).date()
        pay = None if _none(r.payment_date) is None else \
            (pd.Timestamp("1970-01-01") + pd.Timedelta(days=int(r.payment_date))).date()
        row = (_q(r.base_charge), _q(r.overage_charge), _q(r.discount_amount), _q(r.total_amount),
               _none(r.payment_status), pay)
        _contribute(out, (r.customer_id, month), row)
    for cid, month, _, p in billing_events:
        row = (_q(p["base_charge"]), _q(p["overage_charge"]), _q(p["discount_amount"]), _q(p["total_amount"]),
               _none(p["payment_status"]), _none(p["payment_date"]))
        _contribute(out, (cid, month), row)
    return out


def _q(v):
    v = _none(v)
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def _contribute(out, key, row):
    if key in out:
        base, n = out[key][0], out[key][6]
        out[key] = (base,) + row[1:] + (n + 1,)
    else:
        out[key] = row + (1,)
