"""A record-at-a-time reading of the change log with Python's json module, for tests."""

from __future__ import annotations

import base64
import datetime as dt
import json
from decimal import Decimal

TABLE_KEYS = {"customers": "customer_id", "subscription_plans": "plan_id",
              "customer_subscriptions": "subscription_id", "usage_records": "usage_id",
              "billing_records": "bill_id", "support_tickets": "ticket_id", "network_quality": "nq_id"}


def read_record(topic, value, record_ts):
    """Returns ('skip'|'tombstone'|'dead'|'ok', details)."""
    table = topic.rsplit(".", 1)[-1]
    if table not in TABLE_KEYS:
        return "skip", None
    if value is None:
        return "tombstone", None
    try:
        v = json.loads(value)
    except ValueError:
        return "dead", None
    if not isinstance(v, dict) or not isinstance(v.get("payload"), dict):
        return "dead", None
    payload = v["payload"]
    fields = (v.get("schema") or {}).get("fields") or []
    if any(k in payload for k in ("op", "before", "after")):
        op = payload.get("op")
        if op is None:
            return "dead", None
        side = "before" if op == "d" else "after"
        image = payload.get(side)
        ts = payload.get("ts_ms")
        ts = int(ts) if ts is not None else None
        sub = [f for f in fields if f.get("field") == side]
        fields = (sub[0].get("fields") or []) if sub else []
        deleted = None
    else:
        deleted = payload.get("__deleted")
        deleted = None if deleted is None else (str(deleted).lower() if isinstance(deleted, bool) else str(deleted))
        op = "d" if deleted == "true" else "u"
        image = payload
        ts = int(record_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if record_ts.tzinfo is None \
            else int(record_ts.timestamp() * 1000)
    if not isinstance(image, dict) or image.get(TABLE_KEYS[table]) is None:
        return "dead", None
    scales = {f["field"]: int(f["parameters"]["scale"]) for f in fields
              if isinstance(f, dict) and (f.get("parameters") or {}).get("scale") is not None}
    return "ok", {"table": table, "op": op, "cdc_ts": ts, "image": image, "scales": scales,
                  "row_key": str(image[TABLE_KEYS[table]]), "deleted_text": deleted}


def decode_decimal(text, scale):
    if text is None:
        return None
    raw = base64.b64decode(text)
    return Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-scale)


def to_epoch_ms(v):
    if v is None:
        return None
    if isinstance(v, (int, float)):
        return int(v)
    try:
        return int(v)
    except ValueError:
        t = dt.datetime.fromisoformat(v)
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return int(round(t.timestamp() * 1000))


def final_state(log_rows, start_rows, table):
    """{row_key: (op, cdc_ts, image_or_None, deleted_text)} after applying the log to the start rows."""
    key = TABLE_KEYS[table]
    state = {str(r[key]): ((-1, -1), r["_cdc_op"], r["_cdc_ts"], None, None) for r in start_rows}
    seen = set()
    for r in log_rows:
        ident = (r["topic"], r["partition"], r["offset"])
        if ident in seen:
            continue
        seen.add(ident)
        kind, d = read_record(r["topic"], r["value"], r["timestamp"])
        if kind != "ok" or d["table"] != table:
            continue
        pos = (r["offset"], r["partition"])
        cur = state.get(d["row_key"])
        if cur is None or pos > cur[0]:
            state[d["row_key"]] = (pos, d["op"], d["cdc_ts"], d, d["deleted_text"])
    return state
