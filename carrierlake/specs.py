"""Table specifications of the seven replicated operational tables.

A spec names the primary key, the column list with raw (replicated) types, and
the source database's rules: NOT NULL columns, enumerated domains, text length
limits and foreign keys.  The staging, change-capture and constraint jobs are
driven by these specs rather than by per-table code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Change-capture bookkeeping columns carried by every replicated table.
AUDIT_COLUMNS = ("_cdc_op", "_cdc_ts", "_loaded_at")

# Enumerated domains declared by the source schema, in declaration order.
GENDERS = ("Male", "Female", "Other")
PLAN_TYPES = ("Prepaid", "Postpaid")
PAYMENT_STATUSES = ("Paid", "Pending", "Overdue", "Waived")
TICKET_CATEGORIES = ("Billing", "Network", "Device", "Account", "Other")
TICKET_PRIORITIES = ("Low", "Medium", "High", "Critical")
TICKET_STATUSES = ("Open", "In Progress", "Resolved", "Closed")
OPEN_TICKET_STATUSES = ("Open", "In Progress")


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    # (column, raw Spark SQL type, kind) where kind tells how the change log
    # encodes it: 'string', 'int', 'long', 'short', 'decimal', 'date', 'timestamp'.
    columns: tuple[tuple[str, str, str], ...]
    not_null: tuple[str, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    @property
    def key_is_text(self) -> bool:
        return dict((c, t) for c, t, _ in self.columns)[self.key] == "string"

    def raw_schema_ddl(self) -> str:
        cols = [f"`{c}` {t}" for c, t, _ in self.columns]
        cols += ["`_cdc_op` string", "`_cdc_ts` bigint", "`_loaded_at` timestamp"]
        return ", ".join(cols)


CUSTOMERS = TableSpec(
    name="customers",
    key="customer_id",
    columns=(
        ("customer_id", "string", "string"),
        ("first_name", "string", "string"),
        ("last_name", "string", "string"),
        ("email", "string", "string"),
        ("phone_number", "string", "string"),
        ("gender", "string", "string"),
        ("age", "int", "int"),
        ("state", "string", "string"),
        ("city", "string", "string"),
        ("zip_code", "string", "string"),
        ("signup_date", "bigint", "date"),
        ("churn_date", "bigint", "date"),
        ("is_churned", "smallint", "short"),
        ("churn_reason", "string", "string"),
        ("created_at", "bigint", "timestamp"),
        ("updated_at", "bigint", "timestamp"),
    ),
    not_null=("customer_id", "first_name", "last_name", "signup_date", "is_churned"),
    domains={"gender": GENDERS},
    max_lengths={"customer_id": 20, "first_name": 50, "last_name": 50, "email": 100,
                 "city": 100, "churn_reason": 255},
)

SUBSCRIPTION_PLANS = TableSpec(
    name="subscription_plans",
    key="plan_id",
    columns=(
        ("plan_id", "int", "int"),
        ("plan_name", "string", "string"),
        ("plan_type", "string", "string"),
        ("monthly_fee", "decimal(10,4)", "decimal"),
        ("data_limit_gb", "decimal(10,4)", "decimal"),
        ("call_minutes", "int", "int"),
        ("sms_limit", "int", "int"),
        ("international", "smallint", "short"),
        ("created_at", "bigint", "timestamp"),
    ),
    not_null=("plan_id", "plan_name", "plan_type", "monthly_fee"),
    domains={"plan_type": PLAN_TYPES},
)

CUSTOMER_SUBSCRIPTIONS = TableSpec(
    name="customer_subscriptions",
    key="subscription_id",
    columns=(
        ("subscription_id", "bigint", "long"),
        ("customer_id", "string", "string"),
        ("plan_id", "int", "int"),
        ("start_date", "bigint", "date"),
        ("end_date", "bigint", "date"),
        ("is_active", "smallint", "short"),
        ("contract_length", "int", "int"),
        ("auto_renew", "smallint", "short"),
        ("created_at", "bigint", "timestamp"),
    ),
    not_null=("subscription_id", "customer_id", "plan_id", "start_date", "is_active"),
    max_lengths={"customer_id": 20},
    foreign_keys={"customer_id": "customers", "plan_id": "subscription_plans"},
)

USAGE_RECORDS = TableSpec(
    name="usage_records",
    key="usage_id",
    columns=(
        ("usage_id", "bigint", "long"),
        ("customer_id", "string", "string"),
        ("billing_month", "bigint", "date"),
        ("data_used_gb", "decimal(10,4)", "decimal"),
        ("call_minutes_used", "int", "int"),
        ("sms_sent", "int", "int"),
        ("intl_calls_min", "int", "int"),
        ("roaming_days", "int", "int"),
        ("created_at", "bigint", "timestamp"),
    ),
    not_null=("usage_id", "customer_id", "billing_month"),
    max_lengths={"customer_id": 20},
    foreign_keys={"customer_id": "customers"},
)

BILLING_RECORDS = TableSpec(
    name="billing_records",
    key="bill_id",
    columns=(
        ("bill_id", "bigint", "long"),
        ("customer_id", "string", "string"),
        ("billing_month", "bigint", "date"),
        ("base_charge", "decimal(10,4)", "decimal"),
        ("overage_charge", "decimal(10,4)", "decimal"),
        ("discount_amount", "decimal(10,4)", "decimal"),
        ("total_amount", "decimal(10,4)", "decimal"),
        ("payment_status", "string", "string"),
        ("payment_date", "bigint", "date"),
        ("created_at", "bigint", "timestamp"),
    ),
    not_null=("bill_id", "customer_id", "billing_month", "base_charge", "total_amount"),
    domains={"payment_status": PAYMENT_STATUSES},
    max_lengths={"customer_id": 20},
    foreign_keys={"customer_id": "customers"},
)

SUPPORT_TICKETS = TableSpec(
    name="support_tickets",
    key="ticket_id",
    columns=(
        ("ticket_id", "bigint", "long"),
        ("customer_id", "string", "string"),
        ("ticket_date", "bigint", "date"),
        ("category", "string", "string"),
        ("priority", "string", "string"),
        ("status", "string", "string"),
        ("resolution_days", "int", "int"),
        ("satisfaction_score", "int", "int"),
        ("created_at", "bigint", "timestamp"),
    ),
    not_null=("ticket_id", "customer_id", "ticket_date", "category"),
    domains={"category": TICKET_CATEGORIES, "priority": TICKET_PRIORITIES,
             "status": TICKET_STATUSES},
    max_lengths={"customer_id": 20},
    foreign_keys={"customer_id": "customers"},
)

NETWORK_QUALITY = TableSpec(
    name="network_quality",
    key="nq_id",
    columns=(
        ("nq_id", "bigint", "long"),
        ("customer_id", "string", "string"),
        ("event_date", "bigint", "date"),
        ("signal_strength", "decimal(6,2)", "decimal"),
        ("dropped_calls", "int", "int"),
        ("data_speed_mbps", "decimal(10,4)", "decimal"),
        ("outage_minutes", "int", "int"),
        ("created_at", "bigint", "timestamp"),
    ),
    not_null=("nq_id", "customer_id", "event_date"),
    max_lengths={"customer_id": 20},
    foreign_keys={"customer_id": "customers"},
)

TABLES: dict[str, TableSpec] = {
    s.name: s for s in (CUSTOMERS, SUBSCRIPTION_PLANS, CUSTOMER_SUBSCRIPTIONS, USAGE_RECORDS,
                        BILLING_RECORDS, SUPPORT_TICKETS, NETWORK_QUALITY)
}
TABLE_NAMES = tuple(TABLES)

# The plan catalog the source database is seeded with:
# (plan_id, plan_name, plan_type, monthly_fee, data_limit_gb, call_minutes, sms_limit, international)
PLAN_CATALOG = (
    (1, "Basic Prepaid", "Prepaid", "9.99", "2", 100, 100, 0),
    (2, "Standard Prepaid", "Prepaid", "19.99", "5", 300, 300, 0),
    (3, "Premium Prepaid", "Prepaid", "29.99", "15", None, 500, 0),
    (4, "Basic Postpaid", "Postpaid", "34.99", "10", 500, 500, 0),
    (5, "Standard Postpaid", "Postpaid", "49.99", "25", 1000, 1000, 0),
    (6, "Premium Postpaid", "Postpaid", "69.99", None, None, None, 1),
    (7, "Business Plan", "Postpaid", "99.99", None, None, None, 1),
    (8, "Student Plan", "Prepaid", "14.99", "8", 500, 500, 0),
)
