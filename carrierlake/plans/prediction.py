"""Who will churn in the next months, learnt from what was known of earlier customers at an earlier date.

A logistic regression over each customer's time since sign-up, plan, usage, invoices, tickets and network readings up to a
date.  Values that change later, such as a ticket's status or whether a subscription is active, are not used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.plans.models import Models
from carrierlake.session import cut_lineage

MONTHS = 3
#: Chances change with time since sign-up, and not always in one direction: days at which a new step begins.
TENURE_STEPS = (30, 90, 180, 365, 730, 1095)
FOLDS = 3


def signals(m: Models, as_of: str) -> DataFrame:
    """One row for each customer in service on ``as_of``: customer_id, churn_date and the measures known by then.

    Measures without a record are 0.  Customers marked as churned without a date are left out.
    """
    day = F.to_date(F.lit(as_of))
    month, since = F.trunc(day, "month"), F.date_sub(day, 90)

    def recent(column: Column) -> Column:
        return column.between(F.add_months(month, 1 - MONTHS), month)

    def mean(column: str, when: Column) -> Column:
        return F.avg(F.when(when, F.col(column).cast("double")))

    served = m.customers.where((F.col("signup_date") <= day) & (F.col("churn_date") > day) | (
        (F.col("signup_date") <= day) & F.col("churn_date").isNull() & ~F.coalesce("is_churned", F.lit(False))))
    tenure = F.datediff(day, "signup_date").cast("double")
    people = served.select(
        "customer_id", "churn_date", F.log1p(tenure).alias("log_tenure"), (tenure / 365).alias("years"),
        *(F.greatest(F.lit(0.0), tenure - step).alias(f"days_after_{step}") for step in TENURE_STEPS),
        F.coalesce(F.col("age"), F.lit(0)).cast("double").alias("age"), F.col("age").isNull().cast("double").alias("no_age"))
    plan = m.subscriptions.where(F.col("start_date") <= day).groupBy("customer_id").agg(
        F.max_by(F.struct("plan_id", "contract_length"), F.struct("start_date", "subscription_id")).alias("s")).select(
        "customer_id", "s.*").join(m.plans.select("plan_id", "plan_type", "monthly_fee"), "plan_id", "left").select(
        "customer_id", (F.col("plan_type") == "Prepaid").cast("double").alias("prepaid"), F.col("monthly_fee").cast("double").alias("fee"),
        F.col("contract_length").cast("double").alias("contract"))
    earlier = F.col("billing_month") < F.add_months(month, 1 - MONTHS)
    usage = m.usage.where(F.col("billing_month") <= month).groupBy("customer_id").agg(
        mean("data_used_gb", recent(F.col("billing_month"))).alias("data"), mean("data_used_gb", earlier).alias("data_before"),
        mean("call_minutes_used", recent(F.col("billing_month"))).alias("minutes"), mean("call_minutes_used", earlier).alias("minutes_before"))
    bills = m.bills.where(F.col("billing_month") <= month).groupBy("customer_id").agg(
        mean("total_amount", recent(F.col("billing_month"))).alias("billed"), mean("total_amount", earlier).alias("billed_before"))
    tickets = m.tickets.where(F.col("ticket_date") <= day).groupBy("customer_id").agg(
        F.count("*").cast("double").alias("tickets"), F.count_if(F.col("ticket_date") > since).cast("double").alias("new_tickets"),
        F.count_if(F.col("priority").isin("High", "Critical")).cast("double").alias("urgent_tickets"))
    readings = m.readings.where(F.col("event_date") <= day).groupBy("customer_id").agg(
        F.avg(F.col("is_poor_quality").cast("double")).alias("poor_readings"), F.avg(F.col("outage_minutes").cast("double")).alias("outage"))
    for part in (plan, usage, bills, tickets, readings):
        people = people.join(part, "customer_id", "left")
    return people.fillna(0.0)


def learn_churn(known: DataFrame) -> PipelineModel:
    """A model of the column ``churned`` by all measures of ``signals``."""
    inputs = [c for c in known.columns if c not in ("customer_id", "churn_date", "churned", "fold")]
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="measures"), LogisticRegression(
        featuresCol="measures", labelCol="label", regParam=1e-3, maxIter=50)]).fit(known.withColumn("label", F.col("churned").cast("double")))


def churn_probability(model: PipelineModel, customers: DataFrame) -> DataFrame:
    return model.transform(customers).withColumn("churn_probability", vector_to_array("probability")[1])


def predict_churn(m: Models, out: str, learn_from: str = "2024-06-30", now: str = "2024-09-30") -> DataFrame:
    """Learn who churned within ``MONTHS`` of ``learn_from``, and write the model and today's chances under ``out``.

    ``model`` is the model of all customers and ``current`` has customer_id and churn_probability of everyone in service
    on ``now``.  Returns customer_id, churned and churn_probability as of ``learn_from``, where each customer's chance
    comes from a model of other customers only.
    """
    end = F.add_months(F.date_add(F.to_date(F.lit(learn_from)), 1), MONTHS)
    known = cut_lineage(signals(m, learn_from).withColumn("churned", F.coalesce(F.col("churn_date") < end, F.lit(False)))
                        .withColumn("fold", F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS))))
    if known.isEmpty():
        return known.select("customer_id", "churned", F.lit(0.0).alias("churn_probability"))
    model = learn_churn(known)
    model.save(f"{out}/model")
    churn_probability(model, signals(m, now)).select("customer_id", "churn_probability").write.parquet(f"{out}/current")
    judged = None
    for fold in range(FOLDS):
        own, others = known.where(F.col("fold") == fold), known.where(F.col("fold") != fold)
        part = (own.withColumn("churn_probability", F.lit(0.0)) if others.isEmpty() else churn_probability(learn_churn(others), own)).select(
            "customer_id", "churned", "churn_probability")
        judged = part if judged is None else judged.unionByName(part)
    return judged
