"""Audit daily loads for completeness and reconcile the dimension, fact and mart tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, lit, when

from coverbook.frames import diff_rows, union_all
from coverbook.operators.skew import skew_join
from coverbook.periods import utc_today
from coverbook.plans.star import build_status_summary
from coverbook.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

_AUDIT_METRICS = ("fact_rows", "mart_policies", "differing_statuses", "orphan_rows")


def audit(
    warehouse: Warehouse, first_day: date, today: date | None = None
) -> DataFrame:
    """Return audit metrics and a ``verdict`` for each day from ``first_day`` through ``today``.

    A day is MISSING if neither the fact table nor the mart has rows for it. It is BROKEN if the
    mart differs from the status summary recomputed from the fact table, or if a fact row's
    customer isn't in the dimension. The audit is read-only. It also logs the load status for
    ``today``, which defaults to the current UTC date.
    """
    today = today or utc_today()
    _log_day(warehouse, today)
    fact = warehouse.fact.read().where(col("processing_date").between(first_day, today))
    mart = warehouse.mart.read().where(col("summary_date").between(first_day, today))
    customer_ids = warehouse.customers.read().select("customer_id")
    orphans = skew_join(
        fact, customer_ids, "customer_id", "anti", spread_by="policy_id"
    )
    mismatches = diff_rows(mart, build_status_summary(fact)).select(
        "summary_date", "policy_status"
    )

    day_offsets = warehouse.spark.range((today - first_day).days + 1)
    metric_inputs = [
        day_offsets.select(
            date_add(lit(first_day), col("id").cast("int")).alias("audit_date")
        ),
        fact.selectExpr(
            "processing_date AS audit_date", "1 AS fact_rows", "true AS stored"
        ),
        mart.selectExpr(
            "summary_date AS audit_date",
            "total_policies AS mart_policies",
            "true AS stored",
        ),
        mismatches.distinct().selectExpr(
            "summary_date AS audit_date", "1 AS differing_statuses"
        ),
        orphans.selectExpr("processing_date AS audit_date", "1 AS orphan_rows"),
    ]
    totals = {name: coalesce(F.sum(name), lit(0)) for name in _AUDIT_METRICS}
    verdict = (
        when(count("stored") == 0, "MISSING")
        .when(totals["differing_statuses"] + totals["orphan_rows"] > 0, "BROKEN")
        .otherwise("OK")
    )
    agg_exprs = [
        expr.alias(name) for name, expr in {**totals, "verdict": verdict}.items()
    ]
    return union_all(metric_inputs).groupBy("audit_date").agg(*agg_exprs)


def _log_day(warehouse: Warehouse, day: date) -> None:
    for table in (warehouse.fact, warehouse.mart):
        partition_status = (
            "registered" if str(day) in table.partition_values() else "not registered"
        )
        log.info("%s: %s is %s", table.definition.name, day, partition_status)
    for row in warehouse.mart_on(day).toLocalIterator():
        log.info("%s", row)
