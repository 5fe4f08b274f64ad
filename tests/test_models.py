"""Backtest the forecasts against actual outcomes computed in SQL."""

import logging
import math
from pathlib import Path

import pytest

from coverbook.crosscheck import statement
from coverbook.models.churn import predict_customer_churn
from coverbook.models.lapse import predict_policy_lapse
from coverbook.models.lifetime_value import customer_lifetime_value
from coverbook.models.payments import predict_customer_payments
from coverbook.periods import FORECAST_CUTOFF, REPORT_DAY
from coverbook.sources.catalog import Database
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import run_sql, values
from tests.support.rows import customer, day, payment, policy, renewal, schedule

YEAR_END = day("2017-12-31")

# Maps each model to the query name, key column and filter that select its population at the cutoff.
MODEL_POPULATIONS = {
    predict_policy_lapse: ("current_policies", "policy_id", "policy_status = 'ACTIVE'"),
    predict_customer_churn: ("policy_fact", "customer_id", "policy_status = 'ACTIVE'"),
    predict_customer_payments: ("policy_fact", "customer_id", "true"),
}


def keys(raw_base, cutoff, query_name, key_col, condition):
    sql = f"SELECT DISTINCT {key_col} FROM ({statement(query_name)}) WHERE {condition} ORDER BY ALL"
    return run_sql(raw_base, sql, cutoff)[key_col].to_pylist()


def area_under_roc(scores, labels):
    """Return ROC AUC: the probability that a random positive scores above a random negative."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def test_lapse_scores_predict_actual_lapses(spark, medium_sample, out, caplog):
    with caplog.at_level(logging.INFO, "coverbook"):
        scores = predict_policy_lapse(
            spark, medium_sample, Database(spark, out)
        ).toPandas()
    lapse_filter = f"policy_status = 'LAPSED' AND extract_date > '{FORECAST_CUTOFF}'"
    lapsed_ids = keys(
        medium_sample, YEAR_END, "valid_policies", "policy_id", lapse_filter
    )
    is_lapsed = scores.policy_id.isin(lapsed_ids)
    auc = area_under_roc(scores.lapse_probability, is_lapsed)
    assert auc >= 0.75
    assert 0.5 <= scores.lapse_probability.mean() / is_lapsed.mean() <= 2
    assert caplog.records[-1].args[1] == {
        "area_under_roc": pytest.approx(auc, abs=0.01)
    }
    assert Path(out, "_models", "lapse_probability", str(FORECAST_CUTOFF)).is_dir()


def test_churn_scores_predict_actual_churn(spark, medium_sample):
    scores = predict_customer_churn(spark, medium_sample).toPandas()
    retained_ids = keys(
        medium_sample, YEAR_END, *MODEL_POPULATIONS[predict_customer_churn]
    )
    is_churned = ~scores.customer_id.isin(retained_ids)
    assert area_under_roc(scores.churn_probability, is_churned) >= 0.70
    assert 0.5 <= scores.churn_probability.mean() / is_churned.mean() <= 2


def get_payments_after(raw_base, cutoff):
    sql = f"""
        SELECT customer_id, sum(amount)::DOUBLE AS paid
        FROM ({statement("current_payments")}) JOIN ({statement("policy_fact")}) USING (policy_id)
        WHERE payment_status = 'SETTLED'
            AND paid_at::DATE > '{cutoff}' AND paid_at::DATE <= '{YEAR_END}'
        GROUP BY customer_id
    """
    return run_sql(raw_base, sql).to_pandas()


@pytest.fixture(scope="module")
def paid_after_cutoff(medium_sample):
    return get_payments_after(medium_sample, FORECAST_CUTOFF)


def test_forecasts_stay_accurate_at_another_cutoff(spark, medium_sample):
    """The sample data covers only five months of the six-month horizon after this cutoff."""
    cutoff = day("2017-07-31")
    scores = predict_policy_lapse(spark, medium_sample, cutoff=cutoff).toPandas()
    lapse_filter = f"policy_status = 'LAPSED' AND extract_date > '{cutoff}'"
    lapsed_ids = keys(
        medium_sample, YEAR_END, "valid_policies", "policy_id", lapse_filter
    )
    assert (
        area_under_roc(scores.lapse_probability, scores.policy_id.isin(lapsed_ids))
        >= 0.75
    )

    scores = predict_customer_churn(spark, medium_sample, cutoff=cutoff).toPandas()
    retained_ids = keys(
        medium_sample, YEAR_END, *MODEL_POPULATIONS[predict_customer_churn]
    )
    assert (
        area_under_roc(scores.churn_probability, ~scores.customer_id.isin(retained_ids))
        >= 0.70
    )

    scores = predict_customer_payments(spark, medium_sample, cutoff=cutoff).toPandas()
    total_paid = scores.merge(get_payments_after(medium_sample, cutoff)).paid.sum()
    assert scores.expected_amount.sum() * 5 / 6 == pytest.approx(total_paid, rel=0.35)


def test_predicted_payments_are_close_to_actuals(
    spark, medium_sample, paid_after_cutoff
):
    scores = predict_customer_payments(spark, medium_sample).toPandas()
    joined = scores.merge(paid_after_cutoff, how="left").fillna({"paid": 0})
    assert (
        joined.expected_amount - joined.paid
    ).abs().mean() <= 0.85 * joined.paid.mean()
    assert joined.expected_amount.sum() == pytest.approx(joined.paid.sum(), rel=0.35)


@pytest.mark.parametrize("forecast", MODEL_POPULATIONS)
def test_scores_full_population_without_data_leakage(spark, awkward, raw, forecast):
    scores = values(forecast(spark, awkward))
    assert [row[0] for row in scores] == keys(
        awkward, FORECAST_CUTOFF, *MODEL_POPULATIONS[forecast]
    )
    upper_bound = math.inf if forecast is predict_customer_payments else 1
    assert all(0 <= row[-1] <= upper_bound and math.isfinite(row[-1]) for row in scores)

    tables_at_cutoff = {
        entity: [
            row
            for row in rows
            if row.get("extract_date", FORECAST_CUTOFF) <= FORECAST_CUTOFF
        ]
        for entity, rows in generate_edge_case_tables().items()
    }
    assert values(forecast(spark, raw(**tables_at_cutoff))) == scores


def test_lifetime_value_decreases_with_lapses_and_higher_discount_rate(spark, raw):
    active_term = ("2017-07-01", "2018-06-30")
    raw_base = raw(
        policies=[
            *[policy(1, term=active_term), policy(11, "EXPIRED")],
            *[policy(2, holder=2, term=active_term), policy(12, "LAPSED", holder=2)],
            policy(3, "EXPIRED", holder=3),
        ],
        customers=list(map(customer, (1, 2, 3))),
        schedules=[schedule(1, "2018-04-01"), schedule(2, "2018-04-01", policy_id=2)],
        payments=[payment(1, amount=70.0, policy_id=3)],
        endorsements=[renewal(1, 1, continues=11)],
    )

    def collect_ltv(**options):
        return (
            customer_lifetime_value(spark, raw_base, **options)
            .orderBy("customer_id")
            .collect()
        )

    renewed, previously_lapsed, churned = collect_ltv()
    assert 100 > renewed.scheduled_value > previously_lapsed.scheduled_value > 0
    assert renewed.renewal_value > previously_lapsed.renewal_value > 0
    assert renewed.remaining_value == renewed.scheduled_value + renewed.renewal_value
    assert (churned.paid_to_date, churned.remaining_value) == (70, 0)
    assert collect_ltv(discount_rate=0.2)[0].remaining_value < renewed.remaining_value


def test_lifetime_value_ranks_customers_by_future_payments(
    spark, medium_sample, paid_after_cutoff
):
    ltv = customer_lifetime_value(
        spark, medium_sample, valuation_day=FORECAST_CUTOFF
    ).toPandas()
    joined = ltv.merge(paid_after_cutoff, how="left").fillna({"paid": 0})
    assert joined.remaining_value.astype(float).rank().corr(joined.paid.rank()) >= 0.5


def test_lifetime_value_covers_all_policyholders_in_edge_case_data(
    spark, awkward, as_if_large
):
    ltv_rows = values(
        customer_lifetime_value(spark, awkward), "customer_id", "remaining_value"
    )
    customer_ids = keys(awkward, REPORT_DAY, "policy_fact", "customer_id", "true")
    assert [
        customer_id for customer_id, value in ltv_rows if value >= 0
    ] == customer_ids


@pytest.mark.parametrize("forecast", [*MODEL_POPULATIONS, customer_lifetime_value])
def test_empty_tables_produce_no_scores(spark, empty, forecast):
    assert forecast(spark, empty).isEmpty()
