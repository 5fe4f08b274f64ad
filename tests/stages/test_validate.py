import logging
import math

from coverbook.operators.rules import ERRORS_COL, ValidationRule
from coverbook.stages.validate import (
    quarantine_customers,
    quarantine_policies,
    quarantine_policies_strict,
    validate_policies,
)
from tests.support.compare import collect_column, values
from tests.support.rows import customer, day, policy


def test_accepts_edge_case_policies_and_logs_valid_and_invalid_counts(
    spark, raw, caplog
):
    raw_base = raw(
        policies=[
            policy(1, term=("2017-05-05 23:00:00", "2017-05-05 01:00:00")),
            policy(2, end_date="never"),
            policy(3, " ", premium=None, holder=None),
            policy(4, premium=-0.01),
        ]
    )
    with caplog.at_level(logging.INFO, "coverbook"):
        assert collect_column(validate_policies(spark, raw_base), "policy_id") == [
            1,
            2,
            3,
        ]
    assert "3 valid rows, 1 invalid rows" in caplog.text


def test_quarantined_policy_lists_all_failed_rules_in_order(spark, raw):
    raw_base = raw(
        policies=[policy(None, None, premium=-1.0, term=("2017-02-02", "2017-02-01"))]
    )
    assert collect_column(quarantine_policies(spark, raw_base), ERRORS_COL) == [
        ["NegativePremium", "InvalidDateSequence", "NullPolicyStatus", "NullPolicyId"]
    ]


def test_run_without_invalid_rows_clears_quarantine(spark, raw, out):
    assert quarantine_policies(spark, raw(policies=[policy(None)]), out).count() == 1
    assert quarantine_policies(spark, raw(policies=[policy(1)]), out).isEmpty()


def test_strict_rules_detect_errors_masked_by_cleansing_and_preserve_raw_values(
    spark, raw, out
):
    raw_base = raw(
        policies=[
            policy(1, premium=0.0, end_date=None),
            policy(2, " active", premium=math.nan),
            policy(3, None, effective_date="", end_date="soon"),
        ]
    )
    quarantined_df = quarantine_policies_strict(spark, raw_base, out)
    assert values(quarantined_df, "policy_id", "policy_status", ERRORS_COL) == [
        (2, " active", ["MissingPremium"]),
        (3, None, ["NullPolicyStatus", "UnparseableDate"]),
    ]
    assert collect_column(spark.read.parquet(f"{out}/policies"), "policy_id") == [1]


def test_strict_validation_accepts_custom_rules(spark, raw):
    raw_base = raw(policies=[policy(1, premium=-1.0), policy(2, premium=1e11)])
    rules = [ValidationRule("Unrated", "premium_amount > 1e10")]
    quarantined_df = quarantine_policies_strict(spark, raw_base, rules=rules)
    assert values(quarantined_df, "policy_id", ERRORS_COL) == [(2, ["Unrated"])]


def test_customer_rules(spark, raw):
    raw_base = raw(
        customers=[
            customer(None, "  ", email="", date_of_birth=day("2017-01-02")),
            customer(1, email=None, date_of_birth=day("2017-01-01")),
            customer(2, email="a@b@example.com"),
            customer(3, email="ada@"),
        ]
    )
    assert values(quarantine_customers(spark, raw_base), "customer_id", ERRORS_COL) == [
        (None, ["NullCustomerId", "MissingName", "InvalidEmail", "FutureBirthDate"]),
        (2, ["InvalidEmail"]),
        (3, ["InvalidEmail"]),
    ]
