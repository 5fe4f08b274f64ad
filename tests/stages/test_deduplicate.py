import logging
from decimal import Decimal

from coverbook.operators.rules import ERRORS_COL
from coverbook.stages.deduplicate import deduplicate_policies
from coverbook.stages.refine import refine_payments
from tests.support.compare import values
from tests.support.rows import payment, policy


def test_deduplicate_keeps_latest_valid_version(spark, raw):
    raw_base = raw(
        policies=[
            policy(1, "newer", written="2017-03-01"),
            policy(1, "came late", written="2017-02-01", dropped="2017-09-01"),
            policy(2, "still valid"),
            policy(2, "rejected", written="2017-03-01", premium=-1.0),
            policy(3, "later drop", dropped="2017-01-02"),
            policy(3, "same time"),
            policy(4, "greater holder", holder=2),
            policy(4, "same drop"),
            policy(5, "any time", update_timestamp="--"),
            policy(5, "no time", update_timestamp=None),
        ]
    )
    assert values(
        deduplicate_policies(spark, raw_base), "policy_id", "policy_status"
    ) == [
        (1, "NEWER"),
        (2, "STILL VALID"),
        (3, "LATER DROP"),
        (4, "GREATER HOLDER"),
        (5, "ANY TIME"),
    ]


def test_refine_deduplicates_by_key_and_quarantines_invalid_rows(
    spark, raw, out, caplog
):
    raw_base = raw(
        payments=[
            payment(1),
            payment(1, amount=99.995, status="reversed ", written="2017-04-01"),
            payment(2, amount=-1.0, paid_at="yesterday", policy_id=None),
        ]
    )
    with caplog.at_level(logging.INFO, "coverbook"):
        current_df = refine_payments(spark, raw_base, out)
    assert values(current_df, "amount", "payment_status") == [
        (Decimal("100.00"), "REVERSED")
    ]
    assert values(
        spark.read.parquet(f"{out}/payments_quarantined"), "payment_id", ERRORS_COL
    ) == [(2, ["NullPolicyId", "InvalidDate", "InvalidAmount"])]
    assert "2 valid rows, 1 invalid rows" in caplog.text
