from coverbook.stages.repair import replay_quarantine
from tests.support.compare import collect_column, values
from tests.support.rows import policy


def test_replay_applies_only_approved_repairs_and_preserves_newer_versions(
    spark, raw, out
):
    raw_base = raw(
        policies=[
            policy(1, "PENDING"),
            policy(1, None, premium=-5.0, written="2017-02-01"),
            policy(2, "LAPSED", written="2017-03-01"),
            policy(2, premium=-1.0),
            policy(2, None),
            policy(3, term=("2017-12-31", "2017-01-01")),
        ]
    )
    current_df = replay_quarantine(
        spark, raw_base, out, ["NegativePremium", "NullPolicyStatus"]
    )
    assert values(
        current_df, "policy_id", "policy_status", "premium_amount", "repaired"
    ) == [
        (1, "PENDING", 5.0, True),
        (2, "LAPSED", 100.0, False),
    ]
    released_df = spark.read.parquet(f"{out}/replayed/policies_released")
    assert values(released_df, "before.premium_amount", "validation_errors") == [
        (-5.0, ["NegativePremium", "NullPolicyStatus"]),
        (-1.0, ["NegativePremium"]),
    ]
    assert collect_column(
        spark.read.parquet(f"{out}/replayed/policies_quarantined"), "policy_id"
    ) == [2, 3]
