from coverbook.operators.rules import ValidationRule, get_rejected_rows, get_valid_rows
from tests.support.compare import collect_column, values

RULES = (
    ValidationRule("Odd", "size % 2 <> 0"),
    ValidationRule("TooLarge", "size > 10"),
)


def test_each_row_is_valid_or_rejected_with_all_violated_rules(spark):
    df = spark.createDataFrame([(2,), (2,), (3,), (12,), (13,), (None,)], "size int")
    assert collect_column(get_valid_rows(df, RULES), "size") == [None, 2, 2]
    assert values(get_rejected_rows(df, RULES)) == [
        (3, ["Odd"]),
        (12, ["TooLarge"]),
        (13, ["Odd", "TooLarge"]),
    ]


def test_empty_rule_set_rejects_no_rows(spark):
    assert get_valid_rows(spark.range(3), ()).count() == 3
    assert get_rejected_rows(spark.range(3), ()).isEmpty()


def test_rule_column_name_is_snake_case():
    assert ValidationRule("NullPolicyId", "true").column_name == "null_policy_id"
