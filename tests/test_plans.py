"""Test the physical plan properties that affect performance at scale."""

import re

import pytest
from coverbook.plans.book import Book
from coverbook.quality import arrivals, effects, losses
from coverbook.reports import billing, customers
from tests.support.rows import day


@pytest.fixture
def plan(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def get_scanned_columns(plan_text):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan_text)))
    )


def test_extract_date_filter_is_pushed_down(spark, awkward, plan):
    plan_text = plan(Book(spark, awkward, through=day("2017-06-30")).policies)
    assert re.search(
        r"PushedFilters:.*LessThanOrEqual\(extract_date,2017-06-30\)", plan_text
    )


def test_deduplication_uses_partial_aggregation_and_one_shuffle(spark, awkward, plan):
    plan_text = plan(Book(spark, awkward).policies)
    assert count_plan_nodes(plan_text, "Exchange") == 1
    assert "partial_max" in plan_text


def test_validation_does_not_reparse_dates(spark, awkward, plan):
    assert plan(Book(spark, awkward).policies).count("RLIKE(end_date") == 1


def test_policy_history_windows_share_one_shuffle(spark, awkward, plan):
    assert count_plan_nodes(plan(Book(spark, awkward).policy_history), "Exchange") == 1


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (effects.validation_rule_report, "coverage_details"),
        (arrivals.late_arrivals, "policy_id"),
        (arrivals.drop_volume_check, "update_timestamp"),
        (losses.referential_integrity, "extract_date"),
        (customers.cover_spells, "full_name"),
    ],
)
def test_unused_columns_are_pruned(spark, awkward, plan, job, unread):
    scanned_columns = get_scanned_columns(plan(job(spark, awkward)))
    assert scanned_columns and unread not in scanned_columns


def test_small_customer_table_is_broadcast(spark, awkward, plan):
    assert count_plan_nodes(plan(Book(spark, awkward).fact), "BroadcastHashJoin") == 1


def test_skewed_customer_join_is_salted_when_not_broadcast(
    spark, awkward, as_if_large, plan
):
    plan_text = plan(Book(spark, awkward).fact)
    assert "Broadcast" not in plan_text
    assert re.search(r"hashpartitioning\(customer_id#\w+, _salt", plan_text)


def test_top_customers_applies_partial_limit_before_shuffle(spark, awkward, plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(customers.top_customers(spark, awkward))
    )


def test_policy_state_lookup_and_payment_allocation_avoid_joins(spark, awkward, plan):
    assert "Join" not in plan(billing.payments_with_policy_state(spark, awkward))
    assert "Join" not in plan(billing.allocate_payments(spark, awkward))
