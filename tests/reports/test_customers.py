from coverbook.reports.customers import customer_overview, top_customers
from coverbook.reports.identities import resolve_customer_identities, similar_customers
from tests.support.compare import values
from tests.support.rows import customer, endorsement, payment, policy


def test_overview_avoids_double_counting_and_includes_customers_without_policies(
    spark, raw
):
    raw_base = raw(
        policies=[policy(1), policy(2, "LAPSED")],
        customers=[customer(1), customer(1), customer(2)],
        payments=[payment(1), payment(2, amount=5.0), payment(3, status="FAILED")],
        endorsements=[endorsement(1), endorsement(2), endorsement(3, policy_id=2)],
    )
    columns = (
        "customer_id",
        "policies",
        "active_premium",
        "total_paid",
        "endorsements",
    )
    assert values(customer_overview(spark, raw_base), *columns) == [
        (1, 2, 100, 105, 3),
        (2, 0, 0, 0, 0),
    ]


def test_top_customers_breaks_ties_by_lowest_id_and_computes_share_before_limit(
    spark, raw
):
    premiums = {1: 25.0, 2: 50.0, 3: 25.0, 4: 0.0}
    raw_base = raw(
        policies=[
            policy(key, holder=key, premium=premium)
            for key, premium in premiums.items()
        ],
        customers=[customer(key, state_province=None) for key in premiums],
    )
    assert values(
        top_customers(spark, raw_base, places=2), "place", "customer_id", "region_share"
    ) == [
        (1, 2, 0.5),
        (2, 1, 0.25),
    ]


def test_identity_resolution_links_on_either_match_key_and_ignores_blanks(spark, raw):
    raw_base = raw(
        customers=[
            customer(5, email=" Shared@example.com"),
            customer(3, email="shared@example.com", postal_code="41200"),
            customer(4, "ADA QUILL", postal_code="41200"),
            customer(6, email="none", postal_code=""),
            customer(7, email="none", postal_code=""),
        ]
    )
    assert values(resolve_customer_identities(spark, raw_base)) == [
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
        (6, 6, 1),
        (7, 7, 1),
    ]


def test_fuzzy_name_match_requires_same_birth_date_and_postal_code(spark, raw):
    names = ["Zoë Day", "ZOË DAY", "Zoe Days", "Joe Days"]
    candidates = [
        customer(key, name, postal_code="41200") for key, name in enumerate(names)
    ]
    raw_base = raw(customers=[*candidates, customer(9, "Zoë Day")])
    assert values(similar_customers(spark, raw_base)) == [
        (0, 1, 0),
        (0, 2, 2),
        (1, 2, 2),
        (2, 3, 1),
    ]
