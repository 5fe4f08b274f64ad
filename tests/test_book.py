import pytest

from coverbook.crosscheck import statement
from coverbook.plans.book import Book
from coverbook.reports import billing, customers, lifecycle
from tests.support.compare import assert_matches_sql, collect_column, get_file_mtimes
from tests.support.rows import day, policy

LAST_EXTRACT_DATE = day("2018-01-01")


def test_book_excludes_rows_after_last_extract_date(spark, raw):
    raw_base = raw(
        policies=[policy(month, written=f"2017-0{month}-01") for month in (1, 2, 3)]
    )
    book = Book(spark, raw_base, through=day("2017-02-01"))
    assert collect_column(
        book.as_known_on(day("2017-01-31")).policies, "policy_id"
    ) == [1]
    assert collect_column(
        book.as_known_on(day("2017-12-31")).policies, "policy_id"
    ) == [1, 2]


def test_reports_reuse_materialized_tables_and_match_reference_sql(spark, awkward, out):
    query_by_report = {
        customers.customer_overview: "customer_totals",
        billing.arrears_aging: "arrears_by_age",
        lifecycle.status_transitions: "status_moves",
    }
    for report, query_name in query_by_report.items():
        result_df = report(
            spark, Book(spark, awkward, LAST_EXTRACT_DATE, trusted_base=out)
        )
        assert_matches_sql(result_df, awkward, statement(query_name))

    original_mtimes = get_file_mtimes(out)
    coverage_periods_df = customers.cover_spells(
        spark, Book(spark, awkward, LAST_EXTRACT_DATE, trusted_base=out)
    )
    assert_matches_sql(coverage_periods_df, awkward, statement("spells_of_cover"))
    assert all(out in path for path in coverage_periods_df.inputFiles())
    assert get_file_mtimes(out) == original_mtimes


def test_book_rejects_materialization_without_extract_date_cutoff(spark, empty, out):
    with pytest.raises(ValueError, match="stale"):
        Book(spark, empty, trusted_base=out)
