from coverbook.sources.raw import read_raw
from coverbook.stages.erasure import erase_former_customers
from tests.support.compare import collect_column, get_file_mtimes
from tests.support.rows import customer, payment, policy

PRE_CUTOFF_DATES = ("2014-01-01", "2014-12-31")


def test_erased_ids_stay_erased_when_source_redelivers_them(spark, raw, out):
    raw_base = raw(
        policies=[
            policy(1, "EXPIRED", term=PRE_CUTOFF_DATES),
            policy(2, holder=2, term=PRE_CUTOFF_DATES),
        ],
        customers=[customer(1), customer(2)],
    )
    original_mtimes = get_file_mtimes(raw_base)
    erase_former_customers(spark, raw_base, out)
    assert get_file_mtimes(raw_base) == original_mtimes
    assert collect_column(read_raw(spark, out, "customers_raw"), "customer_id") == [2]

    redelivered_base = raw(
        customers=[customer(1)], payments=[payment(7), payment(8, policy_id=2)]
    )
    assert collect_column(
        erase_former_customers(spark, redelivered_base, out), "erased_rows"
    ) == [1, 1]
    assert collect_column(read_raw(spark, out, "payments_raw"), "payment_id") == [8]
