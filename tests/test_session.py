from threading import Barrier

import pytest

from coverbook.session import run_concurrently


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def action(name):
        barrier.wait()
        return name, sc.getLocalProperty("team")

    sc.setLocalProperty("team", "billing")
    results = run_concurrently(spark, lambda: action("first"), lambda: action("second"))
    sc.setLocalProperty("team", None)
    assert results == [("first", "billing"), ("second", "billing")]


def test_exception_is_raised_after_all_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
