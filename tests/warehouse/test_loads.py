from decimal import Decimal

import pytest

from coverbook.periods import REPORT_DAY
from coverbook.warehouse.loads import (
    load_dim_customer,
    load_policy_fact,
    load_summary_mart,
)
from tests.support.compare import values
from tests.support.rows import customer, policy


def test_summary_mart_uses_decimals_and_excludes_placeholder_premiums(spark, raw):
    raw_base = raw(
        policies=[
            policy(1, premium=0.01),
            policy(2, premium=0.02),
            policy(3, premium=1e11, holder=2),
            policy(4, "PENDING", premium=1e11),
        ],
        customers=[customer(1), customer(1), customer(2)],
    )
    assert values(load_summary_mart(spark, raw_base)) == [
        ("ACTIVE", 3, Decimal("0.03"), Decimal("0.02"), 2, REPORT_DAY),
        ("PENDING", 1, None, None, 1, REPORT_DAY),
    ]
