import math
from pathlib import Path

import pytest

from coverbook.stages.cleanse import cleanse_policies, run_cleansing
from tests.support.compare import values
from tests.support.rows import add_file, day, policy


def test_cleanse_policies_normalizes_values_and_preserves_all_rows(spark, raw):
    raw_base = raw(
        policies=[
            policy(None, None, premium=math.nan, coverage_details="n/a"),
            policy(1, " lapsed  ", premium=None, coverage_details="N/A"),
            policy(2, premium=-4.5, effective_date="2017-02-30 00:00:00"),
            policy(2, premium=-4.5, effective_date="2017-02-30 00:00:00"),
        ]
    )
    columns = (
        "policy_id",
        "policy_status",
        "coverage_details",
        "effective_date",
        "premium_amount",
    )
    assert values(cleanse_policies(spark, raw_base), *columns) == [
        (None, None, "n/a", day("2017-01-01"), 0.0),
        (1, "LAPSED", None, day("2017-01-01"), 0.0),
        (2, "ACTIVE", "level benefit", None, -4.5),
        (2, "ACTIVE", "level benefit", None, -4.5),
    ]


def test_writes_no_output_when_input_table_is_missing(spark, tmp_path, out):
    add_file(tmp_path / "raw", "policies_raw", [policy(1)])
    with pytest.raises(FileNotFoundError, match="customers_raw"):
        run_cleansing(spark, str(tmp_path / "raw"), out)
    assert not Path(out).exists()
