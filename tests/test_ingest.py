import logging
from pathlib import Path

import pytest
from coverbook.ingest.readiness import check_input_readiness
from coverbook.schemas import (
    RAW_SCHEMAS,
)
from coverbook.sources.catalog import Database
from coverbook.sources.drops import DropFolders
from coverbook.sources.raw import read_raw
from tests.support.compare import collect_column, values
from tests.support.rows import add_file, customer, day, policy

POLICY_IDS = (None, None, -(2**62), -5, 0, 3, 3, 4, 2**62 + 1)


@pytest.fixture
def landing(spark, out):
    return Database(spark, out)


def policies(spark, raw_base):
    return values(read_raw(spark, raw_base, "policies_raw"))


def test_extract_is_ready_when_its_folder_exists(spark, tmp_path):
    extracts = DropFolders(
        spark, str(tmp_path / "policies_raw"), RAW_SCHEMAS["policies_raw"]
    )
    assert check_input_readiness(extracts).isEmpty()
    add_file(tmp_path, "policies_raw", [policy(1), policy(1)], "2016/12/31")
    Path(extracts.path(day("2017-01-02"))).mkdir(parents=True)
    assert values(check_input_readiness(extracts, lag_days=3)) == [
        (day("2017-01-03"), "2016/12/31", True, 2),
        (day("2017-01-04"), "2017/01/01", False, 0),
        (day("2017-01-05"), "2017/01/02", True, 0),
    ]
    assert extracts.has(day("2017-01-02")) and not extracts.has(day("2017-01-01"))
    assert collect_column(extracts.read(day("2016-12-31")), "policy_id") == [1, 1]
