"""Factories for raw rows with valid defaults. All people and addresses are fictional."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coverbook.schemas import RAW_SCHEMAS

day = date.fromisoformat


def to_timestamp_string(value: str) -> str:
    """Format a date string as a source timestamp at noon; return full timestamps unchanged."""
    return value if " " in value else f"{value} 12:00:00"


def policy(
    policy_id, status="ACTIVE", *, holder=1, premium=100.0, term=None, **other
) -> dict:
    effective_date, end_date = term or ("2017-01-01", "2017-12-31")
    defaults = {
        "policy_id": policy_id,
        "customer_id": holder,
        "coverage_id": 1,
        "policy_status": status,
        "coverage_details": "level benefit",
        "effective_date": to_timestamp_string(effective_date),
        "end_date": to_timestamp_string(end_date),
        "premium_amount": premium,
    }
    return _make_version_row(defaults, **other)


def customer(customer_id, name="Ada Quill", **other) -> dict:
    defaults = {
        "customer_id": customer_id,
        "full_name": name,
        "gender": "F",
        "email": f"person{customer_id}@example.com",
        "street_address": "1 Mill Lane",
        "city": "Eastfield",
        "state_province": "North",
        "postal_code": f"P{customer_id}",
        "country": "Arland",
        "date_of_birth": day("1980-05-17"),
    }
    return _make_version_row(defaults, **other)


def coverage(coverage_id, product_line="TERM LIFE", name="Basic") -> dict:
    return {
        "coverage_id": coverage_id,
        "coverage_name": name,
        "product_line": product_line,
    }


def schedule(schedule_id, due="2017-03-01", amount=100.0, **other) -> dict:
    defaults = {
        "schedule_id": schedule_id,
        "policy_id": 1,
        "installment_no": 1,
        "due_date": to_timestamp_string(due),
        "amount_due": amount,
    }
    return _make_version_row(defaults, **other)


def payment(
    payment_id, paid="2017-03-01", amount=100.0, status="SETTLED", **other
) -> dict:
    defaults = {
        "payment_id": payment_id,
        "policy_id": 1,
        "schedule_id": 1,
        "paid_at": to_timestamp_string(paid),
        "amount": amount,
        "payment_method": "CARD",
        "payment_status": status,
    }
    return _make_version_row(defaults, **other)


def endorsement(
    endorsement_id, kind="RIDER_ADDED", on="2017-03-01", premium_delta=0.0, **other
) -> dict:
    defaults = {
        "endorsement_id": endorsement_id,
        "policy_id": 1,
        "endorsement_type": kind,
        "effective_date": to_timestamp_string(on),
        "premium_change": premium_delta,
    }
    return _make_version_row(defaults, **other)


def renewal(endorsement_id, policy_id, continues) -> dict:
    return endorsement(
        endorsement_id, "RENEWAL", policy_id=policy_id, prior_policy_id=continues
    )


def write_raw(raw_base: Path, **rows_by_entity: Sequence[dict]) -> str:
    """Write all six raw tables under a base path. Omitted entities are written as empty tables."""
    for table in RAW_SCHEMAS:
        add_file(raw_base, table, rows_by_entity.get(table.removesuffix("_raw"), []))
    return str(raw_base)


def add_file(
    raw_base: Path | str, table: str, rows: Sequence[dict], subfolder: str = ""
) -> None:
    """Append rows to a raw table as a new Parquet file."""
    folder = Path(raw_base, table, subfolder)
    folder.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[table]))
    pq.write_table(arrow_table, folder / f"{uuid4().hex}.parquet")


def add_file_missing_column(
    raw_base: Path | str, table: str, row: dict, column: str, name: str
) -> None:
    """Add a Parquet file that omits the given column to a raw table."""
    file_path = Path(raw_base, table, name)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist([row], to_arrow_schema(RAW_SCHEMAS[table]))
    pq.write_table(arrow_table.drop_columns(column), file_path)


def _make_version_row(
    defaults: dict, written="2017-01-01", dropped: str | None = None, **other
) -> dict:
    audit_fields = {
        "update_timestamp": to_timestamp_string(written),
        "extract_date": day(dropped or written[:10]),
    }
    return {**defaults, **audit_fields, **other}
