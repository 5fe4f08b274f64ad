"""Raw table schemas and schema validation helpers."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(18, 2)
CONTROL_TOTAL = DecimalType(20, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The first column of each table is its key. Timestamps arrive as strings and are parsed during
# cleansing.
RAW_SCHEMAS = {
    "policies_raw": build_schema(
        policy_id=BIGINT,
        customer_id=BIGINT,
        coverage_id=BIGINT,
        policy_status=STRING,
        coverage_details=STRING,
        effective_date=STRING,
        end_date=STRING,
        premium_amount=DOUBLE,
        update_timestamp=STRING,
        extract_date=DATE,
    ),
    "customers_raw": build_schema(
        customer_id=BIGINT,
        full_name=STRING,
        gender=STRING,
        email=STRING,
        street_address=STRING,
        city=STRING,
        state_province=STRING,
        postal_code=STRING,
        country=STRING,
        date_of_birth=DATE,
        update_timestamp=STRING,
        extract_date=DATE,
    ),
    "coverages_raw": build_schema(
        coverage_id=BIGINT,
        coverage_name=STRING,
        product_line=STRING,
        term_months=INT,
        sum_assured=DOUBLE,
    ),
    "schedules_raw": build_schema(
        schedule_id=BIGINT,
        policy_id=BIGINT,
        installment_no=INT,
        due_date=STRING,
        amount_due=DOUBLE,
        update_timestamp=STRING,
        extract_date=DATE,
    ),
    "payments_raw": build_schema(
        payment_id=BIGINT,
        policy_id=BIGINT,
        schedule_id=BIGINT,
        paid_at=STRING,
        amount=DOUBLE,
        payment_method=STRING,
        payment_status=STRING,
        update_timestamp=STRING,
        extract_date=DATE,
    ),
    "endorsements_raw": build_schema(
        endorsement_id=BIGINT,
        policy_id=BIGINT,
        endorsement_type=STRING,
        effective_date=STRING,
        premium_change=DOUBLE,
        prior_policy_id=BIGINT,
        notes=STRING,
        update_timestamp=STRING,
        extract_date=DATE,
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Tables loaded incrementally from daily extracts. The coverage catalogue gets a full refresh.
INCREMENTAL_TABLES = tuple(
    name for name in RAW_TABLES if "extract_date" in RAW_SCHEMAS[name].names
)


class SchemaMismatchError(ValueError):
    """Raised when data doesn't match the schema that a job or table requires."""


def get_key_column(raw_table: str) -> str:
    """Return the name of a raw table's key column."""
    return RAW_SCHEMAS[raw_table].names[0]


def require_columns(
    actual: StructType, expected: StructType, dataset_name: str
) -> None:
    """Raise if an expected column is missing or mistyped. Order and extra columns are ignored."""
    actual_types = dict(_layout(actual))
    errors = [
        (
            f"column {name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, expected_type in _layout(expected)
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaMismatchError(f"{dataset_name}: {'; '.join(errors)}")


def require_exact_schema(
    actual: StructType, expected: StructType, dataset_name: str
) -> None:
    """Raise unless column names, order and types exactly match the expected schema."""
    require_columns(actual, expected, dataset_name)
    if actual.names != expected.names:
        raise SchemaMismatchError(
            f"{dataset_name}: columns are {actual.names}, not {expected.names}"
        )


def _layout(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]
