"""The six source entities, with their cleansing steps and validation rules."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from coverbook.frames import create_empty_df
from coverbook.functions.money import cents_or_zero, to_cents, zero_if_missing
from coverbook.functions.text import (
    null_if_missing,
    proper_name,
    standard_code,
    standard_email,
    standard_gender,
)
from coverbook.functions.times import parse_day, parse_instant
from coverbook.operators.latest import get_latest_by_key
from coverbook.operators.rules import (
    Cleansers,
    ValidationRule,
    cleanse,
    get_rejected_rows,
    get_valid_rows,
)
from coverbook.schemas import RAW_SCHEMAS, get_key_column


@dataclass(frozen=True)
class Entity:
    """A source record type and the steps that transform its raw rows into trusted rows."""

    name: str
    cleansers: Cleansers
    rules: tuple[ValidationRule, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def key(self) -> str:
        return get_key_column(self.raw_table)

    def cleansed_schema(self, spark: SparkSession) -> StructType:
        return self.cleanse(create_empty_df(spark, RAW_SCHEMAS[self.raw_table])).schema

    def cleanse(self, raw_df: DataFrame) -> DataFrame:
        return cleanse(raw_df, self.cleansers)

    def cleanse_keeping_raw(self, raw_df: DataFrame) -> DataFrame:
        """Cleanse the rows, preserving their original values in a ``raw`` struct column."""
        return self.cleanse(raw_df.withColumn("raw", struct(*raw_df.columns)))

    def valid(self, cleansed_df: DataFrame) -> DataFrame:
        return get_valid_rows(cleansed_df, self.rules)

    def rejected(self, cleansed_df: DataFrame) -> DataFrame:
        return get_rejected_rows(cleansed_df, self.rules)

    def latest(self, versions: DataFrame) -> DataFrame:
        return get_latest_by_key(versions, [self.key])


NULL_POLICY_ID = ValidationRule("NullPolicyId", "policy_id IS NULL")

POLICIES = Entity(
    "policies",
    cleansers={
        "policy_status": standard_code,
        "coverage_details": null_if_missing,
        "effective_date": parse_day,
        "end_date": parse_day,
        "premium_amount": zero_if_missing,
    },
    # Quarantined policy rows are labelled with the names of the rules they violate, in this order.
    rules=(
        ValidationRule("NegativePremium", "premium_amount < 0"),
        ValidationRule("InvalidDateSequence", "effective_date > end_date"),
        ValidationRule("NullPolicyStatus", "policy_status IS NULL"),
        NULL_POLICY_ID,
    ),
)

CUSTOMERS = Entity(
    "customers",
    cleansers={
        "full_name": proper_name,
        "gender": standard_gender,
        "email": standard_email,
    },
    rules=(
        ValidationRule("NullCustomerId", "customer_id IS NULL"),
        ValidationRule("MissingName", "full_name IS NULL OR full_name = ''"),
        ValidationRule("InvalidEmail", "email NOT RLIKE '^[^@]+@[^@]+$'"),
        ValidationRule("FutureBirthDate", "date_of_birth > extract_date"),
    ),
)

COVERAGES = Entity(
    "coverages",
    cleansers={"coverage_name": null_if_missing, "product_line": standard_code},
)

SCHEDULES = Entity(
    "schedules",
    cleansers={"due_date": parse_day, "amount_due": to_cents},
    rules=(
        ValidationRule("NullScheduleId", "schedule_id IS NULL"),
        NULL_POLICY_ID,
        ValidationRule("InvalidDate", "due_date IS NULL"),
        ValidationRule("InvalidAmount", "amount_due IS NULL OR amount_due < 0"),
    ),
)

PAYMENTS = Entity(
    "payments",
    cleansers={
        "paid_at": parse_instant,
        "amount": to_cents,
        "payment_method": standard_code,
        "payment_status": standard_code,
    },
    rules=(
        ValidationRule("NullPaymentId", "payment_id IS NULL"),
        NULL_POLICY_ID,
        ValidationRule("InvalidDate", "paid_at IS NULL"),
        ValidationRule("InvalidAmount", "amount IS NULL OR amount < 0"),
    ),
)

ENDORSEMENTS = Entity(
    "endorsements",
    cleansers={
        "endorsement_type": standard_code,
        "effective_date": parse_day,
        "premium_change": cents_or_zero,
        "notes": null_if_missing,
    },
    rules=(
        ValidationRule("NullEndorsementId", "endorsement_id IS NULL"),
        NULL_POLICY_ID,
        ValidationRule("InvalidDate", "effective_date IS NULL"),
    ),
)

ENTITIES = {
    entity.name: entity
    for entity in (POLICIES, CUSTOMERS, COVERAGES, SCHEDULES, PAYMENTS, ENDORSEMENTS)
}
