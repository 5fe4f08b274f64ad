"""Declarative cleansing and validation. Both work row by row, without a shuffle."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, when
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from coverbook.frames import filter_without_pushdown

ERRORS_COL = "validation_errors"

Cleansers = Mapping[str, Callable[[Column], Column]]


@dataclass(frozen=True)
class ValidationRule:
    """A named check that fails when the SQL predicate ``broken_when`` is true; null passes."""

    name: str
    broken_when: str

    @property
    def column_name(self) -> str:
        """The snake_case column name used in reports, e.g. ``null_policy_id`` for NullPolicyId."""
        return re.sub(r"(?<=.)(?=[A-Z])", "_", self.name).lower()

    def is_broken(self) -> Column:
        return expr(f"coalesce({self.broken_when}, false)")


def cleanse(df: DataFrame, cleansers: Cleansers) -> DataFrame:
    """Apply each cleanser to its column, leaving other columns unchanged."""
    return df.withColumns(
        {name: cleanser(col(name)) for name, cleanser in cleansers.items()}
    )


def is_valid(rules: Sequence[ValidationRule]) -> Column:
    """Return a predicate that is true when a row passes all rules."""
    return reduce(and_, [~rule.is_broken() for rule in rules], lit(True))


def violated_rules(rules: Sequence[ValidationRule]) -> Column:
    """Return an array column naming the rules that a row violates, in rule order."""
    rule_names = array(*[when(rule.is_broken(), rule.name) for rule in rules])
    return array_compact(rule_names).cast("array<string>")


def get_valid_rows(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the rows that pass all rules, unchanged."""
    return filter_without_pushdown(df, is_valid(rules))


def get_rejected_rows(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return the rows that fail validation, with the violated rules in ``validation_errors``."""
    return df.where(~is_valid(rules)).withColumn(ERRORS_COL, violated_rules(rules))


def add_errors_field(schema: StructType) -> StructType:
    """Return ``schema`` extended with the ``validation_errors`` field of rejected rows."""
    return StructType([*schema, StructField(ERRORS_COL, ArrayType(StringType()))])
