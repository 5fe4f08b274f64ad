"""Reports on the impact of cleansing and validation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    try_divide,
    unix_date,
    when,
)

from coverbook.frames import union_all
from coverbook.functions.money import is_missing_amount
from coverbook.operators.rules import ERRORS_COL, violated_rules, is_valid
from coverbook.plans.book import Source, open_book
from coverbook.plans.entities import CUSTOMERS, POLICIES, Entity
from coverbook.schemas import DOUBLE


def count_cleansing_outcomes(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Count nulled, filled, rewritten and unchanged values per cleansed column in one scan."""
    cleansed_df = entity.cleanse_keeping_raw(raw_df)

    def count_outcomes(col_name: str) -> Column:
        before = col("raw")[col_name]
        after = col(col_name)
        raw_type = raw_df.schema[col_name].dataType
        was_missing = (
            is_missing_amount(before) if raw_type == DOUBLE else before.isNull()
        )
        is_changed = (
            before != after
            if cleansed_df.schema[col_name].dataType == raw_type
            else after.isNotNull()
        )
        nulled = count_if(before.isNotNull() & after.isNull())
        filled = count_if(was_missing & after.isNotNull())
        rewritten = count_if(~was_missing & is_changed)
        return struct(
            lit(entity.raw_table).alias("table_name"),
            lit(col_name).alias("column_name"),
            nulled.alias("nulled"),
            filled.alias("filled"),
            rewritten.alias("rewritten"),
            (count("*") - nulled - filled - rewritten).alias("unchanged"),
        )

    counts = cleansed_df.agg(
        array(*map(count_outcomes, entity.cleansers)).alias("columns")
    )
    return counts.select(inline("columns"))


def cleansing_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the policy and customer values that cleansing nulled, filled, rewrote or left as is."""
    book = open_book(spark, source)
    return union_all(
        count_cleansing_outcomes(book.raw(entity), entity)
        for entity in (POLICIES, CUSTOMERS)
    )


def count_rule_violations_by_extract(
    cleansed_df: DataFrame, entity: Entity
) -> DataFrame:
    """Count valid rows, invalid rows and violations of each rule by extract date.

    A row may be counted under several rules.
    """
    is_valid_row = is_valid(entity.rules)
    return cleansed_df.groupBy("extract_date").agg(
        count("*").alias("total_rows"),
        count_if(is_valid_row).alias("valid_rows"),
        count_if(~is_valid_row).alias("invalid_rows"),
        *[count_if(rule.is_broken()).alias(rule.column_name) for rule in entity.rules],
    )


def validation_rule_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rejected policy rows in each daily extract, in total and by rule."""
    return count_rule_violations_by_extract(
        open_book(spark, source).cleansed(POLICIES), POLICIES
    )


def compute_repair_times(cleansed_df: DataFrame, entity: Entity) -> DataFrame:
    """For each rule, count rejected rows and the days until a valid row arrived for the same key.

    Rows are pre-aggregated by key, extract date and violated rules, so the number of days bounds
    each key's window size.
    """
    day = col("day")
    row_count = col("count")
    days_to_repair = col("waited")
    validation_counts = cleansed_df.groupBy(
        entity.key,
        unix_date("extract_date").alias("day"),
        violated_rules(entity.rules).alias(ERRORS_COL),
    ).count()
    desc_window = Window.partitionBy(entity.key).orderBy(day.desc())
    later_extracts_window = desc_window.rangeBetween(Window.unboundedPreceding, -1)
    next_valid_day = F.min(when(size(ERRORS_COL) == 0, day)).over(later_extracts_window)
    repaired_rows = F.sum(when(days_to_repair.isNotNull(), row_count).otherwise(0))
    return (
        validation_counts.withColumn("waited", next_valid_day - day)
        .withColumn("rule", explode(ERRORS_COL))
        .groupBy("rule")
        .agg(
            F.sum(row_count).alias("rejected_rows"),
            repaired_rows.alias("repaired_rows"),
            try_divide(F.sum(days_to_repair * row_count), repaired_rows).alias(
                "mean_days"
            ),
            F.max(days_to_repair).alias("max_days"),
        )
    )


def quarantine_repair_times(spark: SparkSession, source: Source) -> DataFrame:
    """Report by rule how many quarantined policy rows were corrected upstream, and how quickly.

    Rules whose rows are corrected slowly or never need manual remediation.
    """
    return compute_repair_times(open_book(spark, source).cleansed(POLICIES), POLICIES)
