"""Check whether the input extract for each run date has arrived."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, date_add, date_format, lit

from coverbook.frames import create_literal_df
from coverbook.periods import LAG_DAYS, days_through
from coverbook.schemas import BOOLEAN, DATE, build_schema
from coverbook.sources.drops import FOLDER_FORMAT, DropFolders


def check_input_readiness(extracts: DropFolders, lag_days: int = LAG_DAYS) -> DataFrame:
    """Return each run date's input folder, whether it exists, and its row count.

    Covers the run dates for the earliest through the latest extract, including any gaps.
    """
    extract_dates = set(extracts.days())
    date_range = (
        days_through(min(extract_dates), max(extract_dates)) if extract_dates else []
    )
    calendar_df = create_literal_df(
        extracts.spark,
        [(day, day in extract_dates) for day in date_range],
        build_schema(drop_date=DATE, ready=BOOLEAN),
    )
    return calendar_df.join(extracts.sizes(), "drop_date", "left").select(
        date_add("drop_date", lag_days).alias("run_date"),
        date_format("drop_date", FOLDER_FORMAT).alias("input_folder"),
        "ready",
        coalesce("row_count", lit(0)).alias("row_count"),
    )
