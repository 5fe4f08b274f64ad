"""Daily extracts stored in date-based folders: ``<base>/yyyy/MM/dd``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract, try_to_date
from pyspark.sql.types import StructType

from coverbook.frames import create_empty_df
from coverbook.schemas import BIGINT, DATE, build_schema
from coverbook.sources.files import Location
from coverbook.sources.folders import read_with_schema_check, read_folder

FOLDER_FORMAT = "yyyy/MM/dd"
YEAR_FOLDERS = "[0-9][0-9][0-9][0-9]"
_DAY_FOLDERS = f"{YEAR_FOLDERS}/[01][0-9]/[0-3][0-9]"
_DATE_FOLDER_PATTERN = r"/(\d{4}/\d\d/\d\d)/[^/]+$"


def is_extracted_on(days: Sequence[date]) -> Column:
    """Return a predicate matching rows whose ``extract_date`` is in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"extract_date IN ({date_literals})" if days else "false")


@dataclass(frozen=True)
class DropFolders:
    """A table's daily extracts. Each is available once its folder exists, without a marker file."""

    spark: SparkSession
    base: str
    schema: StructType

    NESTED = True

    def path(self, day: date) -> str:
        return f"{self.base}/{day.isoformat().replace('-', '/')}"

    def has(self, day: date) -> bool:
        return Location(self.spark, self.path(day)).exists()

    def days(self) -> list[date]:
        """Return the sorted dates that have an extract folder."""
        paths = Location(self.spark, self.base).folders(_DAY_FOLDERS)
        return sorted(date(*map(int, path.split("/")[-3:])) for path in paths)

    def bytes_of(self, day: date) -> int:
        return Location(self.spark, self.path(day)).size()

    def read(self, *days: date) -> DataFrame:
        """Read the extracts for the given dates, checking every file for missing columns.

        The extracts must exist. No other extract folders are listed.
        """
        if not days:
            return create_empty_df(self.spark, self.schema)
        paths = list(map(self.path, days))
        return read_with_schema_check(
            self.spark, self.base, self.schema, self.NESTED, only=paths
        )

    def sizes(self) -> DataFrame:
        """Return the ``row_count`` per non-empty ``drop_date`` without reading data columns."""
        if not Location(self.spark, self.base).exists():
            return create_empty_df(
                self.spark, build_schema(drop_date=DATE, row_count=BIGINT)
            )
        df = read_folder(self.spark, self.base, self.schema, nested=True)
        file_counts_df = df.select("_metadata.file_path").groupBy("file_path").count()
        day = try_to_date(
            regexp_extract("file_path", _DATE_FOLDER_PATTERN, 1), FOLDER_FORMAT
        )
        return file_counts_df.groupBy(day.alias("drop_date")).agg(
            F.sum("count").alias("row_count")
        )


class ExtractPartitions(DropFolders):
    """Extracts in the Hive-style layout written by imports: ``<base>/extract_date=yyyy-MM-dd``."""

    NESTED = False

    def path(self, day: date) -> str:
        return f"{self.base}/extract_date={day}"

    def days(self) -> list[date]:
        paths = Location(self.spark, self.base).folders("extract_date=[0-9]*")
        return sorted(date.fromisoformat(path.rpartition("=")[2]) for path in paths)


def discover_extracts(
    spark: SparkSession, path: str, schema: StructType
) -> DropFolders | None:
    """Detect a table's extract layout and return its reader, or None if neither layout matches."""
    folder = Location(spark, path)
    if folder.has(YEAR_FOLDERS):
        return DropFolders(spark, path, schema)
    return (
        ExtractPartitions(spark, path, schema) if folder.has("extract_date=*") else None
    )
