"""The book of business: every trusted table, derived lazily from the raw ones."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coverbook.frames import union_all, filter_without_pushdown
from coverbook.functions.money import to_cents
from coverbook.functions.times import parse_instant
from coverbook.operators.history import (
    VALID_FROM,
    deduplicate_versions,
    build_validity_periods,
)
from coverbook.operators.latest import VERSION_ORDER
from coverbook.operators.skew import HotKeys, find_hot_keys, skew_join
from coverbook.plans.entities import (
    COVERAGES,
    CUSTOMERS,
    ENDORSEMENTS,
    PAYMENTS,
    POLICIES,
    SCHEDULES,
    Entity,
)
from coverbook.plans.star import (
    build_customer_dimension,
    policy_fact,
    build_policy_fact_spans,
)
from coverbook.schemas import RAW_TABLES
from coverbook.session import run_concurrently
from coverbook.sources.folders import read_or_create_table
from coverbook.sources.raw import RawTable

# A policy gets a new version in its history when one of these changes.
POLICY_STATE_COLUMNS = ("customer_id", "policy_status", "premium_amount")


def has_status(*statuses: str) -> Column:
    """Whether a row's ``policy_status`` is exactly one of those given."""
    return col("policy_status").isin(*statuses)


def with_valid_from(versions: DataFrame) -> DataFrame:
    """The versions whose update time is readable, with that time as ``valid_from``."""
    parsed = versions.withColumn(VALID_FROM, parse_instant(col("update_timestamp")))
    return filter_without_pushdown(parsed, col(VALID_FROM).isNotNull())


def _trusted_table(derive: Callable[["Book"], DataFrame]) -> cached_property:
    """Declare a table that is costly to derive, and so is stored by a book that has a folder."""

    @wraps(derive)
    def table(book: "Book") -> DataFrame:
        if book.trusted_base is None:
            return derive(book)
        folder = f"{book.trusted_base}/{book.through}"
        return read_or_create_table(
            book.spark, folder, derive.__name__, partial(derive, book)
        )

    return cached_property(table)


class Book:
    """The trusted tables that follow from the raw tables under one base path.

    With ``through``, only drops extracted on or before that day count, which gives the book as
    it was known then. A raw table is opened only when something needs it.

    With ``trusted_base`` too, each trusted table is stored there by the first job that needs it
    and read by all later ones, so a day's reports refine the raw rows only once. All drops
    through that day must have landed by then.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_base: str,
        through: date | None = None,
        trusted_base: str | None = None,
    ):
        if trusted_base and through is None:
            raise ValueError(
                "stored tables need a last extract date, or they would go stale"
            )
        self.spark = spark
        self.raw_base = raw_base
        self.through = through
        self.trusted_base = trusted_base
        self._opened: dict[str, RawTable] = {}

    def as_known_on(self, day: date) -> "Book":
        """The same book without the drops after a day."""
        other = Book(
            self.spark, self.raw_base, min(day, self.through or day), self.trusted_base
        )
        other._opened = self._opened
        return other

    def raw_tables(self, tables: Sequence[str] = RAW_TABLES) -> dict[str, DataFrame]:
        """Raw tables by name. All are checked against their schemas before any is returned."""
        readers = [
            partial(self._table(table).rows, last=self.through) for table in tables
        ]
        return dict(zip(tables, run_concurrently(self.spark, *readers)))

    def raw(self, entity: Entity) -> DataFrame:
        return self.drops(entity)

    def drops(
        self, entity: Entity, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """An entity's raw rows that were extracted from ``first`` through ``last``."""
        last = min(filter(None, (last, self.through)), default=None)
        return self._table(entity.raw_table).rows(first, last)

    def last_drop(self, entity: Entity) -> date:
        """The day through which the book knows an entity."""
        return (
            self.through
            or self.raw(entity).agg(F.max("extract_date")).first()[0]
            or date.min
        )

    def cleansed(self, entity: Entity) -> DataFrame:
        return entity.cleanse(self.raw(entity))

    def valid(self, entity: Entity) -> DataFrame:
        return entity.valid(self.cleansed(entity))

    def current(self, entity: Entity) -> DataFrame:
        """The latest valid version of each record, with its update time and extract date."""
        return entity.latest(self.valid(entity))

    def hot_keys(self, key: str, *entities: Entity) -> HotKeys:
        """The values of a column that dominate the given entities' raw rows taken together."""
        return find_hot_keys(
            union_all(self.raw(entity).select(key) for entity in entities), key
        )

    @_trusted_table
    def policies(self) -> DataFrame:
        """One row per policy, also for policies without a known customer."""
        return self.current(POLICIES)

    @cached_property
    def priced_policies(self) -> DataFrame:
        """The policies with premiums in exact money, for reports that join customers later."""
        return _round_premium(self.policies)

    @_trusted_table
    def customers(self) -> DataFrame:
        return build_customer_dimension(self.cleansed(CUSTOMERS))

    @_trusted_table
    def fact(self) -> DataFrame:
        """One row per policy of a known customer, with its premium in exact money."""
        return policy_fact(self.policies, self.raw(CUSTOMERS), weigh=self.raw(POLICIES))

    @cached_property
    def fact_by_product(self) -> DataFrame:
        return self.with_product_line(self.fact)

    @_trusted_table
    def schedules(self) -> DataFrame:
        return self.current(SCHEDULES).drop(*VERSION_ORDER)

    @_trusted_table
    def payments(self) -> DataFrame:
        return self.current(PAYMENTS).drop(*VERSION_ORDER)

    @cached_property
    def settled_payments(self) -> DataFrame:
        return self.payments.where(col("payment_status") == "SETTLED")

    @_trusted_table
    def endorsements(self) -> DataFrame:
        """One row per endorsement, without its notes.

        The notes rank last among the tie-breakers, so they can be left out before the shuffle.
        """
        return ENDORSEMENTS.latest(self.valid(ENDORSEMENTS).drop("notes")).drop(
            *VERSION_ORDER
        )

    @cached_property
    def renewals(self) -> DataFrame:
        """The endorsements by which ``policy_id`` continues a different ``prior_policy_id``."""
        continues_another = col("prior_policy_id") != col("policy_id")
        return self.endorsements.where(
            (col("endorsement_type") == "RENEWAL") & continues_another
        )

    @cached_property
    def hot_policies(self) -> HotKeys:
        """The policies with too many versions for one task."""
        return self.hot_keys("policy_id", POLICIES)

    @_trusted_table
    def policy_versions(self) -> DataFrame:
        """Each policy's state at every instant when the source wrote it, changed or not."""
        versions = deduplicate_versions(
            with_valid_from(self.valid(POLICIES)), self.hot_policies
        )
        return _round_premium(versions).select(
            "policy_id", VALID_FROM, *POLICY_STATE_COLUMNS
        )

    @cached_property
    def policy_history(self) -> DataFrame:
        """Each policy's changes of holder, status or premium, as periods of validity."""
        return build_validity_periods(
            self.policy_versions, self.hot_policies, POLICY_STATE_COLUMNS
        )

    def fact_spans(self, cutoffs: Sequence[date]) -> DataFrame:
        """The fact rows of several extract dates, each with the range of those it holds for."""
        customers = self.raw(CUSTOMERS)
        return build_policy_fact_spans(
            self.valid(POLICIES), customers, cutoffs, weigh=self.raw(POLICIES)
        )

    def with_product_line(self, policies: DataFrame) -> DataFrame:
        """Add each policy's ``product_line``, null if its coverage is unknown."""
        lines = self.cleansed(COVERAGES).select("coverage_id", "product_line")
        return self.join_policies(policies, lines, "coverage_id", "left")

    def with_renewed(self, policies: DataFrame) -> DataFrame:
        """Add ``is_renewed``: whether some other policy continues this one."""
        continued = self.renewals.select(
            col("prior_policy_id").alias("policy_id")
        ).distinct()
        marked = continued.withColumn("is_renewed", lit(True))
        return policies.join(marked, "policy_id", "left").fillna(False, "is_renewed")

    def join_policies(
        self, policies: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join one-per-policy rows to a table on a column that many policies may share."""
        return skew_join(
            policies, table, key, how, spread_by="policy_id", weigh=self.raw(POLICIES)
        )

    def _table(self, name: str) -> RawTable:
        if name not in self._opened:
            self._opened[name] = RawTable(self.spark, self.raw_base, name)
        return self._opened[name]


# What a report runs on: the base path of the raw tables, or a book that several reports share.
Source = str | Book


def open_book(spark: SparkSession, source: Source) -> Book:
    return source if isinstance(source, Book) else Book(spark, source)


def _round_premium(policies: DataFrame) -> DataFrame:
    return policies.withColumn("premium_amount", to_cents(col("premium_amount")))
