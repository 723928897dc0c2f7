"""Atomic publication of the hourly and daily fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swellhouse.plans.facts import published_hours, summarise_days
from swellhouse.runs import DEFAULT_AS_OF
from swellhouse.session import limit_codegen_method_size
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SPOT_DAY_KEY
from swellhouse.storage.layout import TableLayout
from swellhouse.storage.scratch import materialize
from swellhouse.storage.warehouse import Step, Warehouse, unchanged

_SPOT_LAYOUT = TableLayout(looked_up_by="spot_id")


class PublishedFacts:
    """A warehouse's hourly and daily forecast fact tables.

    The hourly table is written first. The daily table's commit then records the hourly version and the as-of
    date, publishing both atomically. A job that fails between the two writes publishes neither.
    """

    def __init__(self, warehouse: Warehouse):
        self._hourly = warehouse.table(
            "marts/hourly_fact",
            [*SPOT_DAY_KEY, "observation_time"],
            layout=_SPOT_LAYOUT,
        )
        self._daily = warehouse.table(
            "marts/daily_fact", SPOT_DAY_KEY, layout=_SPOT_LAYOUT
        )

    def as_of(self) -> date | None:
        """Return the as-of date of the published facts, or None if nothing has been published."""
        return (
            date.fromisoformat(self._daily.notes()["as_of"])
            if self._daily.exists()
            else None
        )

    def resolve(self, as_of: date | None) -> date:
        """Return the effective as-of date. Raise ValueError if `as_of` conflicts with the published date."""
        published_as_of = self.as_of()
        if as_of and published_as_of and as_of != published_as_of:
            raise ValueError(
                f"The published facts are as of {published_as_of}, not {as_of}. Rebuild them first."
            )
        return as_of or published_as_of or DEFAULT_AS_OF

    def not_before_published(self, as_of: date | None) -> date:
        """Return the later of `as_of` and the published date, so a refresh job never rolls the facts back."""
        return max(filter(None, (as_of, self.as_of())), default=DEFAULT_AS_OF)

    def read(self, day: date | None = None) -> tuple[DataFrame, DataFrame]:
        """Read a consistent snapshot of the hourly and daily facts, filtering the hourly rows to `day` if given."""
        version = self._daily.version()
        hours = self._hourly.read_days(
            day or date.min,
            day or date.max,
            self._daily.notes(version)["hourly_version"],
        )
        return hours, self._daily.read(version)

    def publish(
        self,
        hours: DataFrame,
        as_of: date,
        observe_hourly: Step = unchanged,
        observe_daily: Step = unchanged,
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite both fact tables and return the stored data. The two hooks observe rows as they are written."""
        with limit_codegen_method_size(hours.sparkSession):
            hours = self._hourly.replace(hours, None, observe_hourly)
        return hours, self._daily.replace(
            summarise_days(hours), self._notes(as_of), observe_daily
        )

    def can_update(self, as_of: date) -> bool:
        """Return whether facts are published for `as_of`, with no incomplete write since."""
        return self._daily.exists() and self._daily.notes() == self._notes(as_of)

    def update(self, spots: DataFrame, hours: DataFrame) -> None:
        """Replace all published hourly rows for `spots` with `hours`, and recompute their daily aggregates."""
        with limit_codegen_method_size(hours.sparkSession):
            hours = materialize(hours)
        self._hourly.replace_groups(spots, hours)
        self._daily.replace_groups(
            spots, summarise_days(hours), self._notes(self.as_of())
        )

    def _notes(self, as_of: date) -> dict:
        return {"as_of": as_of.isoformat(), "hourly_version": self._hourly.version()}


def get_serving_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, as_of: date | None
) -> tuple[DataFrame, DataFrame]:
    """Return the published hourly and daily facts, or compute them from the raw tables if none are published."""
    if (
        warehouse_dir
        and (facts := PublishedFacts(Warehouse(spark, warehouse_dir))).as_of()
    ):
        facts.resolve(as_of)
        return facts.read()
    hours = published_hours(
        RawTables(spark, data_dir, warehouse_dir), as_of or DEFAULT_AS_OF
    )
    return hours, summarise_days(hours)
