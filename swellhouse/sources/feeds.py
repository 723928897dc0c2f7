"""Validate landed provider responses and flatten them into rows.

Each body is parsed once in the JVM and validated independently, so a bad response never blocks the
others. A response is accepted or rejected as a whole.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    explode,
    isnotnull,
    isnull,
    posexplode,
    transform,
    when,
)

from swellhouse.functions.columns import Expression, as_column
from swellhouse.functions.payloads import is_json, is_not_text, parse_json
from swellhouse.functions.times import parse_iso_date, parse_iso_time
from swellhouse.operators.frames import (
    with_columns,
    with_columns_evaluated_once,
    repartition_for_parsing,
)
from swellhouse.operators.sizing import get_partition_count
from swellhouse.sources import schemas
from swellhouse.sources.schemas import SUN_TIMES, columns_ddl, variable_type

FORECAST_HORIZONS = range(1, 8)

_LINEAGE_COLUMNS = ("fetched_at AS ingested_at", "response_id", "run_date")
_WRONG_TYPE_ERROR = "a text member has another type"
_MISSING_FIELD_ERROR = "a required member is missing"
_SHORT_ARRAY_ERROR = "an array is shorter than the times"
_INVALID_TIME_CHECK = {
    "a time is missing or unreadable": "exists(times, time -> time IS NULL)"
}
_DUPLICATE_TIME_CHECK = {"a time repeats": "size(array_distinct(times)) < size(times)"}

# Number of response body bytes that count as one log row when sizing partitions.
_BYTES_PER_ROW = 32


def _repartition_by_size(responses: DataFrame) -> DataFrame:
    (total_bytes,) = responses.selectExpr(
        "coalesce(sum(octet_length(body)), 0)"
    ).first()
    return responses.repartition(
        get_partition_count(responses.sparkSession, total_bytes // _BYTES_PER_ROW),
        "response_id",
    )


class Feed(ABC):
    """Base class for a provider feed. `name` is its value in the feed column; `shape` is its body's DDL schema."""

    name: str
    shape: str

    def judge(self, responses: DataFrame, by_volume: bool = False) -> DataFrame:
        """Parse and validate this feed's responses, adding `payload`, `error` and `reason` columns.

        For a rejected response, `reason` is HTTP, NOT_JSON or INVALID and `error` gives the details.
        Both are null for an accepted response. `by_volume` measures the total body size first and repartitions
        into balanced partitions of bounded size, regardless of the input file layout.
        """
        feed_df = responses.filter(col("feed") == self.name)
        feed_df = (
            _repartition_by_size(feed_df)
            if by_volume
            else repartition_for_parsing(feed_df)
        )
        parsed_df = self._prepare(
            with_columns_evaluated_once(feed_df, payload=parse_json("body", self.shape))
        )
        error_conditions = {
            "the request timed out": "http_status IS NULL",
            "the status is not 200": "http_status <> 200",
            "the body is not JSON of the expected shape": "payload IS NULL",
            **self._faults(),
        }
        errors = [
            when(as_column(condition), message)
            for message, condition in error_conditions.items()
        ]
        reason = (
            when(F.expr("http_status IS DISTINCT FROM 200"), "HTTP")
            .when(isnull("payload") & ~is_json("body"), "NOT_JSON")
            .when(isnotnull("error"), "INVALID")
        )
        # Inlining checks on dozens of arrays into a filter would make constraint inference too expensive.
        return with_columns_evaluated_once(
            parsed_df, error=coalesce(*errors)
        ).withColumn("reason", reason)

    def _prepare(self, parsed_df: DataFrame) -> DataFrame:
        """Add columns needed for both validation and flattening."""
        return parsed_df

    @abstractmethod
    def _faults(self) -> Mapping[str, Expression]:
        """Map each error message to the condition on the parsed body that triggers it."""


class SeriesFeed(Feed):
    """Base class for time series feeds. Validation adds the parsed `times` and a `row_count`."""

    rows_per_entry = 1

    def rows(self, validated_df: DataFrame) -> DataFrame:
        """Flatten accepted responses into rows that include `ingested_at`, `response_id` and `run_date`."""
        return self._unfold(validated_df.filter("error IS NULL"))

    def _prepare(self, parsed_df):
        with_times_df = with_columns_evaluated_once(parsed_df, times=self._times())
        return with_columns(
            with_times_df, row_count=f"array_size(times) * {self.rows_per_entry}"
        )

    @abstractmethod
    def _times(self) -> Column:
        """Return an array of each entry's parsed time, with null for unparseable values."""

    @abstractmethod
    def _unfold(self, accepted_df: DataFrame) -> DataFrame:
        """Explode each response into rows."""


def _any_null_sql(fields: Iterable[str], texts: Iterable[str] = ()) -> str:
    exprs = [
        *(f"payload.{field}" for field in fields),
        *(f"string(payload.{field})" for field in texts),
    ]
    return " OR ".join(f"{expr} IS NULL" for expr in exprs)


def _min_array_length_sql(array_names: Iterable[str]) -> str:
    """Build a SQL expression for the length of the shortest non-null hourly array."""
    return f"least({', '.join(f'array_size(payload.hourly.{name})' for name in array_names)})"


def _hourly_schema(array_names: Iterable[str], time_type: str = "STRING") -> str:
    fields_ddl = ", ".join(
        f"{name} ARRAY<{variable_type(name)}>" for name in array_names
    )
    return f"""STRUCT<latitude DOUBLE, longitude DOUBLE, elevation DOUBLE,
        hourly STRUCT<time ARRAY<{time_type}>, {fields_ddl}>>"""


def _explode_hourly_arrays(
    responses: DataFrame, array_exprs: Mapping[str, str], *extra_columns: str
) -> DataFrame:
    """Explode parallel arrays into one row per timestamp with its `position`, ignoring extra trailing values."""
    arrays_df = responses.selectExpr(
        "spot_id",
        "times AS observation_time",
        *(f"coalesce({expr}, array()) AS {name}" for name, expr in array_exprs.items()),
        *extra_columns,
        *_LINEAGE_COLUMNS,
    )
    array_columns = ["observation_time", *array_exprs]
    exploded_df = arrays_df.select(
        "*", posexplode(arrays_zip(*array_columns)).alias("position", "hour")
    )
    return (
        exploded_df.drop(*array_columns)
        .select("*", "hour.*")
        .drop("hour")
        .filter("observation_time IS NOT NULL")
    )


class HourlyFeed(SeriesFeed):
    """Forecast feed with parallel hourly arrays. Missing variables are read as null."""

    def __init__(self, name: str, variables: Iterable[str]):
        self.name = name
        self.variables = tuple(variables)
        self.shape = _hourly_schema(self.variables)

    def _times(self):
        return transform(
            "payload.hourly.time", lambda text: parse_iso_time(text, apply_offset=False)
        )

    def _faults(self):
        return {
            _MISSING_FIELD_ERROR: _any_null_sql(["hourly.time"]),
            _SHORT_ARRAY_ERROR: f"{_min_array_length_sql(self.variables)} < size(times)",
            **_INVALID_TIME_CHECK,
            **_DUPLICATE_TIME_CHECK,
        }

    def _unfold(self, accepted_df):
        array_exprs = {name: f"payload.hourly.{name}" for name in self.variables}
        grid_cell_columns = (
            "payload.latitude",
            "payload.longitude",
            "payload.elevation",
        )
        return _explode_hourly_arrays(
            accepted_df, array_exprs, *grid_cell_columns
        ).drop("position")


class ForecastHistoryFeed(SeriesFeed):
    """Feed of forecasts issued one to seven days before each hour, with one array per variable and horizon."""

    name = "forecast"
    rows_per_entry = len(FORECAST_HORIZONS)
    arrays = tuple(
        f"{name}_previous_day{days}"
        for name in schemas.FORECAST_VARIABLES
        for days in FORECAST_HORIZONS
    )
    shape = _hourly_schema(arrays)

    def _times(self):
        return transform("payload.hourly.time", lambda text: parse_iso_time(text))

    def _faults(self):
        hourly_fields = [f"hourly.{name}" for name in ("time", *self.arrays)]
        return {
            _MISSING_FIELD_ERROR: _any_null_sql(
                ["latitude", "longitude", *hourly_fields]
            ),
            _SHORT_ARRAY_ERROR: f"{_min_array_length_sql(self.arrays)} < size(times)",
            **_INVALID_TIME_CHECK,
            **_DUPLICATE_TIME_CHECK,
        }

    def _unfold(self, accepted_df):
        def build_horizon_struct(days: int) -> Column:
            array_exprs = (
                f"payload.hourly.{name}_previous_day{days} AS {name}"
                for name in schemas.FORECAST_VARIABLES
            )
            return F.expr(f"struct({days} AS days, {', '.join(array_exprs)})")

        horizons_df = accepted_df.withColumn(
            "horizon", explode(array(*map(build_horizon_struct, FORECAST_HORIZONS)))
        )
        array_exprs = {name: f"horizon.{name}" for name in schemas.FORECAST_VARIABLES}
        extra_columns = (
            "horizon.days AS forecast_horizon_days",
            "payload.latitude",
            "payload.longitude",
        )
        return _explode_hourly_arrays(horizons_df, array_exprs, *extra_columns).drop(
            "position"
        )


class ArchiveFeed(SeriesFeed):
    """Historical conditions feed with parallel arrays, truncated to the shortest. Rows keep their `position`."""

    def __init__(self, name: str, variables: Iterable[str]):
        self.name = name
        self.variables = tuple(variables)
        self.shape = _hourly_schema(self.variables, time_type="VARIANT")

    def _times(self):
        min_length_sql = (
            f"coalesce({_min_array_length_sql(['time', *self.variables])}, 0)"
        )
        time_strings = F.expr(
            f"CAST(slice(payload.hourly.time, 1, {min_length_sql}) AS ARRAY<STRING>)"
        )
        return transform(
            time_strings, lambda text: parse_iso_time(text, apply_offset=False)
        )

    def _faults(self):
        trailing_times = F.expr(
            "slice(payload.hourly.time, size(times) + 1, size(payload.hourly.time))"
        )
        return {
            _MISSING_FIELD_ERROR: _any_null_sql(
                f"hourly.{name}" for name in ("time", *self.variables)
            ),
            _WRONG_TYPE_ERROR: exists(
                trailing_times, lambda time: time.isNull() | is_not_text(time)
            ),
            **_INVALID_TIME_CHECK,
        }

    def _unfold(self, accepted_df):
        return _explode_hourly_arrays(
            accepted_df, {name: f"payload.hourly.{name}" for name in self.variables}
        )


class DaylightFeed(SeriesFeed):
    """Feed of solar event times, with one entry per local day."""

    name = "daylight"
    shape = f"""STRUCT<tzid VARIANT, lat DOUBLE, lng DOUBLE, days ARRAY<STRUCT<
        date STRING, utc_offset VARIANT, {columns_ddl(SUN_TIMES, "STRING")}, day_length INT>>>"""

    def _times(self):
        return transform("payload.days.date", lambda text: parse_iso_date(text))

    def _faults(self):
        raw_sun_times = concat(*(f"payload.days.{name}" for name in SUN_TIMES))
        return {
            _MISSING_FIELD_ERROR: _any_null_sql(["days", "lat", "lng"], texts=["tzid"]),
            _WRONG_TYPE_ERROR: is_not_text("payload.tzid")
            | exists("payload.days.utc_offset", is_not_text),
            **_INVALID_TIME_CHECK,
            **_DUPLICATE_TIME_CHECK,
            "a sun time is unreadable": exists(
                raw_sun_times,
                lambda text: text.isNotNull() & parse_iso_time(text).isNull(),
            ),
        }

    def _unfold(self, accepted_df):
        days_df = accepted_df.withColumn("day", explode("payload.days"))
        raw_sun_times = array(*(f"day.{name}" for name in SUN_TIMES))
        return with_columns_evaluated_once(
            days_df, sun=transform(raw_sun_times, lambda text: parse_iso_time(text))
        ).selectExpr(
            "spot_id",
            "try_cast(day.date AS DATE) AS observation_date",
            "CAST(payload.tzid AS STRING) AS timezone",
            "CAST(day.utc_offset AS STRING) AS utc_offset",
            "payload.lat AS latitude",
            "payload.lng AS longitude",
            *(f"sun[{position}] AS {name}" for position, name in enumerate(SUN_TIMES)),
            "day.day_length AS day_length_seconds",
            *_LINEAGE_COLUMNS,
        )


class TideFeed(SeriesFeed):
    """Feed of predicted water levels for a tide station."""

    name = "tides"
    shape = "STRUCT<datum VARIANT, units VARIANT, timeline ARRAY<STRUCT<time STRING, level DOUBLE>>>"

    def _times(self):
        return transform("payload.timeline.time", lambda text: parse_iso_time(text))

    def _faults(self):
        return {
            "the response names no station": "tide_station_id IS NULL",
            _MISSING_FIELD_ERROR: _any_null_sql(["timeline"], texts=["datum", "units"]),
            _WRONG_TYPE_ERROR: is_not_text("payload.datum")
            | is_not_text("payload.units"),
            **_INVALID_TIME_CHECK,
            **_DUPLICATE_TIME_CHECK,
        }

    def _unfold(self, accepted_df):
        return accepted_df.selectExpr(
            "tide_station_id",
            "inline(arrays_zip(times, payload.timeline.level)) AS (observation_time, water_level_m)",
            "CAST(payload.datum AS STRING) AS datum",
            "CAST(payload.units AS STRING) AS units",
            *_LINEAGE_COLUMNS,
        )


class StationFeed(Feed):
    """Feed of candidate tide stations near a spot."""

    name = "stations"
    shape = """ARRAY<STRUCT<id VARIANT, name VARIANT, latitude DOUBLE, longitude DOUBLE,
        distance DOUBLE, source STRUCT<name VARIANT>,
        license STRUCT<type VARIANT, commercial_use BOOLEAN>, type VARIANT, timezone VARIANT,
        chart_datum VARIANT, datums_source VARIANT>>"""

    # Maps each string field of a candidate to its column in the station registry.
    texts = {
        "id": "tide_station_id",
        "name": "station_name",
        "source.name": "source",
        "license.type": "license",
        "type": "station_type",
        "timezone": "timezone",
        "chart_datum": "chart_datum",
        "datums_source": "datums_source",
    }

    def _faults(self):
        field_values = concat(*(f"payload.{field}" for field in self.texts))
        return {
            "a candidate is null": "exists(payload, candidate -> candidate IS NULL)",
            _WRONG_TYPE_ERROR: exists(field_values, is_not_text),
        }


WEATHER = HourlyFeed("weather", schemas.WEATHER_VARIABLES)
MARINE = HourlyFeed("marine", schemas.MARINE_VARIABLES)
DAYLIGHT = DaylightFeed()
TIDES = TideFeed()
FORECAST = ForecastHistoryFeed()
STATIONS = StationFeed()
WEATHER_HISTORY = ArchiveFeed("weather_history", schemas.WEATHER_HISTORY_VARIABLES)
MARINE_HISTORY = ArchiveFeed("marine_history", schemas.MARINE_HISTORY_VARIABLES)

# Maps each feed in a daily run to its target raw table. The fact tables require only the core feeds.
CORE_FEEDS = {
    WEATHER: schemas.WEATHER_HOURS,
    MARINE: schemas.MARINE_HOURS,
    DAYLIGHT: schemas.DAYLIGHT_DAYS,
    TIDES: schemas.TIDE_LEVELS,
}
DAILY_FEEDS = {**CORE_FEEDS, FORECAST: schemas.FORECAST_HISTORY}
