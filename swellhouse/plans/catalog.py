"""Registry of models by name, for jobs that build or validate multiple models."""

from collections.abc import Callable, Iterable
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, Observation

from swellhouse.plans import (
    buoys,
    conditions,
    contests,
    daylight,
    dimensions,
    facts,
    forecasts,
    history,
    staging,
    tides,
)
from swellhouse.runs import DEFAULT_AS_OF
from swellhouse.session import run_concurrently
from swellhouse.sources import schemas
from swellhouse.sources.feeds import MARINE_HISTORY, WEATHER_HISTORY
from swellhouse.sources.raw import RawTables
from swellhouse.storage.scratch import materialize

# Models that only select or rename columns of a manually maintained table or of a log's current rows.
_VIEWS = {
    *(
        "surf_spots",
        "spot_profiles",
        "direction_windows",
        "daylight_days",
        "tide_levels",
    ),
    *(
        "stage_weather",
        "stage_marine",
        "stage_forecast_history",
        "stage_daylight",
        "stage_tide_levels",
    ),
}

# Chains of dependent models, upstream first.
_MODEL_CHAINS = (
    ("hourly_fact", "daily_fact"),
    ("ingest_buoy_readings", "stage_buoy_readings", "buoy_wave_conditions"),
    ("stage_heat_results", "ingest_heat_results"),
    ("spot_dimension", "direction_window_dimension"),
)


class Catalog:
    """Provides the models built from one set of raw tables.

    A model is a lazy plan until a materialized DataFrame is assigned to its name; models looked up
    later build on that DataFrame. `observations` holds the metrics collected while those were written.
    """

    def __init__(self, raw: RawTables, as_of: date = DEFAULT_AS_OF):
        self.raw = raw
        self.as_of = as_of
        self.observations: dict[str, Observation] = {}
        self._models: dict[str, DataFrame] = {}
        self.materialized: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._models:
            self._models[name] = MODELS[name](self)
        return self._models[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._models[name] = df

    def since(self, name: str, start_date: date) -> DataFrame:
        """Build a model from the daily logs since `start_date`, or return the full model if already in the catalog."""
        if name in self._models:
            return self._models[name]
        return Catalog(
            self.raw.between(datetime.combine(start_date, time())), self.as_of
        )[name]

    def materialize(self, *names: str) -> None:
        """Materialize models in the given order so they can be reused without recomputation."""
        for name in names:
            self[name] = materialize(self[name])
            self.materialized.add(name)

    def build(self, names: Iterable[str]) -> None:
        """Materialize models over `deduplicated` tables concurrently, reusing materialized upstream models.

        Skips models that are already materialized and views that cost no more than a scan.
        """
        pending = set(names) - self.materialized - _VIEWS

        def build_chain(chain: Iterable[str]) -> None:
            for name in chain:
                if name not in self.materialized:
                    # Invalidate the cached plan, which would not use models materialized since its lookup.
                    self._models.pop(name, None)
                if name in pending:
                    self.materialize(name)

        chains = [
            *_MODEL_CHAINS,
            *([name] for name in pending.difference(*_MODEL_CHAINS)),
        ]
        run_concurrently(
            self.raw.spark,
            *(
                partial(build_chain, chain)
                for chain in chains
                if pending.intersection(chain)
            )
        )


def _stage_buoy_readings(models: Catalog) -> DataFrame:
    if "ingest_buoy_readings" in models.materialized:
        columns = (
            *buoys.READING_KEY,
            "spot_id",
            "latitude",
            "longitude",
            "value",
            "ingested_at",
        )
        return models["ingest_buoy_readings"].select(*columns)
    return buoys.get_readings_with_position(models.raw)


MODELS: dict[str, Callable[[Catalog], DataFrame]] = {
    "surf_spots": lambda models: models.raw.read(schemas.SURF_SPOTS),
    "spot_profiles": lambda models: models.raw.read(schemas.SPOT_PROFILES),
    "direction_windows": lambda models: models.raw.read(schemas.DIRECTION_WINDOWS),
    "tide_stations": lambda models: models.raw.read(schemas.TIDE_STATIONS),
    "daylight_days": lambda models: models.raw.current(schemas.DAYLIGHT_DAYS),
    "tide_levels": lambda models: models.raw.current(schemas.TIDE_LEVELS),
    "backfill_weather_history": lambda models: history.get_backfilled_hours(
        models.raw, WEATHER_HISTORY
    ),
    "backfill_marine_history": lambda models: history.get_backfilled_hours(
        models.raw, MARINE_HISTORY
    ),
    "ingest_buoy_readings": lambda models: buoys.get_current_readings(
        models.raw, columns=buoys.CORRECTABLE_COLUMNS
    ),
    "ingest_heat_results": lambda models: models["stage_heat_results"],
    "stage_weather": lambda models: staging.weather(models.raw),
    "stage_marine": lambda models: staging.marine(models.raw),
    "stage_forecast_history": lambda models: staging.earlier_forecasts(models.raw),
    "stage_daylight": lambda models: staging.daylight(models.raw),
    "stage_tide_levels": lambda models: staging.tide_levels(models.raw),
    "stage_weather_history": lambda models: history.stage_archive_with_coordinates(
        models.raw, WEATHER_HISTORY
    ),
    "stage_marine_history": lambda models: history.stage_archive_with_coordinates(
        models.raw, MARINE_HISTORY
    ),
    "stage_buoy_readings": _stage_buoy_readings,
    "stage_heat_results": lambda models: contests.heat_results(models.raw),
    "tide_hourly": lambda models: tides.downsample_to_hourly(
        models.raw.read(schemas.TIDE_LEVELS)
    ),
    "expected_hours": lambda models: daylight.get_expected_spot_hours(models.raw),
    "surf_conditions": lambda models: conditions.build_unified_conditions(models.raw),
    "forecast_evolution": lambda models: forecasts.revisions(models.raw),
    "buoy_wave_conditions": lambda models: buoys.pivot_wave_reports(
        models["stage_buoy_readings"]
    ),
    "spot_dimension": lambda models: dimensions.join_spot_characteristics(
        models["surf_spots"], models["spot_profiles"]
    ),
    "direction_window_dimension": lambda models: dimensions.with_window_check_flags(
        models["direction_windows"], models["spot_dimension"]
    ),
    "hourly_fact": lambda models: facts.published_hours(models.raw, models.as_of),
    "daily_fact": lambda models: facts.summarise_days(models["hourly_fact"]),
    "historical_fact": lambda models: history.build_historical_hours(models.raw).select(
        *history.HISTORICAL_FACT_COLUMNS
    ),
}
