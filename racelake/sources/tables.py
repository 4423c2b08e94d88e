"""The raw input tables and their declared schemas."""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.types import StructType

from racelake.keys import SEASON_KEY
from racelake.runtime import tune_partitioning_for
from racelake.sources import files

UNIT_SCHEMA = "series_id BIGINT, season INT, circuit_id STRING"
RACE_SCHEMA = "series_id BIGINT, season INT, round STRING"
SESSION_SCHEMA = f"{UNIT_SCHEMA}, session_code STRING"

_RESPONSE_FIELDS = "page_offset INT, attempt INT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING, error STRING"
_SEASON_RESPONSE_SCHEMA = (
    f"response_id BIGINT, series_id BIGINT, season INT, {_RESPONSE_FIELDS}"
)
_RACE_RESPONSE_SCHEMA = (
    f"response_id BIGINT, {UNIT_SCHEMA}, round STRING, {_RESPONSE_FIELDS}"
)

SCHEMAS = {
    "circuits": "circuit_id STRING, circuit_name STRING, locality STRING, country STRING",
    "watchlist": "series_id BIGINT, circuit_id STRING, first_season INT, last_season INT",
    "series_slugs": "series_id BIGINT, slug STRING",
    "calendar_pages": _SEASON_RESPONSE_SCHEMA,
    "calendar_polls": _SEASON_RESPONSE_SCHEMA,
    "result_pages": _RACE_RESPONSE_SCHEMA,
    "pit_stop_pages": _RACE_RESPONSE_SCHEMA,
    "lap_pages": _RACE_RESPONSE_SCHEMA,
    "lap_checkpoints": f"{UNIT_SCHEMA}, saved_at TIMESTAMP_NTZ, content STRING",
    "lake_objects": "series_id BIGINT, object_key STRING, modified_at TIMESTAMP_NTZ, content STRING",
    "session_meta": (
        f"{SESSION_SCHEMA}, grand_prix STRING, session_name STRING, event_name STRING, "
        "event_location STRING, event_date TIMESTAMP_NTZ"
    ),
    "session_laps": (
        f"{SESSION_SCHEMA}, row_idx BIGINT, driver STRING, driver_number STRING, lap_number DOUBLE, "
        "stint DOUBLE, compound STRING, tyre_life DOUBLE, fresh_tyre BOOLEAN, team STRING, "
        "lap_start_at TIMESTAMP_NTZ, lap_time_us BIGINT, pit_in_us BIGINT, pit_out_us BIGINT, "
        "speed_trap DOUBLE, track_status STRING"
    ),
    "session_weather": (
        f"{SESSION_SCHEMA}, row_idx BIGINT, elapsed_us BIGINT, observed_at TIMESTAMP_NTZ, "
        "air_temp DOUBLE, track_temp DOUBLE, humidity DOUBLE, wind_speed DOUBLE, raining BOOLEAN, "
        "note STRING"
    ),
    "session_files": f"{SESSION_SCHEMA}, kind STRING, content STRING",
}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins with it are optimised away."""
    return spark.createDataFrame([], schema).limit(0)


class Tables:
    """A job's input tables, read from ``<folder>/<name>.parquet`` or overridden by DataFrames passed by name."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **dataframes: DataFrame
    ) -> None:
        unknown_tables = dataframes.keys() - SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self._folder = folder
        self._frames = dataframes
        self._ranges: dict[str, list[int | None]] = {}

    def covering(self, units: DataFrame) -> Tables:
        """Return a copy whose reads are filtered to the min/max series and season of ``units``.

        The filters are pushed down to the scans, so a single-season run skips the files of other seasons.
        """
        filtered_tables = copy(self)
        bounds_df = units.agg(
            *(array(F.min(name), F.max(name)).alias(name) for name in SEASON_KEY)
        )
        filtered_tables._ranges = bounds_df.first().asDict()
        return filtered_tables

    def _in_range(self, df: DataFrame) -> DataFrame:
        for name, bounds in self._ranges.items():
            df = df.filter(col(name).between(*bounds)) if name in df.columns else df
        return df

    def _read(self, name: str, reader: DataFrameReader) -> DataFrame:
        return self._in_range(tune_partitioning_for(reader.parquet(self.path(name))))

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if name in self._frames:
            return self._in_range(self._frames[name])
        return self._read(name, self.spark.read.schema(SCHEMAS[name]))

    def or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet, as in a new installation."""
        table_exists = name in self._frames or (
            self._folder and files.exists(self.spark, self.path(name))
        )
        return (
            self[name] if table_exists else create_empty_df(self.spark, SCHEMAS[name])
        )

    def as_exported(self, name: str) -> DataFrame:
        """Read a session export using the merged schema of its files.

        Schema merging reads every file's footer. To avoid that, pass the table as a DataFrame with an explicit schema.
        """
        if name in self._frames:
            return self[name]
        return self._read(name, self.spark.read.option("mergeSchema", "true"))

    def path(self, name: str) -> str:
        """Return the table's path."""
        if self._folder is None:
            raise LookupError(f"No folder and no DataFrame was given for table {name}")
        return f"{self._folder}/{name}.parquet"
