"""Turn session exports into the weather and tyre documents of the lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    greatest,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from racelake.functions.arrays import count_of, or_empty
from racelake.functions.json_text import encode_json, to_json_array
from racelake.functions.racing import RACE_SESSION
from racelake.functions.reuse import prebuilt
from racelake.functions.values import timestamp_text
from racelake.keys import SESSION_KEY, UNIT_KEY
from racelake.operators.normalize import (
    quoted_col,
    drop_missing_key,
    normalize_frame,
    select_available,
)
from racelake.operators.rows import (
    first_per_key,
    repartition_if_large,
    shuffle_join,
    prefilter_by_keys,
)

WRITTEN = "written"
PREVIEW_SIZE = 10

# The columns that place a row in its export. They are not part of its record.
ROW_KEY = [*SESSION_KEY, "row_idx"]

# The tyre columns of a lap export and their names in a tyre document, in document order.
TYRE_FIELDS = {
    "driver": "Driver",
    "driver_number": "DriverNumber",
    "lap_number": "LapNumber",
    "stint": "Stint",
    "compound": "Compound",
    "tyre_life": "TyreLife",
    "fresh_tyre": "FreshTyre",
}

# The members with which every session document begins.
HEADER_FIELDS = (
    "season",
    "grand_prix",
    "circuit",
    "session",
    "session_name",
    "event_name",
    "location",
    "event_date",
)


def session_scan(
    export: DataFrame, units: DataFrame, session_code: str = RACE_SESSION
) -> DataFrame:
    """The rows of one kind of session that may belong to ``units``, for steps that end in a join with them."""
    return prefilter_by_keys(
        export.filter(col("session_code") == session_code), units, UNIT_KEY
    )


def deduplicate_export(
    export: DataFrame, together: Sequence[str] = SESSION_KEY
) -> DataFrame:
    """An export without its repeated rows. A large one is dealt out by ``together``, a part of ``ROW_KEY``."""
    return first_per_key(
        repartition_if_large(export, together, "row_idx"), ROW_KEY, "row_idx"
    )


def session_rows(
    export: DataFrame, units: DataFrame, session_code: str = RACE_SESSION
) -> DataFrame:
    """The distinct rows of one kind of session of exactly the ``units``."""
    rows = deduplicate_export(session_scan(export, units, session_code), UNIT_KEY)
    # With a key restated, the units are dealt out to match the rows and not the other way round.
    wanted = units.select(*UNIT_KEY).withColumn("season", greatest("season", "season"))
    return shuffle_join(rows, wanted, UNIT_KEY)


def session_header(session_meta: DataFrame, circuits: DataFrame) -> DataFrame:
    """One row per session with its ``HEADER_FIELDS``.

    ``circuit`` names the place that was asked for and ``location`` the one the provider returned.
    """
    return (
        session_meta.distinct()
        .join(circuits, "circuit_id", "left")
        .select(
            *SESSION_KEY,
            "grand_prix",
            col("circuit_name").alias("circuit"),
            col("session_code").alias("session"),
            "session_name",
            "event_name",
            col("event_location").alias("location"),
            timestamp_text(col("event_date"), " ").alias("event_date"),
        )
    )


def tyre_rows(session_laps: DataFrame) -> DataFrame:
    """The normalised tyre columns that the export has, under either of their names, for its rows with a lap number."""
    present = session_laps.columns
    renamed = {
        theirs: ours for ours, theirs in TYRE_FIELDS.items() if ours not in present
    }
    export = session_laps.toDF(*(renamed.get(name, name) for name in present))
    tyres = select_available(export, [*ROW_KEY, *TYRE_FIELDS])
    return normalize_frame(drop_missing_key(tyres, "lap_number"))


def distinct_compounds(rows: DataFrame) -> Column:
    """Aggregate: the sorted distinct compounds of ``rows``; none if it lacks the column."""
    compound = (
        col("compound") if "compound" in rows.columns else lit(None).cast("string")
    )
    return sort_array(collect_set(compound)).alias("compounds")


def _encode_record(rows: DataFrame, names: Mapping[str, str] | None) -> Column:
    return encode_json(
        {
            (names or {}).get(name, name): quoted_col(name)
            for name in rows.columns
            if name not in ROW_KEY
        }
    )


def nest_records(
    rows: DataFrame,
    key: Sequence[str],
    *summaries: Column,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per ``key``: its distinct rows as JSON ``records`` in export order, and ``summaries``.

    ``names`` renames columns inside the records. Copies of a row collapse before the shuffle.
    """
    encoded = rows.withColumn(
        "_record", struct("row_idx", _encode_record(rows, names).alias("json"))
    )
    records = sort_array(collect_set("_record"))["json"].alias("records")
    return encoded.groupBy(*key).agg(records, *summaries)


def preview_records(
    nested: DataFrame, key: Sequence[str], size: int = PREVIEW_SIZE
) -> DataFrame:
    """The first ``size`` of each row's ``records``, one per row."""
    return nested.select(
        *key, posexplode(F.slice("records", 1, size)).alias("record_index", "record")
    )


def first_records(
    rows: DataFrame, size: int = PREVIEW_SIZE, names: Mapping[str, str] | None = None
) -> DataFrame:
    """The preview of each session straight from its rows, of which no partition passes on more than ``size``."""
    place = row_number().over(Window.partitionBy(*SESSION_KEY).orderBy("row_idx"))
    first = (
        deduplicate_export(rows)
        .withColumn("_place", place)
        .filter(col("_place") <= size)
    )
    return first.select(
        *SESSION_KEY,
        (col("_place") - 1).alias("record_index"),
        _encode_record(rows, names).alias("record"),
    )


def attach_header(
    units: DataFrame, headers: DataFrame, nested: DataFrame, session_code: str
) -> DataFrame:
    """Give every unit its session's header and its row of ``nested``; ``has_session`` says if it has a header."""
    described = units.select(*UNIT_KEY).join(
        headers.filter(col("session_code") == session_code), UNIT_KEY, "left"
    )
    return shuffle_join(
        described.withColumn("has_session", col("session").isNotNull()),
        nested,
        UNIT_KEY,
        "left",
    )


def nonempty_status(records: Column, reason: str) -> Column:
    """The status of a unit that may land only with some ``records``: 'no_session', ``reason`` or 'written'."""
    return (
        when(~col("has_session"), "no_session")
        .when(zeroifnull(records) == 0, reason)
        .otherwise(WRITTEN)
    )


def _encode_document(summary: Mapping[str, Column], name: str) -> Column:
    members = {
        **{field: col(field) for field in HEADER_FIELDS},
        **summary,
        name: to_json_array(col("records")),
    }
    return when(col("status") == WRITTEN, encode_json(members, raw=[name]))


@prebuilt
def weather_document() -> Column:
    """The document of a row with a header and weather ``records``; null unless its ``status`` is 'written'."""
    return _encode_document({"weather_records": count_of(col("records"))}, "weather")


@prebuilt
def tyre_document() -> Column:
    """The same for a row with tyre ``records`` and their ``compounds``."""
    return _encode_document(
        {
            "lap_records": count_of(col("records")),
            "compounds": or_empty(col("compounds")),
        },
        "laps",
    )


def _with_document(sessions: DataFrame, status: Column, document: Column) -> DataFrame:
    return sessions.withColumn("status", status).select(
        *UNIT_KEY, "status", document.alias("document"), "records"
    )


def weather_documents(
    units: DataFrame,
    headers: DataFrame,
    session_weather: DataFrame,
    session_code: str = RACE_SESSION,
) -> DataFrame:
    """Each unit's ``status``, weather ``document`` and ``records``. No weather means no document."""
    nested = nest_records(
        normalize_frame(session_scan(session_weather, units, session_code)), UNIT_KEY
    )
    sessions = attach_header(units, headers, nested, session_code)
    return _with_document(
        sessions,
        nonempty_status(array_size("records"), "no_weather"),
        weather_document(),
    )


def tyre_documents(
    units: DataFrame,
    headers: DataFrame,
    session_laps: DataFrame,
    session_code: str = RACE_SESSION,
) -> DataFrame:
    """Each unit's ``status``, tyre ``document`` and ``records``.

    A session without laps still gets its document. An export without any tyre column gives none.
    """
    rows = session_scan(tyre_rows(session_laps), units, session_code)
    nested = nest_records(rows, UNIT_KEY, distinct_compounds(rows), names=TYRE_FIELDS)
    outcome = WRITTEN if TYRE_FIELDS.keys() & set(rows.columns) else "no_tyre_columns"
    status = when(~col("has_session"), "no_session").otherwise(outcome)
    return _with_document(
        attach_header(units, headers, nested, session_code), status, tyre_document()
    )
