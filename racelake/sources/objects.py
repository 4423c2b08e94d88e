"""Object storage layout: one bucket per series and one pretty-printed JSON object per document.

bronze/calendar/<season>/calendar.json
bronze/<dataset>/<season>/<circuit_id>/<dataset>.json
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    when,
)

from racelake.functions.arrays import count_of
from racelake.functions.json_text import decode_json
from racelake.functions.parsing import canonical_int
from racelake.functions.reuse import bind_once, evaluate_once, prebuilt
from racelake.sources.datasets import (
    CALENDAR,
    COUNT_ONLY_SCHEMA,
    TIMINGS_COUNT_SCHEMA,
    PIT_STOPS,
    RESULTS,
    UNIT_DATASETS,
    Endpoint,
    get_record_count_schema,
    build_response_schema,
    extract_page_records,
    extract_races,
)

_DOCUMENT_KEY_PATTERN = rf"\Abronze/(?:calendar/[0-9]{{4}}/calendar|({'|'.join(UNIT_DATASETS)})/[0-9]{{4}}/[^/]+/\1)\.json\z"
_KEY_PLACEHOLDER_PATTERNS = {"season": "([0-9]{4})", "circuit_id": "([^/]+)"}


@dataclass(frozen=True)
class KeyLayout:
    """Object key templates for a unit. Each must contain ``{season}`` and ``{circuit_id}`` exactly once."""

    laps: str = "bronze/laps/{season}/{circuit_id}/laps.json"
    tyres: str = "bronze/tyres/{season}/{circuit_id}/tyres.json"
    checkpoint: str = "bronze/laps/checkpoints/{circuit_id}/{season}_checkpoint.json"


def _split_template(template: str) -> list[str]:
    """Split a template into alternating literal text and column names."""
    parts = re.split(r"\{(season|circuit_id)\}", template)
    if sorted(parts[1::2]) != sorted(_KEY_PLACEHOLDER_PATTERNS):
        raise ValueError(
            f"{template} must hold {{season}} and {{circuit_id}}, each once"
        )
    return parts


def render_key_template(template: str) -> Column:
    """Build each row's object key from a ``KeyLayout`` template."""
    parts = enumerate(_split_template(template))
    return concat(*(col(part) if index % 2 else lit(part) for index, part in parts))


def match_key_template(objects_df: DataFrame, template: str) -> DataFrame:
    """Keep objects whose key fully matches a ``KeyLayout`` template and extract ``season`` and ``circuit_id``."""
    parts = _split_template(template)
    pattern = "".join(
        _KEY_PLACEHOLDER_PATTERNS[part] if index % 2 else rf"\Q{part}\E"
        for index, part in enumerate(parts)
    )
    pattern = rf"\A{pattern}\z"
    key_columns = {
        name: regexp_extract("object_key", pattern, group)
        for group, name in enumerate(parts[1::2], 1)
    }
    matched_df = objects_df.filter(col("object_key").rlike(pattern))
    return matched_df.withColumns(
        {**key_columns, "season": key_columns["season"].try_cast("int")}
    )


@dataclass(frozen=True)
class DocumentSpec:
    """A dataset's document schema, with accessors for a decoded document's records and declared count."""

    fields: str
    records: Callable[[Column], Column]
    declared: Callable[[Column], Column]

    def record_count(self, document: Column) -> Column:
        """Return the number of records in a decoded document, or null if decoding failed."""
        return when(document.isNotNull(), count_of(self.records(document)))


def _build_response_spec(endpoint: Endpoint) -> DocumentSpec:
    return DocumentSpec(
        build_response_schema(get_record_count_schema(endpoint)),
        lambda body: extract_page_records(extract_races(body), endpoint),
        lambda body: body["MRData"]["total"],
    )


def _build_assembled_spec(
    count_field: str, records_field: str, records_schema: str
) -> DocumentSpec:
    return DocumentSpec(
        f"{count_field} STRING, {records_schema}",
        lambda doc: doc[records_field],
        lambda doc: doc[count_field],
    )


DOCUMENT_SPECS = {
    "calendar": _build_response_spec(CALENDAR),
    "results": _build_response_spec(RESULTS),
    "pit_stops": _build_response_spec(PIT_STOPS),
    "laps": _build_assembled_spec("totalLaps", "Laps", TIMINGS_COUNT_SCHEMA),
    "weather": _build_assembled_spec(
        "weather_records", "weather", f"weather {COUNT_ONLY_SCHEMA}"
    ),
    "tyres": _build_assembled_spec("lap_records", "laps", f"laps {COUNT_ONLY_SCHEMA}"),
}


def normalize_object_keys(
    objects_df: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Rewrite object keys that use dataset aliases to the canonical layout.

    With ``{"runden": "laps"}``, ``bronze/runden/2024/vale/runden.json`` becomes the key of a laps
    document, as does the same key with a provider prefix after ``bronze/``.
    """
    key = col("object_key")
    for alias, dataset in aliases.items():
        alias_pattern = rf"\Abronze/(?:[^/]+/)?\Q{alias}\E/(.+)/\Q{alias}\E\.json\z"
        key = regexp_replace(key, alias_pattern, f"bronze/{dataset}/$1/{dataset}.json")
    return objects_df.withColumn("object_key", key)


def filter_document_objects(
    objects_df: DataFrame, dataset: str | None = None
) -> DataFrame:
    """Keep document objects and extract ``dataset``, ``season`` and ``circuit_id`` from their keys.

    Filtering is by key only: temporary files, markers and checkpoints are excluded, while a document
    with unreadable content still counts as ingested.
    """
    key = col("object_key")
    if dataset:
        objects_df = objects_df.filter(key.startswith(f"bronze/{dataset}/"))
    parts = split(key, "/")
    return objects_df.filter(key.rlike(_DOCUMENT_KEY_PATTERN)).withColumns(
        {
            "dataset": get(parts, 1),
            "season": get(parts, 2).try_cast("int"),
            "circuit_id": when(get(parts, 1) != CALENDAR.dataset, get(parts, 3)),
        }
    )


@prebuilt
def _extract_record_counts() -> Column:
    def decode_and_count(spec: DocumentSpec) -> Column:
        def build_counts(document: Column) -> Column:
            declared_count = canonical_int(spec.declared(document)).cast("bigint")
            return struct(
                spec.record_count(document).alias("records"),
                declared_count.alias("declared"),
            )

        return bind_once(decode_json(col("content"), spec.fields), build_counts)

    return coalesce(
        *(
            when(col("dataset") == name, decode_and_count(spec))
            for name, spec in DOCUMENT_SPECS.items()
        )
    )


def scan_bronze_documents(documents_df: DataFrame) -> DataFrame:
    """Decode bronze documents by dataset in one pass and add ``records``, ``declared`` and ``verdict``."""
    record_count = col("records")
    declared_count = col("declared")
    status = (
        when(record_count.isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .when(record_count < declared_count, "short")
        .when(record_count > declared_count, "excess")
        .otherwise("ok")
    )
    counts_df = documents_df.withColumn(
        "counts", evaluate_once(_extract_record_counts())
    ).select(*documents_df.columns, "counts.*")
    return counts_df.withColumn("verdict", status)
