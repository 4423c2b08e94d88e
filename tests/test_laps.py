from __future__ import annotations

import json
from itertools import groupby
from operator import itemgetter

from racelake.keys import RACE_KEY
from racelake.operators import laps
from tests.builders import (
    make_df,
    lap,
    make_laps_page,
    make_response,
    result,
    make_results_page,
    collect_sorted_rows,
)


def run_lap_assembly(spark, result_pages, lap_pages):
    responses_df = make_df(spark, "lap_pages", lap_pages)
    headers_df = laps.race_header(make_df(spark, "result_pages", result_pages))
    return laps.assemble_laps(
        responses_df.select(*RACE_KEY).distinct(), headers_df, responses_df
    )


def test_total_laps_is_numeric_max_when_lap_counts_are_parseable(spark):
    cases = {
        "numeric": ["9", "71", None],
        "absent": [None],
        "unreadable": ["9", "x"],
        "nobody": [],
    }
    result_pages = [
        make_results_page(*(result("ana", laps=n) for n in lap_counts), round=name)
        for name, lap_counts in cases.items()
    ]
    assert collect_sorted_rows(
        laps.total_laps(make_df(spark, "result_pages", result_pages)),
        "round",
        "total_laps",
    ) == [("numeric", 71)]


def test_lap_completeness_validation(spark):
    cases = {
        "all there": (2, ["2", "001", None, 1], "complete"),
        "gap despite the count": (3, [1, 3, 4], "missing_laps"),
        "lap zero": (2, [0, 1, 2], "count_mismatch"),
        "misnumbered": (1, [1, "L2"], "bad_lap"),
        "never started": (0, [], "complete"),
        "vast length": (999_999_999, [1], "missing_laps"),
    }
    result_pages = [
        make_results_page(result("ana", laps=total_laps), round=name)
        for name, (total_laps, *_) in cases.items()
    ]
    lap_pages = [
        make_laps_page(*map(lap, lap_numbers), round=name)
        for name, (_, lap_numbers, _) in cases.items()
    ]
    assembled_df = run_lap_assembly(spark, result_pages, lap_pages).selectExpr(
        "*", "document IS NOT NULL AS built"
    )
    assert collect_sorted_rows(assembled_df, "round", "verdict", "built") == [
        (name, verdict, verdict == "complete") for name, (*_, verdict) in cases.items()
    ]


def test_race_is_not_assembled_until_pagination_ends_even_with_all_laps_present(spark):
    lap_pages = [
        make_laps_page(lap(1, "a", "b"), lap(2, "b"), limit=3, total=4),
        make_response(None, 3, http_status=429),
    ]
    assembled_df = run_lap_assembly(
        spark, [make_results_page(result("a", laps=2))], lap_pages
    )
    assert collect_sorted_rows(assembled_df, "state", "verdict", "document") == [
        ("waiting", None, None)
    ]


def test_document_preserves_field_order_nulls_unknown_fields_and_unicode(spark):
    header = {
        "raceName": "São Vale",
        "Circuit": {"circuitId": "vale", "flag": "🏁"},
        "date": "2024-03-10",
    }
    timing = {"driverId": "éva", "weight": 1.0, "flags": ["a]", None]}
    lap_pages = [
        make_laps_page(
            {"number": "02"},
            {"number": 1, "Timings": [timing, None]},
            {"number": "1", "Timings": []},
        )
    ]
    [(document_json,)] = collect_sorted_rows(
        run_lap_assembly(
            spark, [make_results_page(result("a", laps=2), header=header)], lap_pages
        ),
        "document",
    )
    assert list(json.loads(document_json).items()) == [
        ("season", 2024),
        ("round", "1"),
        ("raceName", "São Vale"),
        ("circuit", header["Circuit"]),
        ("date", "2024-03-10"),
        ("time", None),
        ("totalLaps", 2),
        (
            "Laps",
            [
                {"number": "1", "Timings": [timing, None]},
                {"number": "2", "Timings": []},
            ],
        ),
    ]
    assert '"driverId":"éva","weight":1.0' in document_json


def test_documents_do_not_depend_on_page_size_or_duplicate_pages(spark):
    timings = [
        (lap_number, driver_id)
        for lap_number in (10, *range(1, 10), 11)
        for driver_id in ("c", "a", "a")
    ]
    result_pages, lap_pages = [], []
    for page_size in range(1, len(timings) + 2):
        result_pages.append(
            make_results_page(result("a", laps=11), series_id=page_size)
        )
        for offset in range(0, len(timings), page_size):
            lap_groups = groupby(timings[offset : offset + page_size], itemgetter(0))
            fragments = [
                lap(lap_number, *(driver_id for _, driver_id in group))
                for lap_number, group in lap_groups
            ]
            page_kwargs = {
                "offset": offset,
                "limit": page_size,
                "total": len(timings),
                "series_id": page_size,
            }
            lap_pages += [
                make_laps_page(*fragments, **page_kwargs),
                make_laps_page(*fragments, **page_kwargs, attempt=2),
            ]
    documents = collect_sorted_rows(
        run_lap_assembly(spark, result_pages, lap_pages[::-1]), "document"
    )
    assert len(documents) == len(result_pages)
    [(document_json,)] = set(documents)
    assert json.loads(document_json)["Laps"] == [
        lap(str(lap_number), "c", "a", "a") for lap_number in range(1, 12)
    ]
