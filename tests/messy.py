"""Generate small, randomized synthetic test tables with a high rate of data quality issues.

Besides malformed and replayed pages, they cover cases missing from the sample tables: two circuits
sharing a round, non-numeric rounds, tied positions, shared car numbers, three-car teams, null array
elements, sessions that span midnight and sparse row numbers.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count, groupby, product
from math import inf, nan
from operator import itemgetter
from random import Random

from tests.builders import body

CIRCUITS = [
    {"circuit_id": "vale", "circuit_name": "São Vale Ring", "locality": "São Vale"},
    {"circuit_id": "fjord", "circuit_name": 'Øst "Fjord" 🏁', "locality": "Øst"},
    {"circuit_id": "dune", "circuit_name": "Dune Park", "locality": None},
    {"circuit_id": "old vale", "circuit_name": "Old Vale", "locality": "são vale "},
]
CIRCUIT_IDS = [*(circuit["circuit_id"] for circuit in CIRCUITS), "Vale", "a=b%20"]
DRIVERS = ["ana", "Ana", "bo", "cy", "éva", "fay", ""]
ROUNDS = ["1", "2", "02", "9", "10", "final"]
SEASONS = [2017, 2023, 2024]
COMPOUNDS = ["SOFT", "SOFT", "MEDIUM", "HARD", "WET", "INTERMEDIATE"]


class MessyTables:
    """Seeded test data generator. ``MessyTables(seed).rows`` maps each table name to its rows."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.rows: dict[str, list[dict]] = defaultdict(list, circuits=CIRCUITS)
        self._ids = count(1)
        for series_id, season in product((1, 2, 3), SEASONS):
            self._season({"series_id": series_id, "season": season})
        for series_id, circuit_id in product((1, 2, 3, 4), CIRCUIT_IDS):
            bounds = {
                "first_season": self.odd(2017, None, 2025),
                "last_season": self.odd(2024, None, 2016),
            }
            self.add(
                "watchlist",
                {"series_id": series_id, "circuit_id": circuit_id, **bounds},
            )

    def odd(
        self, default: object, *alternatives: object, chance: float = 0.12
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < chance
            else default
        )

    def add(self, table: str, row: dict) -> None:
        self.rows[table] += [row] * self.odd(1, 2, 3)

    def text(self, value: object, corruption_rate: float = 0.06) -> str:
        payload = json.dumps(
            value, ensure_ascii=self.odd(False, True), indent=self.odd(None, 2)
        )
        return self.odd(
            payload,
            payload[:-1],
            payload + " x",
            payload + payload,
            f"[{payload}]",
            "",
            "null",
            chance=corruption_rate,
        )

    def clock(self) -> object:
        valid_time = (
            f"1:{self.random.randint(28, 31)}.{self.random.choice(['000', '500'])}"
        )
        return self.odd(
            valid_time,
            None,
            "",
            "9.870",
            "1:02:03.004",
            "1:2.000",
            "100.000",
            "1:30.000\n",
        )

    def _season(self, season_key: dict) -> None:
        schedule = list(
            zip(self.random.sample(CIRCUIT_IDS, 5), self.random.sample(ROUNDS, 5))
        )
        races = [
            {
                "round": self.odd(round_id, None, schedule[0][1], 9),
                "raceName": self.odd(f"Grande Prêmio {round_id}", None),
                "date": self.odd("2024-02-29", "2023-02-29", "2024-2-9", None),
                "time": self.odd("02:30:00Z", "24:00:00Z", "02:30:00", None),
                "Circuit": self.odd(
                    {"circuitId": circuit_id, "circuitName": "Øst 🏁"},
                    None,
                    {"circuitId": "vale"},
                ),
            }
            for circuit_id, round_id in schedule
        ]
        self._download(
            "calendar_pages",
            season_key,
            [self.odd(race, None, chance=0.03) for race in races],
            list,
        )
        self._land(season_key, "calendar", body(races, total=self.odd(5, 9, "x")))
        for (circuit_id, round_id), header in zip(schedule, races):
            unit_key = {**season_key, "circuit_id": circuit_id}
            self._race({**unit_key, "round": round_id}, header)
            for session_code in "RQ":
                self._session({**unit_key, "session_code": session_code})

    def _download(self, table: str, key: dict, records: list, build_races) -> None:
        page_size = self.random.choice([3, 7, 100])
        for offset in [*range(0, max(len(records), 1), page_size), *self.odd([], [1])]:
            for attempt in self.odd(
                [1], [], [1, 1], [1, 2], [1, 2], [2, 1, 3], [1, 2, 3], chance=0.3
            ):
                chunk = self.odd(
                    records[offset : offset + page_size],
                    records[offset + 1 : offset + page_size][::-1],
                    chance=0.06,
                )
                page = body(
                    self.odd(
                        build_races(chunk),
                        [],
                        None,
                        build_races(chunk) * 2,
                        chance=0.03,
                    ),
                    self.odd(
                        len(records),
                        None,
                        "many",
                        f" +{len(records) + 1} ",
                        chance=0.03,
                    ),
                    self.odd(offset, None),
                    self.odd(page_size, 0, -1, None, chance=0.02),
                )
                time_offset = timedelta(
                    days=self.odd(0, 2, chance=0.3),
                    seconds=150 * self.random.randrange(40),
                )
                outcome = {
                    "http_status": self.odd(200, 503, None, chance=0.02),
                    "error": self.odd(None, "reset", chance=0.01),
                }
                row = {
                    **key,
                    "page_offset": offset,
                    "attempt": attempt,
                    "fetched_at": datetime(2026, 1, 14) + time_offset,
                }
                self.add(
                    table,
                    {
                        **row,
                        **outcome,
                        "response_id": next(self._ids),
                        "body": self.text(page, 0.03),
                    },
                )
                if self.odd(False, True):
                    throttled_at = row["fetched_at"] + timedelta(
                        seconds=self.random.choice([-900, -1, 0, 1])
                    )
                    self.add(
                        table,
                        {
                            **row,
                            "response_id": next(self._ids),
                            "http_status": 429,
                            "fetched_at": throttled_at,
                        },
                    )

    def _race(self, race_key: dict, header: dict) -> None:
        drivers = self.random.sample(DRIVERS, self.odd(5, 1))
        n_laps = self.odd(5, 0, 1)
        results = [
            {
                "number": self.odd(str(DRIVERS.index(driver)), "1", None),
                "position": self.odd(str(position), "NC", "1", 2, None, " 03"),
                "points": self.odd(str(6 - position), "0.1", "", "1e1", None, 4),
                "grid": self.odd(str(self.random.randint(0, 5)), None),
                "laps": self.odd(
                    str(n_laps),
                    None,
                    n_laps - 1,
                    "-1",
                    self.odd(n_laps, "n/a", chance=0.4),
                ),
                "status": self.odd("Finished", None),
                "Driver": self.odd(
                    {
                        "driverId": driver,
                        "familyName": self.odd("Sá", "Sa", None, chance=0.6),
                    },
                    None,
                ),
                "Constructor": self.odd(
                    {"constructorId": self.random.choice(["red", "blue"])}, None
                ),
                "FastestLap": {"Time": {"time": self.clock()}},
            }
            for position, driver in enumerate(
                [*drivers, *self.odd([], drivers[:1])], start=1
            )
        ]
        stops = [
            {
                "driverId": self.odd(driver, None),
                "stop": self.odd(str(n), "?", "01"),
                "duration": self.clock(),
            }
            | {"lap": self.odd(str(self.random.randint(1, 5)), None)}
            for driver, n in product(drivers, (1, 2))
        ]
        timings = [
            (number, self._timing(driver, position, leader=drivers[0]))
            for number in (
                self.odd(str(n), n, f"00{n}", n, None, "L1", "0", chance=0.06)
                for n in range(1, n_laps + 1)
            )
            for position, driver in enumerate(
                self.random.sample(drivers, len(drivers)), start=1
            )
        ]

        def group_by_lap(chunk: list) -> list[dict]:
            return [
                {"number": n, "Timings": [t for _, t in group]}
                for n, group in groupby(chunk, itemgetter(0))
            ]

        self._download(
            "result_pages",
            race_key,
            results,
            lambda chunk: [{**header, "Results": chunk}],
        )
        self._download(
            "pit_stop_pages",
            race_key,
            stops,
            lambda chunk: [{**header, "PitStops": self.odd(chunk, None)}],
        )
        empty_lap = self.odd([], [{"number": "1"}], [{"number": "6", "Timings": []}])
        self._download(
            "lap_pages",
            race_key,
            timings,
            lambda chunk: [{"Laps": group_by_lap(chunk) + empty_lap}],
        )

        self._land(race_key, "results", body([{"Results": results[:3]}], total=3))
        self._land(
            race_key, "pit_stops", self.odd(body([{"PitStops": stops}], total=2), {})
        )
        self._land(
            race_key,
            "laps",
            {
                "round": self.odd(race_key["round"], None),
                "totalLaps": 5,
                "Laps": group_by_lap(timings[3:] + timings[:6]),
            },
        )
        self._land(
            race_key,
            "tyres",
            {
                "lap_records": 1,
                "laps": self.odd([{}], [], None, chance=0.6),
                "Laps": [1],
            },
        )
        self._land(
            race_key,
            "weather",
            {"weather_records": 2, "weather": [{"note": "rain \\u00e9 🌧"}, None]},
        )
        if self.odd(False, True, chance=0.6):
            n_saved = self.random.choice([0, 3, 7, 21])
            laps_by_number = {
                str(entry["number"]): entry for entry in group_by_lap(timings[:n_saved])
            }
            content = self.text(
                {
                    "next_offset": self.odd(n_saved, n_saved - 1, str(n_saved), None),
                    "voltas": laps_by_number,
                }
            )
            self.rows["lap_checkpoints"].append(
                {**race_key, "saved_at": datetime(2026, 1, 1), "content": content}
            )

    def _timing(self, driver: str, position: int, leader: str) -> dict | None:
        timing = {
            "driverId": driver,
            "position": self.odd(str(position), "2", None),
            "time": self.clock(),
        }
        return self.odd(
            timing,
            None,
            {},
            {"driverId": leader, "x.y": [1.0], "ok": True},
            chance=0.04,
        )

    def _land(self, key: dict, dataset: str, document: dict) -> None:
        if self.odd(False, True, chance=0.3):
            folder = "/".join(
                str(key[part]) for part in ("season", "circuit_id") if part in key
            )
            object_key = f"bronze/{dataset}/{folder}/{dataset}.json" + self.odd(
                "", ".tmp", "\n"
            )
            content = self.text(document, 0.2)
            self.rows["lake_objects"].append(
                {
                    **key,
                    "object_key": object_key,
                    "modified_at": datetime(2026, 1, 1),
                    "content": content,
                }
            )

    def _session(self, session_key: dict) -> None:
        start = self.random.choice(
            [datetime(2024, 3, 10, 1, 55), datetime(2023, 6, 1, 23, 55)]
        )
        if self.odd(True, False):
            location = self.random.choice(
                ["São Vale", " SÃO VALE", "Øst", "Sao Vale", None]
            )
            date = self.odd(
                start + timedelta(minutes=30), None, start + timedelta(milliseconds=120)
            )
            self.add(
                "session_meta",
                {
                    **session_key,
                    "grand_prix": "Vale",
                    "event_location": location,
                    "event_date": date,
                },
            )
        row_numbers = iter(self.random.sample(range(-40_000, 200_000), 100))
        for car in self.odd("0123", ""):
            tyres = self.random.choices(COMPOUNDS, k=2)
            for n in [*range(1, 7), *self.odd([], [2, 6], chance=0.3)]:
                lap = {
                    "driver": self.odd("ANA", None),
                    "driver_number": self.odd(car, None, chance=0.04),
                    "lap_number": self.odd(n, nan, None, chance=0.04),
                    "stint": self.odd(1 + n // 4, nan, None),
                    "compound": self.odd(
                        tyres[n // 4], None, "nan", " soft ", "", chance=0.2
                    ),
                    "tyre_life": self.odd(n % 4 + 1, nan, None, chance=0.2),
                    "fresh_tyre": self.odd(True, False, None),
                    "lap_start_at": self.odd(start + timedelta(seconds=90 * n), None),
                    "lap_time_us": self.odd(
                        self.random.randint(176, 183) * 500_000, 0, None, 1_000_000_001
                    ),
                    "pit_in_us": self.odd(None, 1),
                    "pit_out_us": 1 if (car, n) == ("3", 6) else None,
                    "track_status": self.odd(
                        "6" if n == 1 else "1", "4", None, chance=0.05
                    ),
                }
                self.add(
                    "session_laps", {**session_key, "row_idx": next(row_numbers), **lap}
                )
        for _ in range(self.odd(9, 0, 1)):
            time_offset = timedelta(
                seconds=30 * self.random.randint(-8, 24), microseconds=self.odd(0, 1)
            )
            measures = ("air_temp", "track_temp", "humidity", "wind_speed")
            reading = {
                **{
                    name: self.odd(
                        self.random.randint(0, 400) / 10, None, nan, inf, -inf
                    )
                    for name in measures
                },
                "elapsed_us": self.odd(self.random.randrange(10**11), None),
                "observed_at": self.odd(start + time_offset, None),
                "raining": self.odd(True, False, False, None, chance=0.3),
                "note": self.odd(None, 'a "quoted"\nline 🌧', "nan"),
            }
            self.add(
                "session_weather",
                {**session_key, "row_idx": next(row_numbers), **reading},
            )
