"""Composite keys that identify entities in the lake."""

# One year of one championship.
SEASON_KEY = ["series_id", "season"]

# The unit of ingestion: a circuit in a season. Users request units, and each lands as one document.
UNIT_KEY = [*SEASON_KEY, "circuit_id"]

# The timing service's event key. The season's calendar maps a unit to its race.
RACE_KEY = [*SEASON_KEY, "round"]

# One driver in one race.
ENTRANT_KEY = [*RACE_KEY, "driver_id"]

# The session provider's event key: the race, qualifying or sprint of a unit.
SESSION_KEY = [*UNIT_KEY, "session_code"]

# One car in one session.
CAR_KEY = [*SESSION_KEY, "driver_number"]
