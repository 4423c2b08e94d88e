"""Ingest, validate and analyse motor-racing data with Spark."""

from racelake.runtime import build_session
from racelake.sources.lake import Lake
from racelake.sources.tables import Tables
from racelake.sources.warehouse import load_table

__all__ = ["Lake", "Tables", "build_session", "load_table"]
__version__ = "0.1.0"
