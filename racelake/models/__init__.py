"""Spark ML models. Each module prepares examples, trains a model and scores new data."""
