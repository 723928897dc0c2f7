"""Swellhouse: a Spark warehouse for weather, sea, tide and daylight data at surf spots."""

__version__ = "0.1.0"
