"""Data models, from staging to facts and reports. Nothing in this package modifies the warehouse."""
