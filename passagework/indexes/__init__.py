"""Persistent indexes that let a search scan only a subset of the vectors."""
