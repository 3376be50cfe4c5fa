"""Readers for the raw inputs."""

from fathom.sources.tables import read_table

__all__ = ["read_table"]
