"""Column expressions shared by the jobs."""

from tidepool.functions.text import field_at, java_split, java_trim

__all__ = ["field_at", "java_split", "java_trim"]
