"""Attendance analytics for clinic appointments, on Apache Spark."""

__version__ = "0.2.0"
