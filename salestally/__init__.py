"""Sales-performance reporting on PySpark: scorecards, feeds, audits and forecasts."""

__version__ = "0.1.0"
