"""A Spark lakehouse for nursing-home staffing: ingest, clean, roll up, audit and report."""

__version__ = "0.1.0"
