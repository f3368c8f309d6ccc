"""A sales lakehouse on open-source Spark that builds a star schema and reports from ERP exports."""

from martspark.settings import Settings

__all__ = ["Settings"]
