"""Marketplace analytics on Spark: loading, validation, analyses, reports and streams."""

from stallbook.session import build_session
from stallbook.sources.tables import Tables

__all__ = ["Tables", "build_session"]
