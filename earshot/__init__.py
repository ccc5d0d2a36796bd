"""Earshot: a Spark data warehouse for music listening history."""

from earshot.session import build_session
from earshot.sources.tables import Tables
from earshot.sources.warehouse import Warehouse

__all__ = ["Tables", "Warehouse", "build_session"]
