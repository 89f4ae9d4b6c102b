"""Spark analytics for fleets of wind turbines, solar arrays and substations."""

from fleetwatt.session import build_session
from fleetwatt.sources.fleet import Fleet

__all__ = ["Fleet", "build_session"]
