"""Extract, train on and score large collections of labelled audio recordings with Spark."""

from sonolake.lake import Lake
from sonolake.runtime import build_session
from sonolake.settings import Settings
from sonolake.sources.database import Database

__all__ = ["Database", "Lake", "Settings", "build_session"]
