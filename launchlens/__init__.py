"""PySpark launch analytics for a game's limited-time products."""

from launchlens.config import Settings
from launchlens.session import build_session

__all__ = ["Settings", "build_session"]
