"""Load, reconcile and analyse feeds about scheduled events on Apache Spark."""

from tickmend.session import build_session
from tickmend.settings import Settings

__all__ = ["Settings", "build_session"]
