"""Incremental bronze, silver and gold loads of movie ratings on Apache Spark."""

from reelmark.runtime.session import build_session
from reelmark.schedule import GO_LIVE, RunWindow
from reelmark.sources.lake import Lake

__all__ = ["GO_LIVE", "Lake", "RunWindow", "build_session"]
