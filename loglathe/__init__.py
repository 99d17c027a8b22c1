"""Log analytics on Spark: from raw log files to event tables, live counters and reports."""

from loglathe.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
