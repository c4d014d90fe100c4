"""Structured Streaming jobs that incrementally update a table as files arrive in a folder.

Rows may arrive out of order and arbitrarily late, so no watermark could bound a state store. Jobs
keep their state in tables instead, and each batch recomputes and writes only the affected keys.
"""

from tallyhouse.streaming.job_log import DailyJobClash, HourlyRunHealth, LatestJobState
from tallyhouse.streaming.revenue import RevenueToDate

__all__ = ["DailyJobClash", "HourlyRunHealth", "LatestJobState", "RevenueToDate"]
