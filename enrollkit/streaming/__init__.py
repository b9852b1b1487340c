"""Structured Streaming over landed enrollment lines."""

from enrollkit.streaming.intake import (
    cutoff_window_counts,
    daily_intake,
    line_stream,
    streaming_cutoff_window_counts,
    streaming_daily_intake,
    streaming_workshop_totals,
    workshop_line_deltas,
    workshop_new_students,
)

__all__ = [
    "cutoff_window_counts",
    "daily_intake",
    "line_stream",
    "streaming_cutoff_window_counts",
    "streaming_daily_intake",
    "streaming_workshop_totals",
    "workshop_line_deltas",
    "workshop_new_students",
]
