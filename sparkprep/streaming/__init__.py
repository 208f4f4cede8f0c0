"""The enrich, cleanse, dedupe and revenue jobs as Structured Streaming queries over landing folders."""

from sparkprep.streaming.jobs import (
    PurchasesDropped,
    await_counted,
    cleanse_stream,
    current_daily_revenue,
    daily_revenue_stream,
    dedupe_stream,
    enrich_stream,
    publish_daily_revenue,
)

__all__ = [
    "PurchasesDropped",
    "await_counted",
    "cleanse_stream",
    "current_daily_revenue",
    "daily_revenue_stream",
    "dedupe_stream",
    "enrich_stream",
    "publish_daily_revenue",
]
