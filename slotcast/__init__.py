"""slotcast: batch and streaming Spark jobs for scheduled, audience-targeted TV prompts.

The engine reads the campaign back office's tables (slots, segments, device groups, templates,
display settings and device loads), works out which slots are active on a day, expands them into
policy rows and JSON documents, keeps dated history, builds device profiles and audience reports,
and publishes results as immutable versions behind a stable name.

Every job is a declarative DataFrame plan; Catalyst chooses the physical strategy.
"""

from slotcast.context import DateRange, RunContext

__all__ = ["DateRange", "RunContext"]
