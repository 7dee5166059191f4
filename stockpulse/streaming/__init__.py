"""Structured Streaming jobs over the event topics.

Every job reads its topic from the earliest record and keeps its progress
(and any aggregation state) in a checkpoint folder, so a restart after a stop
or a lost executor neither loses nor repeats records.  ``trigger`` is
``{"processingTime": "20 seconds"}`` for the long-running service and
``{"availableNow": True}`` to process everything available and stop.
"""

LIVE_TRIGGER = {"processingTime": "20 seconds"}
ONCE_TRIGGER = {"availableNow": True}
