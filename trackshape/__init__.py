"""trackshape: rule-driven reshaping of raw JSON game events into track records.

Raw events arrive as JSON text (a Kafka topic, or files holding its records).
A rule table maps each event name to a reshaping rule
``{target: [source, type, mode?]}``; a change feed carries its edits.  The
library parses events, routes them by name, attaches the rule in force, and
converts, renames and nests fields into product-analytics track records.  The
same DataFrame functions serve batch backfills and Structured Streaming jobs.
"""

from trackshape.settings import ReshapeOptions

__all__ = ["ReshapeOptions"]
