"""Spark-native toolkit that turns nested clinical-trial registry documents into a
checked star schema and ranked reports.

Subpackages:

* ``functions`` - Column -> Column helpers (partial-date parsing, calendar parts, labels).
* ``operators`` - reusable DataFrame operators (flattening, dimensions, bridges, ranking,
  quality checks, graph and sampling operators).
* ``sources`` - table readers, the paged-listing and NDJSON ingestion, and the sinks.
* ``plans`` - the clinical-trial models and reports composed from the operators.
* ``streaming`` - Structured Streaming jobs over landed documents.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
