"""dayloom: a Spark-native daily warehouse for mobile-game user acquisition and engagement.

The library turns landed ad-platform records and CSV exports into a typed cost and
install fact, keeps a cumulative registration snapshot and a per-user daily activity
bitmap for any number of games, and writes every result as a day partition that can be
re-run, resumed or rebuilt over a date range.  Everything is expressed with DataFrame
operations and Spark's built-in functions so Catalyst can prune, push down and plan it.

Layout:

* ``functions``  - Column expressions (local day, JSON scalars, name parsing, metrics,
  install attribution, bitmap arithmetic).
* ``sources``    - Declared schemas, readers of the landed tables, the day-partitioned
  table store, CSV export line parsing and the CSV preview sink.
* ``operators``  - DataFrame -> DataFrame transforms: event parsing, the snapshot and
  bitmap recurrences and their closed forms, the ads chain, activity and quality reports.
* ``plans``      - Jobs that read, transform and write one day or a day range, plus the
  named report queries taking ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming maintenance of the same tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
