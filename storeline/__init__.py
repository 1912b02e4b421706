"""storeline: a retail sales warehouse on Apache Spark.

Raw customer, product and order files land in a folder. storeline ingests
them incrementally (bronze), types, cleans and deduplicates them under
quality rules (silver), builds a star schema (gold) and answers the sales,
customer, inventory and reconciliation questions a dashboard asks.

Subpackages:

* ``functions``  - column expressions: text cleaning, typing rules, calendar, money.
* ``operators``  - generic DataFrame operators: first-arrival dedup, quality rules,
  ranking, size-checked joins.
* ``sources``    - readers for landed tables and landing folders, schema inference,
  table layout (append-only tables and published snapshots).
* ``plans``      - the sales model: bronze, silver, gold, reports, audits, analytics.
* ``streaming``  - the incremental update: bronze and silver streams, gold refresh,
  stream monitors.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
