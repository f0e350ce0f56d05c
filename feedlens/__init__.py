"""feedlens: Spark jobs that audit identity-service activity reported through three feeds.

The three raw feeds (biometric updates, demographic updates and new enrolments) are
rolled up into one validated postal-code by month *master* table. Everything else reads
the master: feed-imbalance ("ghost") detection, behaviour profiles with quantile flags,
K-Means segmentation, and the tables behind the report charts.

Modules:

* ``feedlens.functions``  - Column -> Column building blocks (date parsing, scores, rounding).
* ``feedlens.sources``    - feed readers and the headered-text sinks and readers.
* ``feedlens.operators``  - DataFrame -> DataFrame operators, grouped by theme.
* ``feedlens.plans``      - end-to-end jobs that write outputs (master build, audit run, late merge).
* ``feedlens.streaming``  - Structured Streaming versions of the master and the ghost alerts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
