"""Weather observation lakehouse on Spark.

Raw observation messages land in a Bronze layer, are parsed, validated and
deduplicated into Silver, backfilled from hourly archives, checked for quality
and rolled up into an hourly Gold table that feeds coverage and trend reports.

Subpackages:

* ``functions`` - column expressions (event ids, ISO time parsing, JSON payloads).
* ``sources``   - table readers, the topic reader and HTTP fetchers.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``streaming`` - Structured Streaming jobs (Bronze landing, Silver cleaning).
* ``plans``     - runnable jobs and reports taking ``(spark, root)``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
