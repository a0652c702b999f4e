"""vodlens: viewing analytics for a video-on-demand service, written on Spark.

The library turns a star schema of playback sessions, titles, subscribers and
ratings into reports, rankings, stored rollups and streaming monitors.  Every
public function maps DataFrames to DataFrames (or writes a table and reads it
back); Spark plans and runs all the work, so the same code serves a laptop and
a cluster.

Subpackages:

* ``functions``  column expressions shared by many jobs (exact means, masking,
  ISO time parsing, seeded draws).
* ``sources``    table schemas, reading and writing stored tables, raw
  playback-document ingestion and synthetic data generation.
* ``operators``  the reports, rankings, rollups, joins and data-quality checks.
* ``plans``      multi-step jobs: the load-and-refresh pipeline, cached reads,
  incremental merges and SQL over registered views.
* ``streaming``  Structured Streaming versions of the monitoring reports and of
  document ingestion.
"""

__version__ = "0.1.0"
