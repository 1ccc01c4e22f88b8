"""dockstat: bike-share feed analytics on Spark.

Turns the message logs of a docked bike-share system (station status, station
information and city weather) into typed tables, reports utilization by hour,
by day and system-wide, builds forecasting features, trains and evaluates a
utilization forest, and exports results to files, tables and message logs.

Layout:

* ``sources``   -- record schemas, log readers, message parsers, feed
                   flattening and sinks (CSV, tables, message logs).
* ``functions`` -- small Column helpers shared by every job.
* ``operators`` -- DataFrame -> DataFrame reports, dimensions, features and
                   the forecasting model.
* ``plans``     -- end-to-end jobs over a folder of tables: analytics report,
                   forecast training, message archive and incremental loads.
* ``streaming`` -- Structured Streaming ingest, landing and live reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
