"""freightlens: parcel carrier invoice analytics on Apache Spark.

The library turns a carrier's raw charge lines (one row per charge on a
package) into typed lines, one row per package, and spend reports.  Every
operator is a DataFrame -> DataFrame (or Column) function built from Spark's
own functions, so Catalyst plans, prunes and pushes down the whole job and the
work runs on the executors.

Modules:
    functions  Column expressions: text parsing, exact rounding, derived measures.
    sources    Table and file readers and writers.
    operators  Line cleaning, package roll-ups, shipment tables and reports.
    plans      End-to-end jobs that read locations, write outputs and resume.
    streaming  Structured Streaming versions of the load-time jobs.
"""

__version__ = "0.1.0"
