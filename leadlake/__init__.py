"""leadlake: Spark jobs for telemarketing lead lists.

Two halves share the package:

* ingestion: message logs of five record topics are validated against a
  strict JSON contract, decoded into all-string records and upserted into
  keyed tables by Structured Streaming;
* batch work: dispatch plans are matched against the lead pool, upload
  batches are inspected and routed to a CSV staging table, and reports
  are drawn from the ingested tables.

Everything is expressed with DataFrame operators and built-in functions so
that Catalyst can push filters into the Parquet scans and keep the work in
generated JVM code.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
