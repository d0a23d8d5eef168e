"""chalkline: reporting, audit and repair jobs for a learning platform, on Spark.

The package is a set of pure ``DataFrame -> DataFrame`` functions:

* ``sources``   - reading tables, JSON lines, CSV reports; writing reports,
                  histories, upserts and published messages.
* ``functions`` - column-level transforms (dates, identifiers, maps, JSON).
* ``operators`` - reusable relational building blocks (filters, joins,
                  conditional counts, time buckets, top-n, de-duplication).
* ``plans``     - the reports and repair jobs, composed from the above.
* ``streaming`` - Structured Streaming versions of the incremental jobs.

Every job is declared with the DataFrame API so Catalyst can prune columns,
push filters into the Parquet scan and pick join strategies; no Python UDF
runs in a hot path.
"""

__version__ = "0.1.0"
