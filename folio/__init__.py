"""folio: book-review ETL and analytics on Apache Spark.

Raw CSV feeds of authors, books, reviews and users land in dated drop
folders.  folio keeps the latest version of each record, tidies text and
feed dates, upserts the result into typed Parquet warehouse tables, gates
the run on data-quality checks and builds period leaderboards ("marts").
Everything is written as DataFrame operations on built-in Spark
expressions so that Catalyst and adaptive execution plan the work.

Layout:

* ``folio.schemas``     entity and mart declarations
* ``folio.functions``   column expressions (white space, feed dates, time)
* ``folio.operators``   generic DataFrame -> DataFrame operators
* ``folio.sources``     tables, landing files, CSV hand-off, warehouse storage
* ``folio.plans``       the jobs: cleaning, upserts, marts, quality, analytics
* ``folio.streaming``   incremental ingest over a stream of landing drops
"""

__version__ = "0.1.0"
