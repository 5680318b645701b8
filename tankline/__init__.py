"""tankline: Spark-native ETL and data-quality jobs for carrier fuel-ticket data.

The library is organised by what a data team touches:

- ``sources``: readers and writers (Parquet, CSV, JSON, JDBC, catalog tables).
- ``functions``: column expressions (cleaning, strict parsing, ticket code tables).
- ``operators``: DataFrame-to-DataFrame building blocks (spec-driven transforms,
  gates, rule suites, profiles, anomaly detection, incremental merges, monitoring).
- ``plans``: end-to-end jobs over the ticket, record and test-run tables.
- ``streaming``: Structured Streaming versions of the load and quality jobs.

Every job takes the caller's SparkSession and never changes its settings.
"""

__version__ = "0.1.0"
