"""Spark jobs that turn company-register exports into beneficial-ownership statements.

The package reads companies, officers and company-to-company relationships (as
register CSV exports, Parquet tables or stored JSON API responses) and publishes
Beneficial Ownership Data Standard (BODS) 0.4 entity, person and relationship
statements.  Every job is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and parallelises all of it.
"""

from ownership_spark.config import PublicationConfig

__all__ = ["PublicationConfig"]
