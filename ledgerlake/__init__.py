"""ledgerlake: retail-banking data jobs on Apache Spark.

Bronze extracts are cleaned into silver tables, rolled up into customer,
fraud and star-schema marts, scored by rules and Spark ML models, and
governed by masking, row filters, audit analytics and privacy workflows.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans the whole job.  Query-level jobs
that read tables by name live in :mod:`ledgerlake.plans`.
"""

from ledgerlake.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
