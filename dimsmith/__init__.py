"""dimsmith: slowly changing dimensions from change-data-capture feeds, on Spark.

Load a keyed snapshot, reduce delivered change files to the latest change per key,
and apply them as Type 1 (overwrite, hard delete) or Type 2 (versioned history
with validity periods, a current flag and surrogate ids).  Every operator is a
DataFrame transformation; the jobs in :mod:`dimsmith.plans` write versioned
tables, and :mod:`dimsmith.streaming` keeps dimensions current as files land.
"""

from dimsmith.spec import CUSTOMER, DimensionSpec

__all__ = ["CUSTOMER", "DimensionSpec"]
