"""Look up what was last known at a time, without comparing a row with more than one candidate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_US = 3_600_000_000  # an hour, in microseconds


def last_at(rows: DataFrame, points: DataFrame, keys: list[str], at: str, name: str, slice_size: int = SLICE_US) -> DataFrame:
    """``rows`` with ``name``: that of the point with equal ``keys`` and the greatest ``at`` up to the row's; else null.

    ``at`` is a whole number in both tables, and points are unique in ``keys`` and ``at``.  To look ahead instead of back, give
    both with their signs changed.  Rows and points of a key meet in slices of time, and the last point of earlier slices is
    handed on, so a busy key is spread over many tasks.  Rows with a null in ``keys`` or ``at`` find nothing.
    """
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, at]])
    kind = points.schema[name].dataType
    by = [F.col(c) for c in [*keys, at]]
    asked = rows.where(whole).select(F.struct(*rows.columns).alias("_row"), *by, F.lit(None).cast(kind).alias(name))
    known = points.where(whole).select(F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), *by, name)
    both = asked.unionByName(known).withColumn("_slice", F.floor(F.col(at) / slice_size))
    is_point = F.col("_row").isNull()
    ends = both.groupBy(*keys, "_slice").agg(F.max_by(name, F.when(is_point, F.col(at))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(*keys, "_slice", F.last("_end", True).over(earlier).alias("_before")).where("_before is not null")
    upto = Window.partitionBy(*keys, "_slice").orderBy(at, (~is_point)).rowsBetween(Window.unboundedPreceding, 0)
    found = (both.withColumn("_own", F.last(name, True).over(upto)).where(~is_point)
             .join(handed, [*keys, "_slice"], "left").select("_row.*", F.coalesce("_own", "_before").alias(name)))
    return found.unionByName(rows.where(~whole).withColumn(name, F.lit(None).cast(kind)))
