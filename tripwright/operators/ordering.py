"""Dense 0-based row positions per group without a single-task window.

``row_number()`` over a window partitioned by run date sorts a whole day in
one task. For large groups the position is computed the way ``zipWithIndex``
does it, but on DataFrames: range-partition and sort by (group, order keys),
freeze that layout with a reliable checkpoint, count rows per (partition,
group), turn the counts into starting offsets, and add each row's position
inside its partition. The offsets table has one row per partition and group
that meet, so it is bounded by partitions + groups and is broadcast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.session import ensure_checkpoint_dir, shared_dir

_PART = "_part"
_LOCAL = "_local"


def with_group_positions(
    df: DataFrame,
    group: str,
    order: list[str],
    name: str = "row_index",
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its ``group`` by ``order``.

    Ties in ``order`` get distinct, arbitrary but consistent positions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(n, group, *order).sortWithinPartitions(group, *order)
    # Freeze the layout so that counting and numbering see the same partitions.
    frozen = laid_out.checkpoint(eager=True)
    local_id = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    numbered = frozen.select("*", F.spark_partition_id().alias(_PART), local_id.alias(_LOCAL))
    spans = numbered.groupBy(_PART, group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first")
    )
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = spans.select(
        _PART,
        group,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = numbered.join(F.broadcast(offsets), [_PART, group])
    position = F.col("_offset") + F.col(_LOCAL) - F.col("_first")
    return joined.withColumn(name, position).drop(_PART, _LOCAL, "_first", "_offset")


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group``, ``median`` and ``n`` of the non-null values, interpolated on even counts.

    Equal values are counted first. The counts are dealt out by range, and from
    the total of each range follows which one holds the middle. Only that one is
    summed up value by value, so no task sees all values of a group.
    """
    spark = values.sparkSession
    counts = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written first, so that the totals and the search see the same ranges.
    table = f"{shared_dir(spark)}/value_counts/{uuid.uuid4().hex}"
    dealt = counts.repartitionByRange(ranges, group, value).withColumn(_PART, F.spark_partition_id())
    dealt.write.parquet(table)
    frozen = spark.read.schema(dealt.schema).parquet(table)
    totals = frozen.groupBy(group, _PART).agg(F.sum("_n").alias("_total"))
    before = Window.partitionBy(group).orderBy(_PART)
    spans = totals.select(
        group,
        _PART,
        (F.sum("_total").over(before) - F.col("_total")).alias("_before"),
        "_total",
        F.sum("_total").over(Window.partitionBy(group)).alias("n"),
    )
    low, high = F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2)
    middle = spans.where((F.col("_before") < high) & (F.col("_before") + F.col("_total") >= low))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, _PART).orderBy(value))
    ranked = frozen.join(F.broadcast(middle), [group, _PART]).withColumn("_upto", upto)

    def at(rank):
        """The value of one rank: the first one up to which so many values lie."""
        return F.min(F.when(F.col("_upto") >= rank, F.col(value)))

    return ranked.groupBy(group, "n").agg(((at(low) + at(high)) / 2).alias("median")).select(group, "median", "n")
