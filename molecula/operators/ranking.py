"""Exact order statistics that never put a whole group in one task.

A window partitioned by sample sends all of a sample's rows to one task;
when one sample holds a large share of the data that task becomes the
bottleneck. These helpers compute the same exact results from a global
range-partitioned sort (which splits a hot group over many tasks) or from
value histograms (whose size is bounded by the number of distinct values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molecula.operators.reuse import materialize

# monotonically_increasing_id() puts the partition id above bit 33 and the
# row's position within its partition in the low 33 bits.
_ROW_BITS = (1 << 33) - 1


def positions_within(df: DataFrame, group_cols: list[str], order: list[Column],
                     name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add `name`: the 1-based position of each row within its group under
    `order`, exactly as `row_number()` over the group would give it.

    `order` must be a total order within a group and group columns must not
    be null. The rows are range-partitioned and sorted on (group, order);
    each partition then holds consecutive runs of rows, a group may span
    many partitions, and a row's position is the number of its group's rows
    in earlier partitions plus its offset in its own. The per-(partition,
    group) counts table has at most partitions + groups rows. The sorted
    rows are materialized once, so the counts and the positions read the
    same partitioning.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order)
    ranged = materialize(
        df.repartitionByRange(n, *keys)
          .sortWithinPartitions(*keys)
          .withColumn("_part", F.spark_partition_id())
          .withColumn("_seq", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))))
    chunks = (ranged.groupBy("_part", *group_cols)
                    .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (ranged.join(chunks.select("_part", *group_cols, "_before", "_first"),
                        ["_part", *group_cols])
                  .withColumn(name, (F.col("_before") + F.col("_seq") - F.col("_first") + 1)
                              .cast("bigint"))
                  .drop("_part", "_seq", "_before", "_first"))


def value_histogram(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """(group…, value, _count, _sum) — one row per distinct value of a group."""
    return (df.groupBy(*group_cols, value)
              .agg(F.count(F.lit(1)).alias("_count"), F.sum(value).alias("_sum")))


def exact_median(df: DataFrame, group_cols: list[str], value: str,
                 name: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even
    count), from a histogram of values rather than from the values
    themselves, so no task holds a whole group."""
    h = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    g = Window.partitionBy(*group_cols)
    running = g.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    h = (h.withColumn("_cum", F.sum("_c").over(running))
          .withColumn("_n", F.sum("_c").over(g)))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return (h.groupBy(*group_cols)
             .agg(F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
                  F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"))
             .select(*group_cols, ((F.col("_lo") + F.col("_hi")) / 2.0).alias(name)))
