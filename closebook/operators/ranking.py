"""Row numbering and ranking for groups that are too large for a single task.

A window function shuffles an entire group to one task. These operators instead range-partition the
rows, number each partition independently, and add per-partition offsets from a small table.
That table is broadcast, so the group keys must have low cardinality, such as one group per day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.runtime import materialize


def volume_sort_order(*tiebreakers: str) -> list[Column]:
    """Return sort keys: volume descending, then ``tiebreakers`` ascending, all with nulls last."""
    return [F.desc_nulls_last("volume"), *map(F.asc_nulls_last, tiebreakers)]


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    index_name: str | None = None,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a 1-based row number per group. End ``order_by`` with a unique key to break ties.

    Sampling the range boundaries scans ``df`` a second time, so materialize it first if it is
    expensive to compute. The result is materialized by ``materialize_fn``. With the default, its
    partitions are ordered, and the optional ``index_name`` column holds each row's 0-based index
    within its group and partition.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    partitioned = materialize_fn(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy("_slice", *group_cols).agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    local_index = F.col("_place") - F.col("_first")
    number_cols = [(F.col("_before") + local_index + 1).alias(output_col)]
    if index_name:
        number_cols.append(local_index.alias(index_name))
    return _with_offsets(partitioned, partition_stats, group_cols).select(
        *df.columns, *number_cols
    )


def with_cumulative_offsets(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``before``: the sum of ``size_col`` over preceding groups and preceding rows in the group.

    Only the group totals are sorted in a single task. Group keys must be non-null and have low
    cardinality.
    """
    totals = df.groupBy(*group_cols).agg(F.sum(size_col).alias(size_col))
    group_offset = F.sum(size_col).over(Window.orderBy(*group_cols)) - F.col(size_col)
    offset_in_group = F.sum(size_col).over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    ) - F.col(size_col)
    joined = df.join(
        totals.select(*group_cols, group_offset.alias("before")), list(group_cols)
    )
    return joined.withColumn("before", F.col("before") + offset_in_group)


def compute_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the counts needed to derive ranks, with one row per group and distinct value.

    ``lower_rows`` and ``equal_rows`` count the group's rows with a lower and an equal value
    respectively, and ``group_rows`` is the group's total row count.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("equal_rows"))
    partitioned = materialize(
        counts.repartitionByRange(*group_cols, value_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_stats = partitioned.groupBy("_slice", *group_cols).agg(
        F.sum("equal_rows").alias("_rows")
    )
    running_count = F.sum("equal_rows").over(
        Window.partitionBy("_slice", *group_cols).orderBy(value_col)
    )
    lower_count = F.col("_before") + running_count - F.col("equal_rows")
    return _with_offsets(partitioned, partition_stats, group_cols).select(
        *group_cols,
        value_col,
        lower_count.alias("lower_rows"),
        "equal_rows",
        F.col("_total").alias("group_rows")
    )


def _with_offsets(
    partitioned: DataFrame, partition_stats: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the group's row count in preceding partitions (``_before``) and overall (``_total``)."""
    group_window = Window.partitionBy(*group_cols)
    join_key = F.struct("_slice", *group_cols)
    offsets = partition_stats.withColumns(
        {
            "_before": F.sum("_rows").over(group_window.orderBy("_slice"))
            - F.col("_rows"),
            "_total": F.sum("_rows").over(group_window),
            "_run": join_key,
        }
    ).drop("_slice", *group_cols)
    # Safe to broadcast: range partitioning yields fewer offset rows than partitions plus groups.
    return partitioned.join(
        F.broadcast(materialize(offsets)), join_key == F.col("_run")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Keep each group's first ``limit`` rows, numbered from 1.

    Up to the window group limit threshold, Spark applies the limit in each task before the shuffle.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(threshold):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked = df.withColumn(output_col, F.row_number().over(window))
    else:
        ranked = with_row_number(df, group_cols, order_by, output_col)
    return ranked.where(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("int")
    )
