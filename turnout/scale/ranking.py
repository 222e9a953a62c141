"""Running totals, row numbers and latest-version deduplication over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turnout.scale.workspace import checkpoint


def running_total(
    df: DataFrame,
    amount: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``, the sum of ``amount`` up to and including each row, and ``group_total``.

    A plain window would sort an entire ``within`` group in one task. Instead, the rows are range-partitioned,
    each partition is summed independently, and groups that span partitions add the subtotals from the others.
    Only a partition's first and last groups can span, which limits the broadcast to two rows per partition.
    ``order`` must have no ties.
    """
    totals_df = running_totals(df, {"running_total": amount}, order, within)
    return totals_df.withColumnRenamed("whole_running_total", "group_total")


def running_totals(
    df: DataFrame,
    amounts: Mapping[str, str],
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute ``running_total`` for several named ``amounts`` at once. Group totals are named ``whole_<name>``."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*within, *order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"struct({', '.join(within) or 0}) AS _group",
            *(f"{amount} AS _{name}" for name, amount in amounts.items()),
        )
    )

    def sum_over(frame: WindowSpec) -> Column:
        return F.struct(
            *(F.sum(f"_{name}").over(frame).alias(name) for name in amounts)
        )

    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    group_window = Window.partitionBy("_group").orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*(F.expr(f"sum(_{name}) AS _{name}") for name in amounts))
        .select(
            "_group",
            "_slice",
            sum_over(group_window.rowsBetween(start, -1)).alias("_before"),
            sum_over(group_window.rowsBetween(1, end)).alias("_after"),
            F.count("*").over(group_window.rowsBetween(start, end)).alias("_slices"),
        )
        .filter("_slices > 1")
    )
    local_window = Window.partitionBy("_slice", "_group").orderBy(*order)
    local_sums = {
        "_so_far": sum_over(local_window.rowsBetween(start, 0)),
        "_here": sum_over(local_window.rowsBetween(start, end)),
    }
    return (
        partitioned_df.withColumns(local_sums)
        .join(F.broadcast(offsets_df), ["_group", "_slice"], "left")
        .selectExpr(
            *df.columns,
            *(
                f"coalesce(_before.{name}, 0) + _so_far.{name} AS {name}"
                for name in amounts
            ),
            *(
                f"coalesce(_before.{n}, 0) + _here.{n} + coalesce(_after.{n}, 0) AS whole_{n}"
                for n in amounts
            ),
        )
    )


def add_row_numbers(
    df: DataFrame, name: str, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a column ``name`` with the one-based row number in each ``within`` group."""
    return running_total(df, "1", order, within).selectExpr(
        *df.columns, f"running_total AS {name}"
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Null versions are treated as oldest.

    Spark keeps only each task's top row per key before the shuffle, so keys with many versions do not cause skew.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, version_cols))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )
