"""Exact quantiles and quantile scores, computed without a global sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    log1p,
    posexplode,
    signum,
    struct,
)

from cardfolio.functions.arrays import constant_array
from cardfolio.functions.money import MONEY

# Bins per factor of e. Each bin is 0.4% wide, and about 21,000 cover the decimal(20,2) range.
_BIN_DENSITY = 256


def _magnitude_bin(value: Column) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in ``value``."""
    double_value = value.cast("double")
    return floor(signum(double_value) * log1p(F.abs(double_value)) * _BIN_DENSITY)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    points: Sequence[int],
    scale: int,
) -> DataFrame:
    """Compute exact quantiles per group.

    The quantile for point p is the smallest value with at least p/``scale`` of the rows at or
    below it. Returns ``group_cols``, ``point``, ``value_col`` and ``population``. Null values
    are ignored; null grouping keys form their own group.

    Rows are pre-aggregated by value so that ties do not cause skew. A small histogram then
    locates the bin containing each target rank, and only those bins are sorted. By contrast,
    Spark's ``percentile_disc`` collects all of a group's values in a single task.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("size"))
        .select(
            struct(*group_cols).alias("series"),
            _magnitude_bin(col(value_col)).alias("bin"),
            value_col,
            "size",
        )
    )
    # A struct join key makes the join null-safe.
    join_key = struct("series", "bin").alias("cell")
    group_window = Window.partitionBy("series")
    target_bins = (
        value_counts.groupBy("series", "bin")
        .agg(F.sum("size").alias("size"))
        .withColumn("population", F.sum("size").over(group_window))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("bin")) - col("size")
        )
        .withColumn("point", explode(lit(list(points))))
        .withColumn(
            "position",
            expr(
                f"greatest((population * point + {scale - 1}) div {scale}, 1) - below"
            ),
        )
        .filter(col("position").between(1, col("size")))
        .select(join_key, "point", "position", "population")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("cell", "point").orderBy(value_col)
    )
    return (
        value_counts.select("*", join_key)
        .join(target_bins, "cell")
        .withColumn("reached", cumulative_count)
        .filter("position > reached - size AND position <= reached")
        .select("series.*", "point", value_col, "population")
    )


def quantile_cutoffs(
    df: DataFrame,
    metrics: Mapping[str, Column],
    points: Sequence[int],
    scale: int,
    group: Column | None = None,
) -> dict[str, list[Column]]:
    """Return each metric's exact quantiles as literal columns, one per point.

    All metrics are computed in one pass. If ``group`` is given, each column evaluates to the
    cutoff for the row's group. ``group`` must have a small, fixed number of non-null values.
    """
    group_label = lit("") if group is None else group.cast("string")
    unpivoted = df.select(
        group_label.alias("label"),
        posexplode(array(*(m.cast(MONEY) for m in metrics.values()))),
    )
    quantiles_df = exact_quantiles(
        unpivoted.toDF("label", "metric", "value"),
        "value",
        ["label", "metric"],
        points,
        scale,
    )
    quantiles = {
        (row.label, row.metric, row.point): row.value for row in quantiles_df.collect()
    }
    labels = sorted({key[0] for key in quantiles})
    group_index = (
        array_position(constant_array(labels, "string"), group_label).cast("int") - 1
    )

    def get_cutoff(metric_index: int, point: int) -> Column:
        return get(
            constant_array(
                (quantiles.get((label, metric_index, point)) for label in labels), MONEY
            ),
            group_index,
        )

    return {
        name: [get_cutoff(metric_index, point) for point in points]
        for metric_index, name in enumerate(metrics)
    }


def with_quantile_scores(
    df: DataFrame,
    metrics: Mapping[str, Column],
    num_bins: int,
    group: Column | None = None,
) -> DataFrame:
    """Add a score column per metric: ``1 + floor(num_bins * rows with a lower value / total rows)``.

    Unlike ``ntile``, tied values get the same score. Null values get a null score and are not
    counted. A score exceeds k if and only if the value exceeds the k/``num_bins`` quantile, so
    scoring compares against a few literals and never sorts the rows. ``df`` is read twice and
    should be materialized.
    """
    cutoffs = quantile_cutoffs(df, metrics, range(1, num_bins), num_bins, group)
    return df.withColumns(
        {
            name: sum(
                ((value > cutoff).cast("int") for cutoff in cutoffs[name]), lit(1)
            )
            for name, value in metrics.items()
        }
    )
