"""Detect daily anomalies and distribution drift between previously loaded and new rows.

Window functions here run over one row per calendar day, so their size does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    isnull,
    lead,
    log,
    sequence,
    sqrt,
    to_date,
    when,
)

from quaymark.functions.frames import create_literal_df, union_with_label
from quaymark.functions.rows import explode_records
from quaymark.functions.times import calendar_days


def detect_volume_anomalies(
    tables: Mapping[str, DataFrame],
    timestamp_column: str,
    baseline_days: int = 14,
    sigmas: int = 3,
) -> DataFrame:
    """Classify each table's daily row count as spike, drop or normal against a trailing baseline.

    Days without writes are zero-filled, since an outage is the most important drop to detect.
    """
    days_df = union_with_label(
        {
            name: df.select(to_date(timestamp_column).alias("day"))
            for name, df in tables.items()
        }
    )
    counts_df = days_df.dropna().groupBy("table_name", "day").count()
    next_day = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    daily_df = (
        counts_df.withColumn("until", coalesce(date_sub(next_day, 1), "day"))
        .withColumn("write_day", explode(sequence("day", "until")))
        .withColumn(
            "row_count", when(expr("write_day = day"), col("count")).otherwise(0)
        )
    )

    # Use exact decimal arithmetic so that rounding cannot flag a day exactly on the threshold.
    window = (
        Window.partitionBy("table_name")
        .orderBy("write_day")
        .rowsBetween(-baseline_days, -1)
    )
    n = baseline_days
    count = col("row_count").cast("decimal(16,0)")
    has_full_baseline = F.count("*").over(window) == n
    baseline_df = daily_df.withColumns(
        {
            "sum": when(
                has_full_baseline, F.sum("row_count").over(window).cast("decimal(17,0)")
            ),
            "squares": F.sum(count * count).over(window),
        }
    )
    scaled_variance = n * col("squares") - col("sum") * col("sum")
    scaled_deviation = n * count - col("sum")
    is_anomaly = scaled_deviation * scaled_deviation * (n - 1) > scaled_variance * (
        n * sigmas**2
    )
    verdict = (
        when(isnull("sum"), "warming_up")
        .when(is_anomaly & (scaled_deviation > 0), "spike")
        .when(is_anomaly, "drop")
        .otherwise("normal")
    )
    return baseline_df.select(
        "table_name",
        "write_day",
        "row_count",
        (col("sum").cast("double") / n).alias("baseline_mean"),
        sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_stddev"),
        verdict.alias("verdict"),
    )


def detect_null_rate_anomalies(
    df: DataFrame, timestamp_column: str, baseline_days: int = 14, sigmas: float = 3
) -> DataFrame:
    """Flag daily null rates that exceed an upper control limit from a trailing baseline.

    All columns except `timestamp_column` are checked.
    """
    columns = [name for name in df.columns if name != timestamp_column]
    daily_df = (
        df.where(col(timestamp_column).isNotNull())
        .groupBy(to_date(timestamp_column).alias("write_day"))
        .agg(
            F.count("*").alias("row_count"),
            array(*map(F.count, columns)).alias("filled"),
        )
    )
    total = col("row_count")
    nulls = col("null_rows")
    rate = col("baseline_rate")
    column_stats = explode_records(
        {
            "column_name": name,
            "row_count": total,
            "null_rows": total - col("filled")[position],
        }
        for position, name in enumerate(columns)
    )
    window = calendar_days(
        Window.partitionBy("column_name"), "write_day", -baseline_days, -1
    )
    return (
        daily_df.select("write_day", column_stats)
        .withColumn(
            "baseline_rate", F.sum(nulls).over(window) / F.sum(total).over(window)
        )
        .withColumn("upper_limit", rate + sigmas * sqrt(rate * (1 - rate) / total))
        .withColumn("is_anomaly", (nulls / total > col("upper_limit")).eqNullSafe(True))
    )


def compute_distribution_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (PSI) between old and new rows.

    Each distinct value, including null, is a bin, and counts use add-one (Laplace) smoothing. Both
    distributions sum to one, so the totals cancel out of the logarithm and the index reduces to
    two sums over the bins, without joining the totals back.
    """
    unpivoted = explode_records(
        {"column_name": c, "value": col(c).cast("string")} for c in columns
    )
    is_new = col("side") == "new"
    bins_df = (
        union_with_label(
            {"old": old_df.select(unpivoted), "new": new_df.select(unpivoted)}, "side"
        )
        .groupBy("column_name", "value")
        .agg(count_if(~is_new).alias("old"), count_if(is_new).alias("new"))
    )
    log_ratio = log((col("new") + 1) / (col("old") + 1))
    old_term, new_term = (
        F.sum((col(side) + 1) * log_ratio) / F.sum(col(side) + 1)
        for side in ("old", "new")
    )
    is_comparable = (F.sum("old") > 0) & (F.sum("new") > 0)
    stats_df = bins_df.groupBy("column_name").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.count("*").alias("value_count"),
        count_if(col("old") == 0).alias("unseen_values"),
        when(is_comparable, F.abs(new_term - old_term)).alias("stability_index"),
    )
    names_df = create_literal_df(
        old_df.sparkSession, [(c,) for c in columns], "column_name string"
    )
    count_columns = ["old_rows", "new_rows", "value_count", "unseen_values"]
    return names_df.join(stats_df, "column_name", "left").fillna(0, count_columns)
