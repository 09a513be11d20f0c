"""Learn valid ranges and accepted values from ingested data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    create_map,
    isnull,
    lit,
    when,
)

from quaymark.functions.frames import create_literal_df, union_all
from quaymark.functions.rows import explode_records, total
from quaymark.operators.sequences import Sequences, sum_before
from quaymark.sources.scratch import materialize


@dataclass(frozen=True)
class ColumnRules:
    """Learned column validation rules. Nulls are ignored during both learning and validation.

    `ranges` holds `column_name`, `lower_bound` and `upper_bound` for each numeric column in
    `numbers`. `accepted` holds `column_name` and `value`, as a string, for each categorical column
    in `codes`. `landed_values` holds the number of non-null baseline values per column; a column
    with none accepts every value.
    """

    numbers: Sequence[str]
    codes: Sequence[str]
    landed_values: dict[str, int]
    ranges: DataFrame
    accepted: DataFrame

    @classmethod
    def learn(
        cls,
        baseline_df: DataFrame,
        numbers: Sequence[str],
        codes: Sequence[str],
        iqr_multiplier: int = 3,
        min_frequency_pct: int = 1,
    ) -> ColumnRules:
        """Learn IQR bounds for numeric columns and frequent values for categorical columns."""
        count_exprs = [count(name).alias(name) for name in (*numbers, *codes)]
        non_null_counts = baseline_df.agg(*count_exprs).first().asDict()
        non_null_count = _lookup_by_column_name(non_null_counts)
        q1 = col("first_quartile")
        q3 = col("third_quartile")
        ranges = _quartiles(_value_counts(baseline_df, numbers), non_null_count).select(
            "column_name",
            (q1 - iqr_multiplier * (q3 - q1)).alias("lower_bound"),
            (q3 + iqr_multiplier * (q3 - q1)).alias("upper_bound"),
        )
        is_frequent = col("count") * 100 >= non_null_count * min_frequency_pct
        accepted = (
            _value_counts(baseline_df, codes, as_text=True)
            .where(is_frequent)
            .drop("count")
        )
        return cls(
            numbers, codes, non_null_counts, materialize(ranges), materialize(accepted)
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Return each column's rule with the number of values checked and the number that failed.

        Both rule tables are safe to broadcast at any data volume: there is one range per column,
        and the minimum frequency bounds the number of accepted values.
        """
        out_of_range = ~col("value").between(col("lower_bound"), col("upper_bound"))
        numeric_df = _unpivot_columns(df, self.numbers).join(
            broadcast(self.ranges), "column_name", "left"
        )
        accepted_df = broadcast(self.accepted.withColumn("known", lit(True)))
        categorical_df = _unpivot_columns(df, self.codes, as_text=True).join(
            accepted_df, ["column_name", "value"], "left"
        )
        is_unknown = isnull("known") & (_lookup_by_column_name(self.landed_values) > 0)

        def count_failures(values_df: DataFrame, is_invalid: Column) -> DataFrame:
            return values_df.groupBy("column_name").agg(
                count("*").alias("values_checked"),
                count_if(is_invalid).alias("failures"),
            )

        parts = [
            self._described(),
            count_failures(numeric_df, out_of_range),
            count_failures(categorical_df, is_unknown),
        ]
        return (
            union_all(parts)
            .groupBy("column_name")
            .agg(
                F.max("lower_bound").alias("lower_bound"),
                F.max("upper_bound").alias("upper_bound"),
                F.sum("accepted_values").alias("accepted_values"),
                total("values_checked").alias("values_checked"),
                total("failures").alias("failures"),
            )
        )

    def _described(self) -> DataFrame:
        """Return rows that aggregate to each column's rule. A learned value set may be empty."""
        learned_categoricals = {name for name in self.codes if self.landed_values[name]}
        columns_df = create_literal_df(
            self.ranges.sparkSession,
            [
                (name, 0 if name in learned_categoricals else None)
                for name in self.landed_values
            ],
            "column_name string, accepted_values bigint",
        )
        accepted_df = self.accepted.select(
            "column_name", lit(1).alias("accepted_values")
        )
        return union_all([columns_df, self.ranges, accepted_df])


def _lookup_by_column_name(counts: dict[str, int]) -> Column:
    entries = [lit(item) for entry in counts.items() for item in entry]
    return create_map(*entries)[col("column_name")].cast("bigint")


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], as_text: bool = False
) -> DataFrame:
    values = {
        name: col(name).cast("string") if as_text else col(name) for name in columns
    }
    records = [{"column_name": name, "value": value} for name, value in values.items()]
    fallback = [
        {"column_name": "", "value": lit(None).cast("string" if as_text else "int")}
    ]
    return df.select(explode_records(records or fallback)).dropna()


def _value_counts(
    df: DataFrame, columns: Sequence[str], as_text: bool = False
) -> DataFrame:
    return (
        _unpivot_columns(df, columns, as_text).groupBy("column_name", "value").count()
    )


def _quartiles(value_counts: DataFrame, total_count: Column) -> DataFrame:
    """Compute exact quartiles from cumulative counts.

    Spark's built-in exact percentiles would gather all of a column's values in a single task.
    """
    cumulative = Sequences.of(value_counts, ["column_name"], ["value"])
    cumulative = cumulative.scan(below=sum_before(col("count"))).rows
    running_count = col("below") + col("count")
    return cumulative.groupBy("column_name").agg(
        F.min(when(4 * running_count >= total_count, col("value"))).alias(
            "first_quartile"
        ),
        F.min(when(4 * running_count >= 3 * total_count, col("value"))).alias(
            "third_quartile"
        ),
    )
