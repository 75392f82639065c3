"""Feature standardisation using means and standard deviations that are fitted once and persisted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from coverloom.runtime import create_local_df
from coverloom.sources.tables import require_columns


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation. Both are None if a feature had no values to fit."""

    moments: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, samples: DataFrame, features: Sequence[str]) -> Scaler:
        stats_template = (
            "struct(avg({0}), if(min({0}) = max({0}), 0D, stddev_pop({0})))"
        )
        stats_row = samples.selectExpr(
            *[stats_template.format(name) for name in features]
        ).first()
        return cls({name: tuple(stats) for name, stats in zip(features, stats_row)})

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        return cls(
            {
                row.feature: (row.mean, row.deviation)
                for row in table.orderBy("feature_no").collect()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (feature_no, name, *stats)
            for feature_no, (name, stats) in enumerate(self.moments.items(), start=1)
        ]
        return create_local_df(
            spark, rows, "feature_no int, feature string, mean double, deviation double"
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardise the features. A standard deviation of zero is treated as one, and NaN becomes null."""
        require_columns(df, self.moments, "feature scaling")
        scaled_cols = {
            name: (expr(f"nanvl({name}, NULL)") - lit(mean)) / (stddev or 1.0)
            for name, (mean, stddev) in self.moments.items()
        }
        return df.withColumns(scaled_cols)
