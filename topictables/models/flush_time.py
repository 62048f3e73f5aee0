"""Flush time modeled as a fixed overhead plus a per-record cost."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class FlushTimeModel:
    """Linear regression of flush time on batch size. A high fixed overhead favors larger batches."""

    base_seconds: float
    seconds_per_record: float

    @classmethod
    def fit(cls, flushes: DataFrame) -> Self:
        """Fit by least squares in a single aggregation. The slope is zero if all batches are the same size."""
        slope, mean_size, mean_seconds = flushes.selectExpr(
            "coalesce(regr_slope(flush_seconds, added_records), 0)",
            "coalesce(avg(added_records), 0)",
            "coalesce(avg(flush_seconds), 0)",
        ).first()
        return cls(mean_seconds - slope * mean_size, slope)

    def score(self, flushes: DataFrame, slow_factor: float = 3.0) -> DataFrame:
        """Add the coefficients and `expected_seconds`, and flag flushes exceeding `slow_factor` times that estimate."""
        expected = col("added_records") * self.seconds_per_record + self.base_seconds
        return flushes.withColumns(
            {
                "base_seconds": lit(self.base_seconds),
                "seconds_per_record": lit(self.seconds_per_record),
                "expected_seconds": expected,
                "is_slow": col("flush_seconds") > expected * slow_factor,
            }
        )
