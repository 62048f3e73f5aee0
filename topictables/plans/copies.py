"""Deduplication of redelivered records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import first, min_by, struct


def deduplicate_records(
    records: DataFrame,
    *columns: Column | str,
    per: Sequence[str] = (),
    lowest: str | None = None
) -> DataFrame:
    """Select `columns` and deduplicate by topic, partition, offset and any extra keys in `per`.

    `columns` must include these keys, and only the keys are compared. Other values come from the duplicate with
    the minimum value in the `lowest` column, or an arbitrary one if unset. Each task deduplicates before the shuffle.
    """
    # The offset comes first because it resolves nearly every key comparison.
    keys = ["kafka_offset", "kafka_partition", "topic", *per]
    selected_df = records.select(*columns or ["*"])
    payload = struct(*selected_df.drop(*keys).columns)
    payload_agg = min_by(payload, lowest) if lowest else first(payload)
    return (
        selected_df.groupBy(*keys)
        .agg(payload_agg.alias("values"))
        .select(*keys, "values.*")
        .select(*selected_df.columns)
    )
