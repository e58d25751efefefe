"""What every candle looked like at any past moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewright.functions.ordering import version_key
from candlewright.operators.changelog import VERSION_KEY, VERSION_VALUES

BUCKET_SECONDS = 3600


def with_neighbour(
    rows: DataFrame, key: list[str], time: str, value: Column, name: str, *, after: bool = False, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Adds the value of the row before each row of its key by time, or of the row ``after`` it.

    Values must not be null, and times differ within a key.  A busy key is split
    into buckets of time; the border rows of each are carried over to the next one.
    """
    sign = F.desc if after else F.asc
    bucketed = rows.withColumn("_value", value).withColumn("_bucket", F.floor(F.unix_seconds(time) / bucket_seconds))
    border = (F.min_by if after else F.max_by)("_value", time)
    carried = bucketed.groupBy(*key, "_bucket").agg(border.alias("_border"))
    carried = carried.select(*key, "_bucket", F.lag("_border").over(Window.partitionBy(*key).orderBy(sign("_bucket"))).alias("_carried"))
    within = F.lag("_value").over(Window.partitionBy(*key, "_bucket").orderBy(sign(time)))
    joined = bucketed.withColumn("_within", within).join(carried, [*key, "_bucket"])
    return joined.withColumn(name, F.coalesce("_within", "_carried")).drop("_value", "_bucket", "_within", "_carried")


def candle_history(changelog: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per unbroken period in which a candle kept its state, from ``valid_from`` until before ``valid_to``.

    Versions follow each other by emit time; of those with the same one only that
    with the greatest offset counts.  A version that repeats the state before it
    starts no new period.  The last period of a candle has no end.
    """
    order = version_key(F.col("_timestamp"), F.col("_offset"), F.col("_partition"))
    versions = changelog.withColumn("_order", order).groupBy(*VERSION_KEY, F.col("_timestamp").alias("valid_from")).agg(
        *[F.max_by(c, "_order").alias(c) for c in VERSION_VALUES]
    )
    state = F.struct(*VERSION_VALUES)
    periods = with_neighbour(versions, VERSION_KEY, "valid_from", state, "_before", bucket_seconds=bucket_seconds)
    periods = periods.where(~state.eqNullSafe(F.col("_before"))).drop("_before")
    return with_neighbour(
        periods, VERSION_KEY, "valid_from", F.col("valid_from"), "valid_to", after=True, bucket_seconds=bucket_seconds
    ).select(*VERSION_KEY, "valid_from", "valid_to", *VERSION_VALUES)
