"""Ordered-sequence helpers that stay balanced when one station is hot.

Per-station orderings (previous reading, running counts) are the natural
window ``partitionBy(station_id).orderBy(last_reported)``, but that puts a
station's whole history in one task, and one station may send a third of
all messages.  These helpers instead partition by ``(entity, bucket)``,
where the bucket is a calendar day: distinct readings of one station per day
are bounded (one per second at most), whatever the data volume.  Day
boundaries are stitched with a window over one summary row per entity and
day, whose size is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, entity: str, bucket: str, order: str,
                  values: list[str]) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value of the entity's
    previous row under ``order`` (NULL for its first row).

    ``order`` must be unique within an entity and increase with ``bucket``.
    """
    inside = Window.partitionBy(entity, bucket).orderBy(order)
    rows = df.select("*", *[F.lag(v).over(inside).alias(f"_in_{v}") for v in values],
                     (F.row_number().over(inside) == 1).alias("_first_in_bucket"))
    # Last row of each (entity, bucket), then the previous bucket's last row.
    last = df.groupBy(entity, bucket).agg(
        *[F.max_by(v, order).alias(f"_last_{v}") for v in values])
    across = Window.partitionBy(entity).orderBy(bucket)
    carry = last.select(entity, bucket,
                        *[F.lag(f"_last_{v}").over(across).alias(f"_carry_{v}") for v in values])
    out = rows.join(carry, [entity, bucket])
    return out.select(
        *df.columns,
        *[F.when(F.col("_first_in_bucket"), F.col(f"_carry_{v}"))
          .otherwise(F.col(f"_in_{v}")).alias(f"prev_{v}") for v in values])


def with_next(df: DataFrame, entity: str, bucket: str, order: str,
              values: list[str]) -> DataFrame:
    """Add ``next_<v>`` for each value column: the value of the entity's
    next row under ``order`` (NULL for its last row).  The mirror of
    :func:`with_previous`, with the same bounded partitions."""
    inside = Window.partitionBy(entity, bucket).orderBy(order)
    last_in = Window.partitionBy(entity, bucket).orderBy(F.col(order).desc())
    rows = df.select("*", *[F.lead(v).over(inside).alias(f"_in_{v}") for v in values],
                     (F.row_number().over(last_in) == 1).alias("_last_in_bucket"))
    first = df.groupBy(entity, bucket).agg(
        *[F.min_by(v, order).alias(f"_first_{v}") for v in values])
    across = Window.partitionBy(entity).orderBy(bucket)
    carry = first.select(entity, bucket,
                         *[F.lead(f"_first_{v}").over(across).alias(f"_carry_{v}")
                           for v in values])
    out = rows.join(carry, [entity, bucket])
    return out.select(
        *df.columns,
        *[F.when(F.col("_last_in_bucket"), F.col(f"_carry_{v}"))
          .otherwise(F.col(f"_in_{v}")).alias(f"next_{v}") for v in values])


def with_running_counts(df: DataFrame, entity: str, bucket: str, order: str,
                        flags: dict[str, Column]) -> DataFrame:
    """Add ``position`` (0-based index of the row within its entity under
    ``order``) and, for each flag, ``<name>`` = how many rows up to and
    including this one have the flag set.  Also adds ``entity_rows``."""
    flagged = df.select("*", *[F.coalesce(c.cast("int"), F.lit(0)).alias(f"_f_{n}")
                               for n, c in flags.items()])
    inside = (Window.partitionBy(entity, bucket).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = flagged.select(
        "*", (F.row_number().over(Window.partitionBy(entity, bucket).orderBy(order)) - 1)
        .alias("_pos_in"),
        *[F.sum(f"_f_{n}").over(inside).alias(f"_run_{n}") for n in flags])
    per_bucket = flagged.groupBy(entity, bucket).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(f"_f_{n}").alias(f"_tot_{n}") for n in flags])
    before = Window.partitionBy(entity).orderBy(bucket) \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(entity)
    offsets = per_bucket.select(
        entity, bucket,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_rows").over(whole).alias("entity_rows"),
        *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_before_{n}")
          for n in flags])
    out = rows.join(offsets, [entity, bucket])
    return out.select(
        *df.columns,
        (F.col("_rows_before") + F.col("_pos_in")).cast("long").alias("position"),
        F.col("entity_rows").cast("long").alias("entity_rows"),
        *[(F.col(f"_before_{n}") + F.col(f"_run_{n}")).cast("long").alias(n) for n in flags])
