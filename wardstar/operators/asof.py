"""As-of joins on dates that avoid a per-key cross join."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each key's timeline is partitioned into blocks of this many times the join tolerance.
_WINDOWS_PER_BLOCK = 8


def with_nearest_event(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    max_days: int,
    direction: Literal["back", "ahead"],
) -> DataFrame:
    """Join each probe row to the nearest `event` with the same key, 1 to `max_days` days away.

    Both inputs need `key` and `day`, and `events` must be unique on that pair. `event` is a struct
    of the matched row, or null. Callers should deduplicate probes first, so that a window
    partition holds only the distinct rows for one key and one block of days.
    """
    day_index = F.unix_date("day") if direction == "back" else -F.unix_date("day")
    block = F.floor(day_index / (max_days * _WINDOWS_PER_BLOCK))
    last_block = F.floor((day_index + max_days) / (max_days * _WINDOWS_PER_BLOCK))
    timeline = probes.withColumns({"_tick": day_index, "_block": block}).unionByName(
        events.select(
            key,
            day_index.alias("_tick"),
            F.explode(F.sequence(block, last_block)).alias("_block"),
            F.struct(*events.columns).alias("event"),
        ),
        allowMissingColumns=True,
    )
    is_event = F.isnotnull("event")
    # Probes sort before events on the same day, which excludes same-day matches.
    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy("_tick", "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_in_range = F.abs(F.datediff("day", "event.day")) <= max_days
    return (
        timeline.withColumn("_is_event", is_event)
        .withColumn("event", F.last("event", ignorenulls=True).over(running_window))
        .filter(~F.col("_is_event"))
        .select(*probes.columns, F.when(is_in_range, F.col("event")).alias("event"))
    )
