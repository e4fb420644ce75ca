"""Completeness and latency of CDC message delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.times import utc_date
from tellerlake.operators import sketches
from tellerlake.operators.ordered import next_row, scan_groups
from tellerlake.operators.skew import materialize_if_large
from tellerlake.schemas import MESSAGE_KEY

_PARTITION_KEYS = ("topic", "kafka_partition")
_OFFSETS_PER_BLOCK = 64


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between received offsets in each Kafka partition."""
    offset_ranges = scan_groups(
        materialize_if_large(_contiguous_offset_ranges(messages)),
        _PARTITION_KEYS,
        ["first"],
        following=next_row("first"),
    )
    gap_start = F.col("last") + 1
    gap_end = F.col("following.first") - 1
    return offset_ranges.filter(gap_end > F.col("last")).select(
        *_PARTITION_KEYS,
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (gap_end - F.col("last")).alias("missing_cnt"),
    )


def delivery_delays(events: DataFrame) -> DataFrame:
    """Estimate source-to-broker latency in milliseconds, per event kind and arrival date."""
    delays = events.select(
        *MESSAGE_KEY,
        "kind",
        utc_date("broker_ts").alias("arrival_dt"),
        (F.unix_millis("broker_ts") - F.unix_millis("src_ts")).alias("delay_ms"),
    ).distinct()
    daily_stats = sketches.summarize(
        delays,
        ["kind", "arrival_dt"],
        event_cnt=sketches.row_count(),
        quantiles=sketches.quantiles(F.col("delay_ms"), [0.5, 0.99]),
        max_ms=sketches.maximum("delay_ms"),
    )
    median = F.col("quantiles")[0].alias("p50_ms")
    p99 = F.col("quantiles")[1].alias("p99_ms")
    return daily_stats.select("kind", "arrival_dt", "event_cnt", median, p99, "max_ms")


def _contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` offset of each contiguous range within an offset block.

    Each block is encoded as a bitmap, which reduces the row count up to 64-fold before the shuffle.
    """
    offset = F.col("kafka_offset")
    bitmap = F.col("present")
    bit_index = offset.bitwiseAND(_OFFSETS_PER_BLOCK - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
    )
    blocks = messages.groupBy(
        *_PARTITION_KEYS, (offset - bit_index).alias("block_start")
    ).agg(F.bit_or(bit_mask).alias("present"))

    def get_boundary_offsets(neighbour_mask: Column) -> Column:
        boundary_mask = bitmap.bitwiseAND(F.bitwise_not(neighbour_mask))
        all_bits = F.sequence(F.lit(0), F.lit(_OFFSETS_PER_BLOCK - 1))
        set_bits = F.filter(all_bits, lambda pos: F.getbit(boundary_mask, pos) == 1)
        return F.transform(set_bits, lambda pos: F.col("block_start") + pos)

    range_starts = get_boundary_offsets(F.shiftleft(bitmap, 1)).alias("first")
    range_ends = get_boundary_offsets(F.shiftrightunsigned(bitmap, 1)).alias("last")
    return blocks.select(
        *_PARTITION_KEYS, F.inline(F.arrays_zip(range_starts, range_ends))
    )
