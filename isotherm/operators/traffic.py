"""Message log audits: volume, rejections, missing messages and top senders.

`messages` has the columns `partition_no`, `offset_no`, `sent_at` and the binary `payload`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
    when,
)

from isotherm.functions.numbers import is_finite
from isotherm.functions.payloads import unescape_slashes
from isotherm.functions.times import utc_date
from isotherm.operators.decoding import REJECTION_REASONS, decode, with_rejection_reason
from isotherm.operators.keyed import lookup_join
from isotherm.operators.ordering import with_lags
from isotherm.operators.sketches import find_heavy_hitters
from isotherm.runtime.workspace import materialize
from isotherm.schema import READING_KEY


def outcomes_by_day(messages: DataFrame) -> DataFrame:
    """Count messages, payload bytes and rejections by reason, per day and log partition."""
    return (
        with_rejection_reason(messages)
        .groupBy(utc_date("sent_at").alias("sent_date"), "partition_no")
        .agg(
            count("*").alias("n_messages"),
            coalesce(F.sum(length("payload")), lit(0)).alias("payload_bytes"),
            *(
                count_if(col("reason") == reason).alias(f"n_{reason}")
                for reason in REJECTION_REASONS
            ),
            count_if(isnull("reason")).alias("n_accepted"),
        )
    )


def slash_repairs_by_day(messages: DataFrame) -> DataFrame:
    """Count, per day, the payloads and slashes the scorer unescapes, and the messages accepted before and after."""
    raw_payload = col("payload").cast("string")
    is_accepted = isnull("reason")
    slash_count = coalesce(
        octet_length(raw_payload) - octet_length(unescape_slashes(raw_payload)), lit(0)
    )
    before_repair = with_rejection_reason(messages).select(
        "sent_at",
        "payload",
        slash_count.alias("slashes"),
        is_accepted.alias("was_accepted"),
    )
    return (
        with_rejection_reason(before_repair, repair_slashes=True)
        .groupBy(utc_date("sent_at").alias("sent_date"))
        .agg(
            count("*").alias("n_messages"),
            count_if(col("slashes") > 0).alias("n_repaired"),
            F.sum("slashes").alias("n_slashes"),
            count_if("was_accepted").alias("n_accepted_before"),
            count_if(is_accepted).alias("n_accepted_after"),
            count_if(col("was_accepted") != is_accepted).alias("n_outcome_changed"),
        )
    )


def _present_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return disjoint ranges, `first` to `last`, that cover exactly the offsets present in each log partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Nearly all bitmaps are full and yield a single
    range; the rest yield one range per offset.
    """
    offset = col("offset_no")
    base = col("base")
    bits = col("bits")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )
    bitmaps = messages.groupBy(
        "partition_no", offset.bitwiseAND(~63).alias("base")
    ).agg(bit_or(bit_mask).alias("bits"))

    def build_range(first_bit: Column | int, last_bit: Column | int) -> Column:
        return struct(
            (base + first_bit).alias("first"), (base + last_bit).alias("last")
        )

    set_bits = F.filter(sequence(lit(0), lit(63)), lambda n: bit_get(bits, n) == 1)
    ranges = when(bits == ~0, array(build_range(0, 63))).otherwise(
        transform(set_bits, lambda n: build_range(n, n))
    )
    return bitmaps.select("partition_no", inline(ranges))


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges within each log partition, with the time the partition resumed."""
    ranges = with_lags(
        materialize(_present_offset_ranges(messages)), ["partition_no"], "first", "last"
    )
    first_lost = col("first_lost")
    resume_offset = col("offset_no")
    gaps = ranges.select(
        "partition_no",
        (col("previous_1") + 1).alias("first_lost"),
        col("first").alias("offset_no"),
    ).filter(first_lost < resume_offset)
    after_gap = lookup_join(messages, gaps, ["partition_no", "offset_no"])
    return after_gap.groupBy(
        "partition_no",
        "first_lost",
        (resume_offset - 1).alias("last_lost"),
        (resume_offset - first_lost).alias("n_lost"),
    ).agg(F.min("sent_at").alias("resumed_at"))


def find_heavy_hitter_devices(
    messages: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return the devices that send at least `min_share` of all messages with a device ID."""
    # The sketch compares bit patterns, so add zero to normalize -0.0 to 0.0.
    devices = (
        decode(messages)
        .filter(is_finite("device_id"))
        .select((col("device_id") + 0.0).alias("device_id"))
    )
    return find_heavy_hitters(devices, "device_id", min_share)


def find_replay_mismatches(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the measurements whose counts differ between the replayed readings and the message log."""
    file_keys = readings.select(*READING_KEY, lit(True).alias("from_file"))
    topic_keys = decode(messages).select(*READING_KEY, lit(False).alias("from_file"))
    counts = (
        file_keys.unionByName(topic_keys)
        .filter(is_finite(*READING_KEY))
        .groupBy(*READING_KEY)
        .agg(
            count_if("from_file").alias("n_in_files"),
            count_if(~col("from_file")).alias("n_in_topic"),
        )
    )
    n_in_files = col("n_in_files")
    n_in_topic = col("n_in_topic")
    status = (
        when(n_in_topic < n_in_files, "missing")
        .when(n_in_files == 0, "foreign")
        .otherwise("repeated")
    )
    return counts.filter(n_in_files != n_in_topic).withColumn("status", status)
