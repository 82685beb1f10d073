"""Event-time helpers shared by the watermarked streams."""

from pyspark.sql import DataFrame, SparkSession

from orderbarn.sources.files import Folder

# The watermark starts at the Unix epoch and would drop older rows, so shift event times forward by the days from year 1 to 1970.
_EPOCH_OFFSET_MICROS = 719_163 * 86_400 * 10**6
# Sentinel timestamp later than any capture time.
MAX_EVENT_TIME = f"timestamp_micros({2**60})"


def to_event_time(timestamp: str) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + {_EPOCH_OFFSET_MICROS})"


def from_event_time(timestamp: str) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) - {_EPOCH_OFFSET_MICROS})"


def end_of_input_stream(
    spark: SparkSession, root: str, name: str, has_ended: bool
) -> DataFrame:
    """Return a stream that emits one sentinel row once the named job's input is marked as ended.

    The row's ``captured_at`` is ``MAX_EVENT_TIME``. A watermark advances only when rows arrive, so without the sentinel
    the final results would never be emitted.
    """
    marker_dir = Folder(spark, f"{root}/_streams/{name}_end")
    for marker, text in {
        "begun": "",
        **({"ended": "ended"} if has_ended else {}),
    }.items():
        if not marker_dir.has(marker):
            marker_dir.publish_text(marker, text)
    return spark.readStream.text(marker_dir.path).selectExpr(
        f"{MAX_EVENT_TIME} AS captured_at"
    )
