"""Stream-stream join of media rows to their core rows during a harvest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from specimill.functions.sql import with_columns
from specimill.functions.text import is_filled
from specimill.runtime.workspace import materialize

_MEDIA_COLUMNS = ("coreid", "media_identifier", "media_harvested_at")


def attach_media(
    core_stream: DataFrame,
    media_stream: DataFrame,
    log_path: str,
    within_minutes: int = 60,
) -> DataStreamWriter:
    """Log every incoming media row and every matched pair of core and media rows.

    Rows match if they share an id and were harvested at most ``within_minutes`` apart. Late rows
    must not be dropped, so there is no watermark. The join key includes a time bucket, which
    distributes the state of a skewed placeholder id and avoids comparing rows far apart in time.
    """
    tolerance = f"INTERVAL {within_minutes} MINUTES"

    def time_bucket_expr(timestamp: str) -> str:
        return f"bigint({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV {2 * 60 * within_minutes}"

    core_df = core_stream.filter(is_filled("id")).selectExpr(
        "id AS coreid",
        "dataset_key",
        "harvested_at AS core_harvested_at",
        f"{time_bucket_expr('harvested_at')} AS slot",
    )
    media_df = with_columns(
        media_stream.filter(is_filled("coreid")), media_harvested_at="harvested_at"
    )
    media_df = media_df.select(*_MEDIA_COLUMNS)
    earliest = f"(media_harvested_at - {tolerance})"
    latest = f"(media_harvested_at + {tolerance})"
    matched_df = (
        with_columns(
            media_df,
            slot=f"explode(sequence({time_bucket_expr(earliest)}, {time_bucket_expr(latest)}))",
        )
        .join(core_df, ["coreid", "slot"])
        .filter(f"core_harvested_at >= {earliest} AND core_harvested_at <= {latest}")
        .drop("slot")
    )
    log_df = matched_df.unionByName(media_df, allowMissingColumns=True)
    return log_df.writeStream.format("parquet").option("path", log_path)


def read_attachments(spark: SparkSession, log_path: str) -> DataFrame:
    """Return the pairs matched so far, plus unmatched media rows with null core columns."""
    log_df = spark.read.parquet(log_path)
    matched_df = log_df.filter("core_harvested_at IS NOT NULL")
    matched_keys = materialize(
        matched_df.select("coreid", "media_harvested_at").distinct()
    )
    unmatched_df = log_df.filter("core_harvested_at IS NULL").join(
        matched_keys, matched_keys.columns, "left_anti"
    )
    return matched_df.unionByName(unmatched_df)
