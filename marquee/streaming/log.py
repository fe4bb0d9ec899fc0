"""Exactly-once copies of the message log: deduplicated and archived streams.

Both remember the positions they hold as intervals, so what is kept between
micro-batches grows with the gaps in the log and not with its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import parsing
from marquee.operators.latest import batch_order
from marquee.schemas import ARCHIVED_MESSAGES, DECODED_MESSAGES, DISTINCT_MESSAGES
from marquee.sources.changes import ChangeTable
from marquee.streaming.ingest import decode_batch
from marquee.streaming.positions import SeenPositions
from marquee.streaming.runner import EVERY_SECOND, skip_empty, start_batches

ARCHIVE_FOLDERS = ("arrival_date", "arrival_hour")
#: At most as many tasks write the messages of one hour in a micro-batch.
FILES_PER_HOUR = 16


def start_distinct_log(messages: DataFrame, path: str, checkpoint: str, trigger=EVERY_SECOND) -> StreamingQuery:
    """Write the message log without copies of a position to the change table at ``path``.

    Positions already written are remembered as intervals in ``<path>-seen``.
    """
    spark = messages.sparkSession
    table = ChangeTable(spark, path, DISTINCT_MESSAGES).ensure()
    seen = SeenPositions(spark, f"{path}-seen")

    def process(batch: DataFrame, batch_id: int) -> None:
        with seen.unseen(batch, batch_id) as fresh:
            table.upsert(fresh, order=batch_order(batch_id))

    return start_batches(messages, skip_empty(process), checkpoint, trigger, "append")


def ensure_archive(spark: SparkSession, path: str) -> None:
    """Create an empty archive where there is none yet."""
    spark.createDataFrame([], ARCHIVED_MESSAGES).write.mode("append").partitionBy(*ARCHIVE_FOLDERS).parquet(path)


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Decoded messages with their UTC arrival date and hour, whatever the session's time zone."""
    seconds = F.unix_seconds("arrival")
    return decoded.select(*DECODED_MESSAGES.fieldNames(),
                          F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).alias("arrival_date"),
                          F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int").alias("arrival_hour"))


def start_archive(messages: DataFrame, path: str, checkpoint: str, quarantine: str | None = None,
                  trigger=EVERY_SECOND) -> StreamingQuery:
    """Land decoded messages in ``path``, in folders by arrival date and hour.

    Positions already landed are remembered as intervals in ``<path>-seen``.
    Undecodable messages go to the table at ``quarantine``. Read the archive with
    :func:`archived`, as a repeated micro-batch lands its messages again.
    """
    spark = messages.sparkSession
    ensure_archive(spark, path)
    seen = SeenPositions(spark, f"{path}-seen")

    def process(batch: DataFrame, batch_id: int) -> None:
        with seen.unseen(batch, batch_id) as fresh:
            rows = archive_rows(decode_batch(parsing.classify_messages(fresh), quarantine, batch_id))
            rows.repartition(*ARCHIVE_FOLDERS, F.pmod("offset", F.lit(FILES_PER_HOUR))).write.mode("append").partitionBy(
                *ARCHIVE_FOLDERS).parquet(path)

    return start_batches(messages, skip_empty(process), checkpoint, trigger, "append")


def archived(spark: SparkSession, path: str) -> DataFrame:
    """The archived messages, each position once. A filter on date or hour reads only their folders."""
    rows = spark.read.schema(ARCHIVED_MESSAGES).parquet(path)
    return rows.dropDuplicates([*ARCHIVE_FOLDERS, "topic", "partition", "offset"])
