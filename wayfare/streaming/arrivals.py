"""Structured Streaming versions of the arrival jobs.

Raw files landing in a folder are read as a stream with the declared raw
schema. Each job keeps its progress (and any state) in a checkpoint folder,
so a stopped query restarts where it left off:

- cleaning and publishing append to file sinks, whose commit log makes the
  output exactly-once across restarts;
- de-duplication keeps the rows already passed in the state store;
- running trend counts keep their totals in the state store and rewrite a
  small count table after every micro-batch;
- daily counts close each day once the event-time watermark passes it, and
  drop rows arriving later than the allowed lateness.

Lookups are static DataFrames joined to each micro-batch; dimensions are
broadcast behind the same size check as the batch jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfare import schemas
from wayfare.operators.cleaning import clean_arrivals
from wayfare.operators.enrich import build_documents, fetch_baseline
from wayfare.operators.star import Star
from wayfare.sources.tables import Sources

# Columns passed on by the de-duplicating stream.
DEDUPE_OUTPUT = [
    "cicid",
    "i94yr",
    "i94mon",
    "i94res",
    "arrdate",
    "depdate",
    "i94bir",
    "gender",
    "i94visa",
    "i94mode",
    "airline",
    "dtadfile",
    "admnum",
]

# Running trend counts kept by the streaming dashboard: trend -> column.
STREAM_TRENDS = {"gender": "gender", "purpose": "visa", "weekday": "day", "airline": "airline"}


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job writes its output and keeps its checkpoint."""

    output: str
    checkpoint: str


def raw_arrival_stream(
    spark: SparkSession,
    landing: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw arrival files under ``landing`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.RAW_ARRIVALS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_stream(writer, once: bool) -> StreamingQuery:
    """Start a stream; ``once`` works off what has landed and stops."""
    q = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def clean_stream(raw: DataFrame, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Append cleaned arrivals to a Parquet fact folder, exactly once."""
    w = (
        clean_arrivals(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
    )
    return run_stream(w, once)


def document_stream(raw: DataFrame, lookups: Sources, match: str = "rtrim") -> DataFrame:
    """Cleaned, labelled and flagged documents for every raw row of a stream."""
    star = Star.from_sources(lookups, clean_arrivals(raw), match)
    baseline = fetch_baseline(star.happiness_dim)
    return build_documents(star.result(with_scores=True), baseline)


def publish_stream(raw: DataFrame, lookups: Sources, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Publish documents as JSON lines as arrivals stream in, exactly once."""
    w = (
        document_stream(raw, lookups)
        .writeStream.format("json")
        .outputMode("append")
        .option("ignoreNullFields", "false")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
    )
    return run_stream(w, once)


def trend_count_stream(docs: DataFrame) -> DataFrame:
    """Running (trend, bucket, n) counts over a document stream."""
    pairs = F.array(
        *[
            F.struct(F.lit(t).alias("trend"), F.col(c).cast("string").alias("bucket"))
            for t, c in STREAM_TRENDS.items()
        ]
    )
    return (
        docs.select(F.explode(pairs).alias("p"))
        .groupBy("p.trend", "p.bucket")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def replace_small_table(batch: DataFrame, out: str) -> None:
    """Replace the table under ``out`` by one file, while the batch is still worked out by as many tasks as it has partitions."""
    batch.repartition(1).write.mode("overwrite").parquet(out)


def trend_counts_stream(raw: DataFrame, lookups: Sources, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Keep the stored count table equal to the running totals.

    Totals live in the state store (restored from the checkpoint after a
    restart); after each micro-batch the complete, small count table replaces
    the stored one, so a replayed batch writes the same table again.
    """
    counts = trend_count_stream(document_stream(raw, lookups))
    w = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(lambda batch, _batch_id: replace_small_table(batch, paths.output))
    )
    return run_stream(w, once)


def dedupe_stream(raw: DataFrame, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Pass each distinct raw row once; rows already passed are kept in state."""
    w = (
        raw.dropDuplicates()
        .select(*DEDUPE_OUTPUT)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
    )
    return run_stream(w, once)


def daily_count_stream(raw: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Arrivals per arrival day, each day final once the watermark passes it.

    The watermark trails the latest arrival day seen by ``lateness``. A day is
    emitted, once, when the watermark passes its end. Spark drops a row as
    late when its day ended before the watermark of the previous micro-batch;
    a row for a still-open day is always counted.
    """
    # Event time is UTC midnight of the arrival day, and the day label comes
    # back from the window start in days since the epoch, so neither depends
    # on the session time zone.
    ts = F.timestamp_seconds(F.unix_date("arrival_date").cast("long") * 86400)
    fact = clean_arrivals(raw).select(ts.alias("ts"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return (
        fact.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(day.alias("day"), "n")
    )


def daily_counts_stream(raw: DataFrame, paths: StreamPaths, lateness: str = "7 days", once: bool = True) -> StreamingQuery:
    """Append finalized daily counts to a Parquet folder."""
    w = (
        daily_count_stream(raw, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
    )
    return run_stream(w, once)


def read_stream_output(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read what a file sink committed (uncommitted files are ignored)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
