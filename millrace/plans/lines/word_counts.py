"""Running word counts, trending words and frequent words over a stream of text lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.commands import command
from millrace.functions.numbers import coalesce_zero
from millrace.functions.times import HOUR, time_bucket_index, time_bucket_start
from millrace.operators.ranking import top
from millrace.operators.words import count_by, tokenize
from millrace.sources.files import get_table_path
from millrace.sources.lines import stream_lines
from millrace.streaming.console import ALL_ROWS
from millrace.streaming.heavy_hitters import HeavyHitters
from millrace.streaming.listed_tables import SnapshotTable
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_console, write_to_table
from millrace.streaming.tables import MergeTable

WORD_COUNT_SCHEMA = "word string, count bigint"


def count_words(lines: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word``, including empty strings."""
    return count_by(tokenize(lines), "word")


@command
def start_word_count(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    *,
    output: str | None = None,
    rows: int = ALL_ROWS,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Count words from a text directory or socket and print the complete counts after each micro-batch.

    If ``output`` is set, overwrite the snapshot table at that path instead of printing.
    """
    counts = count_words(stream_lines(spark, source, batch_size=batch_size))
    run_config = Run("word_count", checkpoint, trigger)
    if output:
        return write_to_table(
            counts,
            SnapshotTable(spark, output, WORD_COUNT_SCHEMA),
            run_config,
            "complete",
        )
    return write_to_console(counts, run_config, "complete", rows)


@command
def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest word count snapshot."""
    return SnapshotTable(spark, output, WORD_COUNT_SCHEMA).read()


@command
def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available lines and return the count of each word."""
    return read_word_counts(
        spark, drain(start_word_count, spark, get_table_path(data_dir, "text_lines"))
    )


def extract_word_occurrences(lines: DataFrame) -> DataFrame:
    """Return one row per occurrence of a non-empty word, with the start of its hourly event-time window."""
    words = tokenize(
        lines.select(
            time_bucket_start("written_at", HOUR).alias("window_start"), "line_text"
        )
    )
    return words.where(F.col("word") != "").withColumn("uses", F.lit(1))


def hourly_uses(uses: DataFrame) -> DataFrame:
    return uses.groupBy("window_start", "word").agg(F.sum("uses").alias("uses"))


def rank_trending_words(hourly_counts: DataFrame, per_hour: int = 5) -> DataFrame:
    """Return the top words in each hour, ranked by count increase over the previous clock hour.

    The input has one row per word per hour, regardless of word frequency.
    """
    previous_hour = (
        Window.partitionBy("word")
        .orderBy(time_bucket_index("window_start", HOUR))
        .rangeBetween(-1, -1)
    )
    with_previous = hourly_counts.withColumn(
        "previous_uses", coalesce_zero(F.sum("uses").over(previous_hour))
    )
    increase = F.col("uses") - F.col("previous_uses")
    ranked = top(
        with_previous.where(increase > 0),
        ["window_start"],
        [increase.desc(), "word"],
        per_hour,
    )
    return ranked.select("window_start", "rank", "word", "uses", "previous_uses")


def _get_hourly_count_table(spark: SparkSession, output: str) -> MergeTable:
    return MergeTable(
        spark, output, "window_start timestamp, word string, uses bigint", hourly_uses
    )


@command
def start_word_trends(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Maintain hourly word counts; late-arriving lines update their event-time window."""
    uses = extract_word_occurrences(stream_lines(spark, source, batch_size=batch_size))
    return write_to_table(
        uses,
        _get_hourly_count_table(spark, output),
        Run("word_trends", checkpoint, trigger),
    )


@command
def read_word_trends(spark: SparkSession, output: str, per_hour: int = 5) -> DataFrame:
    """Read the words with the largest count increase in each hour processed so far."""
    return rank_trending_words(_get_hourly_count_table(spark, output).read(), per_hour)


@command
def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available lines and return the five words with the largest count increase in each hour."""
    return read_word_trends(
        spark, drain(start_word_trends, spark, get_table_path(data_dir, "text_lines"))
    )


def _get_word_sketch(spark: SparkSession, output: str) -> HeavyHitters:
    return HeavyHitters(spark, output, "word string")


@command
def start_frequent_words(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Track frequent words in a heavy-hitters sketch with 10,000 counters, regardless of vocabulary size."""
    words = tokenize(stream_lines(spark, source, batch_size=batch_size)).select(
        "word", F.lit(1).alias("weight")
    )
    return write_to_table(
        words,
        _get_word_sketch(spark, output),
        Run("frequent_words", checkpoint, trigger),
    )


@command
def read_frequent_words(
    spark: SparkSession, output: str, share: float = 0.001
) -> DataFrame:
    """Read the words whose relative frequency may be at least ``share``.

    Estimates undercount by at most 0.01% of the total word count.
    """
    return (
        _get_word_sketch(spark, output)
        .heaviest(share)
        .withColumnRenamed("total", "total_words")
    )


@command
def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available lines and estimate counts for words that may make up at least 0.1% of the total."""
    return read_frequent_words(
        spark,
        drain(start_frequent_words, spark, get_table_path(data_dir, "text_lines")),
    )
