"""Sessionization and request/reply matching for flows between two hosts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.commands import command
from millrace.functions.numbers import total
from millrace.functions.times import MINUTE, SECOND, micros_between, time_bucket_index
from millrace.plans.flows.records import (
    HOST_PAIR_COLUMNS,
    protocol,
    stream_spool,
    with_parsed_timestamps,
)
from millrace.sources.files import read_files, get_table_path
from millrace.streaming.distinct import deduplicate_stream
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_files, write_to_table
from millrace.streaming.tables import MergeTable

SESSION_GAP = 5 * MINUTE
PARTIAL_SESSION_SCHEMA = """
    ip_src string, ip_dst string, slot bigint, first_start timestamp, last_start timestamp,
    records bigint, packets bigint, bytes bigint"""

REPLY_TIMEOUT = 5 * SECOND
CONNECTION_KEYS = ["client", "client_port", "server", "server_port", "ip_proto"]
MATCH_SCHEMA = "request_id bigint, reply_id bigint, delay_us bigint"


def to_partial_sessions(records: DataFrame) -> DataFrame:
    """Convert each flow to a partial session in its five-minute bucket, which is too short to contain a session gap."""
    return with_parsed_timestamps(
        records.dropna(subset=HOST_PAIR_COLUMNS), "start"
    ).select(
        *HOST_PAIR_COLUMNS,
        time_bucket_index("start", SESSION_GAP).alias("slot"),
        F.col("start").alias("first_start"),
        F.col("start").alias("last_start"),
        F.lit(1).alias("records"),
        "packets",
        "bytes",
    )


def _merge_partial_sessions(pieces: DataFrame, by: str = "slot") -> DataFrame:
    return pieces.groupBy(*HOST_PAIR_COLUMNS, by).agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        *(total(name).alias(name) for name in ("records", "packets", "bytes")),
    )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions at most five minutes apart. Even a hot host pair has only one row per time bucket."""
    window = Window.partitionBy(*HOST_PAIR_COLUMNS).orderBy("slot")
    gap = micros_between(F.lag("last_start").over(window), "first_start")
    flagged = partial_sessions.withColumn("after_pause", gap > SESSION_GAP)
    return _merge_partial_sessions(
        flagged.withColumn("session", F.count_if("after_pause").over(window)), "session"
    ).drop("session")


def _partial_session_table(spark: SparkSession, output: str) -> MergeTable:
    return MergeTable(spark, output, PARTIAL_SESSION_SCHEMA, _merge_partial_sessions)


@command
def start_flow_sessions(
    spark: SparkSession,
    spool: str,
    output: str,
    checkpoint: str,
    *,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Start sessionizing flows by host pair. A session ends after more than five minutes of inactivity.

    Spark's session windows require a watermark or complete output mode, and process each pair in a single task. This
    job instead stores its state as a table of five-minute partial sessions, so a hot pair is spread across tasks and
    an arbitrarily late flow can still merge two sessions.
    """
    partial_sessions = to_partial_sessions(stream_spool(spark, spool, batch_size))
    return write_to_table(
        partial_sessions,
        _partial_session_table(spark, output),
        Run("flow_sessions", checkpoint, trigger),
        "update",
    )


@command
def read_flow_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read all sessions recorded so far, including open ones."""
    return merge_sessions(_partial_session_table(spark, output).read())


@command
def flow_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the flows of each directed host pair into sessions."""
    return read_flow_sessions(
        spark,
        drain(start_flow_sessions, spark, get_table_path(data_dir, "flow_records")),
    )


def label_requests_and_replies(records: DataFrame) -> DataFrame:
    """Label each flow as a request or reply and derive its `CONNECTION_KEYS`. The client has the higher port."""
    valid_records = records.dropna(subset=[*HOST_PAIR_COLUMNS, "ip_proto"]).where(
        F.col("port_src") != F.col("port_dst")
    )
    is_request = F.col("port_src") > F.col("port_dst")
    return with_parsed_timestamps(valid_records, "start").select(
        "record_id",
        is_request.alias("is_request"),
        F.when(is_request, F.col("ip_src")).otherwise(F.col("ip_dst")).alias("client"),
        F.greatest("port_src", "port_dst").alias("client_port"),
        F.when(is_request, F.col("ip_dst")).otherwise(F.col("ip_src")).alias("server"),
        F.least("port_src", "port_dst").alias("server_port"),
        protocol(),
        "start",
        time_bucket_index("start", REPLY_TIMEOUT).alias("slot"),
    )


def match_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each request to every reply on the same connection that starts 0 to 5 seconds after it.

    The time bucket is part of the join key, so a request is compared only with replies in its own bucket and the next.
    """
    candidate_replies = replies.select(
        *CONNECTION_KEYS,
        F.explode(F.array("slot", F.col("slot") - 1)).alias("slot"),
        F.col("record_id").alias("reply_id"),
        F.col("start").alias("replied"),
    )
    delay = micros_between("start", "replied")
    key_conditions = [
        F.col(f"request.{name}") == F.col(f"answer.{name}")
        for name in (*CONNECTION_KEYS, "slot")
    ]
    joined = requests.alias("request").join(
        candidate_replies.alias("answer"),
        [*key_conditions, delay.between(0, REPLY_TIMEOUT)],
    )
    return joined.select(
        F.col("record_id").alias("request_id"), "reply_id", delay.alias("delay_us")
    )


@command
def start_reply_matching(
    spark: SparkSession,
    spool: str,
    output: str,
    checkpoint: str,
    *,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Start matching requests to their replies, regardless of arrival order or lateness.

    A stream-stream outer join would require a watermark, which drops late flows and withholds the most recent
    unmatched requests. This job instead uses an inner join and also writes every request as a separate row, so
    unmatched requests can be identified at read time.
    """
    flows = label_requests_and_replies(stream_spool(spark, spool, batch_size))
    requests = flows.where("is_request")
    replies = flows.where("NOT is_request")
    matches = match_replies(
        *(deduplicate_stream(stream, ["record_id"]) for stream in (requests, replies))
    )
    rows = matches.unionByName(
        requests.selectExpr("record_id AS request_id"), allowMissingColumns=True
    )
    return write_to_files(rows, output, Run("reply_matching", checkpoint, trigger))


@command
def read_reply_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the current matches. Unmatched requests have a null reply."""
    rows = read_files(spark, output, MATCH_SCHEMA)
    matched = rows.where(F.isnotnull("reply_id"))
    return matched.union(
        rows.where(F.isnull("reply_id"))
        .distinct()
        .join(matched, "request_id", "left_anti")
    )


@command
def flow_reply_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request flow to its replies, keeping unmatched requests."""
    return read_reply_matches(
        spark,
        drain(start_reply_matching, spark, get_table_path(data_dir, "flow_records")),
    )
