"""Service classification and anomaly scoring models for network flows."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas, storage
from millrace.commands import command
from millrace.functions.numbers import floor_div, coalesce_zero, total
from millrace.functions.text import literal_map
from millrace.functions.times import micros_between, parse_flow_time
from millrace.operators.lookups import Lookup
from millrace.operators.nested import with_evaluated
from millrace.operators.training import feature_vector, repartition_deterministically
from millrace.plans.flows.records import (
    FLOW_TOPIC,
    HOST_PAIR_COLUMNS,
    decoded_flows,
    deduplicate_records,
    protocol,
)
from millrace.sources.files import read_files, read_table, get_table_path
from millrace.sources.topics import POSITION_COLUMNS, stream_topic
from millrace.streaming.listed_tables import SnapshotTable
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_files

# Exporters report a protocol either by name or by its assigned number.
PROTOCOL_NUMBERS = {"icmp": 1, "1": 1, "tcp": 6, "6": 6, "udp": 17, "17": 17}
MAX_WELL_KNOWN_PORT = 1023
FEATURE_INPUT_COLUMNS = (
    "ip_proto",
    "tcp_flags",
    "packets",
    "bytes",
    "timestamp_start",
    "timestamp_end",
)
FEATURE_COLUMNS = ("flags", "length", "packet_size", "duration")
UNKNOWN = -1

# Every fifth record is held out of training to evaluate the classifier.
HOLDOUT_MODULUS = 5

TRAFFIC_BASELINE_SCHEMA = (
    "protocol int, service int, records bigint, histogram map<int, bigint>"
)
ANOMALY_SCORE_SCHEMA = """
    msg_partition bigint, msg_offset bigint, ip_src string, ip_dst string, port_dst bigint,
    score double, reason string"""
# Additive smoothing: each histogram gets a pseudocount of one, divided across this many bins.
SMOOTHING_BINS = 32


def with_flow_features(flows: DataFrame) -> DataFrame:
    """Replace `FEATURE_INPUT_COLUMNS` with ``protocol`` and `FEATURE_COLUMNS` (small integers, `UNKNOWN` if invalid).

    Sizes and durations are binned logarithmically, which bounds the number of distinct feature vectors.
    """

    def log_bin(value: Column, bins_per_doubling: int) -> Column:
        return F.when(value >= 0, F.floor(F.log2(value + 1.0) * bins_per_doubling))

    duration_us = micros_between(
        parse_flow_time(F.col("timestamp_start")),
        parse_flow_time(F.col("timestamp_end")),
    )
    features = {
        "protocol": F.try_element_at(literal_map(PROTOCOL_NUMBERS), protocol()),
        "flags": F.when(F.col("tcp_flags").between(0, 255), F.col("tcp_flags")),
        "length": log_bin(F.col("packets"), 2),
        "packet_size": log_bin(F.try_divide("bytes", "packets"), 6),
        "duration": log_bin(F.col("_micros") / 1000, 1),
    }
    filled_features = {
        name: F.coalesce(value.cast("int"), F.lit(UNKNOWN))
        for name, value in features.items()
    }
    return (
        with_evaluated(flows, "_micros", duration_us)
        .withColumns(filled_features)
        .drop("_micros", *FEATURE_INPUT_COLUMNS)
    )


def classify_services(records: DataFrame) -> DataFrame:
    """Predict the destination port of flows to well-known ports, using a decision tree on flow features only.

    The tree is trained on distinct feature vectors weighted by frequency, so every training record contributes while
    the training cost barely grows with the record count.
    """
    features = ["protocol", *FEATURE_COLUMNS]
    is_holdout = F.col("record_id") % HOLDOUT_MODULUS == 0
    service_flows = with_flow_features(
        records.where(F.col("port_dst").between(1, MAX_WELL_KNOWN_PORT))
    )
    flows = storage.stage(deduplicate_records(service_flows, "port_dst", *features))
    feature_counts, metrics = storage.stage_with_metrics(
        flows.where(~is_holdout).groupBy("port_dst", *features).count(),
        count=F.count("*"),
        ports=F.collect_set("port_dst"),
    )
    predicted_port = F.lit(None).cast("long")
    if metrics["count"]:
        ports = sorted(metrics["ports"])
        known_ports = F.lit(ports).cast("array<long>")
        label = (F.array_position(known_ports, F.col("port_dst")) - 1).cast("double")
        training_data = repartition_deterministically(
            feature_counts, ["port_dst", *features], metrics["count"]
        ).select(
            feature_vector(features),
            label.alias(
                "label",
                metadata={
                    "ml_attr": {"type": "nominal", "num_vals": max(2, len(ports))}
                },
            ),
            "count",
        )
        classifier = DecisionTreeClassifier(
            weightCol="count", maxDepth=10, maxBins=128, seed=7
        )
        model = (
            classifier.setRawPredictionCol("").setProbabilityCol("").fit(training_data)
        )
        flows = model.transform(flows.select("*", feature_vector(features)))
        predicted_port = F.get(known_ports, F.col("prediction").cast("int"))
    return flows.select(
        "record_id",
        "port_dst",
        is_holdout.alias("held_out"),
        predicted_port.alias("predicted_port"),
    )


@command
def flow_service_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flow's service from its features, without using ports or addresses."""
    return classify_services(read_table(spark, data_dir, "flow_records"))


def _with_service(flows: DataFrame) -> DataFrame:
    """Add features and ``service``: the well-known destination port, its negated source port for replies, or 0."""
    dst_port = F.col("port_dst")
    src_port = F.col("port_src")
    service = F.when(dst_port.between(1, MAX_WELL_KNOWN_PORT), dst_port).when(
        src_port.between(1, MAX_WELL_KNOWN_PORT), -src_port
    )
    return with_flow_features(flows).withColumn(
        "service", coalesce_zero(service).cast("int")
    )


def _bin_key(trait: str) -> Column:
    """Return a bin key that is unique across features, so one map can hold all feature histograms."""
    return F.col(trait) * len(FEATURE_COLUMNS) + FEATURE_COLUMNS.index(trait)


def fit_traffic_baseline(records: DataFrame) -> DataFrame:
    """Compute the record count and feature histograms per protocol and service."""
    flows = deduplicate_records(
        _with_service(records), "protocol", "service", *FEATURE_COLUMNS
    )
    bins = flows.select(
        "protocol",
        "service",
        F.explode(F.array(*map(_bin_key, FEATURE_COLUMNS))).alias("bin"),
    )
    return (
        bins.groupBy("protocol", "service", "bin")
        .count()
        .groupBy("protocol", "service")
        .agg(
            floor_div(F.sum("count"), len(FEATURE_COLUMNS)).alias("records"),
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "histogram"
            ),
        )
    )


def score_anomalies(messages: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score each flow in a batch or stream by negative log-likelihood in bits; one more bit means half as likely.

    The score sums one term for the service and one for each feature given the service, as in histogram-based
    outlier scores (Goldstein and Dengel, 2012). ``reason`` names the largest term.
    """
    model = Lookup.of(baseline)
    total_records = model.table.agg(total("records")).first()[0]
    flows = _with_service(
        decoded_flows(
            messages, *HOST_PAIR_COLUMNS, "port_src", "port_dst", *FEATURE_INPUT_COLUMNS
        )
    )

    def neg_log_likelihood(count: Column, total_count: Column) -> Column:
        return F.log2(
            (coalesce_zero(total_count) + 1)
            / (coalesce_zero(count) + 1 / SMOOTHING_BINS)
        )

    terms = {
        feature: neg_log_likelihood(
            F.try_element_at("histogram", _bin_key(feature)), F.col("records")
        )
        for feature in FEATURE_COLUMNS
    }
    terms["service"] = neg_log_likelihood(F.col("records"), F.lit(total_records))
    passthrough_columns = [*POSITION_COLUMNS, *HOST_PAIR_COLUMNS, "port_dst"]
    scored = model.attach(flows, ["protocol", "service"], POSITION_COLUMNS).select(
        *passthrough_columns, *(term.alias(name) for name, term in terms.items())
    )
    max_term = F.greatest(
        *(
            F.struct(F.col(name).alias("bits"), F.lit(name).alias("name"))
            for name in terms
        )
    )
    return scored.select(
        *passthrough_columns,
        sum(map(F.col, terms)).alias("score"),
        max_term["name"].alias("reason"),
    )


@command
def train_anomaly_model(spark: SparkSession, records: str, model: str) -> None:
    """Fit a traffic baseline on a Parquet table of flow records, overwriting the model in the given folder."""
    baseline = fit_traffic_baseline(read_files(spark, records, schemas.FLOW_RECORDS))
    SnapshotTable(spark, model, TRAFFIC_BASELINE_SCHEMA).write(baseline)


@command
def start_anomaly_scoring(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = FLOW_TOPIC,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append an anomaly score for each streamed flow to a Parquet table. A restart picks up a retrained model."""
    messages = stream_topic(spark, source, topic, batch_size=batch_size)
    scores = score_anomalies(
        messages, SnapshotTable(spark, model, TRAFFIC_BASELINE_SCHEMA).read()
    )
    return write_to_files(scores, output, Run("anomaly_scoring", checkpoint, trigger))


@command
def flow_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each flow on the topic, using the stored flow records as the baseline."""
    model = storage.create_work_folder(spark, "anomaly-model")
    train_anomaly_model(spark, get_table_path(data_dir, "flow_records"), model)
    output = drain(
        start_anomaly_scoring,
        spark,
        get_table_path(data_dir, "flow_messages"),
        model,
        topic=None,
    )
    return read_files(spark, output, ANOMALY_SCORE_SCHEMA)
