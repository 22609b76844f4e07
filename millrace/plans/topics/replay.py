"""Repair and republish quarantined and dead-letter messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import schemas, storage
from millrace.commands import command
from millrace.functions.text import ascii_lower, literal_map, decode_utf8
from millrace.functions.times import parse_flow_time
from millrace.operators.avro_payloads import inspect_avro
from millrace.operators.json_payloads import with_members
from millrace.operators.nested import with_evaluated
from millrace.plans.flows.records import FLOW_AVRO_SCHEMA
from millrace.plans.invoices.payloads import ITEMS, decode_invoices
from millrace.plans.invoices.quality import (
    start_invoice_validation,
    validate_invoices,
    verdict_tables,
)
from millrace.plans.persons.transport import PERSON_AVRO_SCHEMA
from millrace.plans.topics.dead_letters import DEAD_LETTER_SCHEMA, start_dead_letters
from millrace.schemas import BINARY, STRING
from millrace.sources.files import read_files, get_table_path
from millrace.sources.topics import POSITION_COLUMNS, read_topic
from millrace.streaming.runs import drain
from millrace.streaming.sinks import publish
from millrace.streaming.tables import AppendTable

# The original rejected message plus its repaired payload, which is null if it couldn't be replayed.
REPAIR_RESULT_SCHEMA = StructType(
    [*schemas.record(source=STRING, reason=STRING, repaired=BINARY), *schemas.MESSAGES]
)
ORIGIN_COLUMNS = ["source", "topic", *POSITION_COLUMNS]
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d\.\d{3})\z"


def _repair_invoice_field(member: Column) -> Column:
    """Match a JSON field name's case to the schema, if unambiguous, and convert an ISO CreatedTime to epoch millis."""
    lower_name = ascii_lower(member["name"])
    is_unique = (
        F.size(F.filter("members.name", lambda name: ascii_lower(name) == lower_name))
        == 1
    )
    canonical_name = F.when(
        is_unique,
        literal_map({name.lower(): name for name in schemas.INVOICE.names})[lower_name],
    )
    text = F.get_json_object(member.value, "$")
    timestamp = parse_flow_time(
        F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, r"$1 $2\000")
    )
    is_iso_time = (
        F.coalesce(canonical_name, member["name"]) == "CreatedTime"
    ) & text.rlike(_ISO_TIMESTAMP_PATTERN)
    value = F.coalesce(
        F.when(is_iso_time, F.unix_millis(timestamp).cast("string")), member.value
    )
    return F.concat(
        F.coalesce(F.concat(F.lit('"'), canonical_name, F.lit('"')), member.key),
        F.lit(":"),
        value,
    )


def repair_invoices(quarantined_df: DataFrame) -> DataFrame:
    """Fix only field name casing and ISO timestamps in quarantined invoices, returning `REPAIR_RESULT_SCHEMA` rows."""
    payload_text = F.when(
        ~F.col("reason").isin("no_payload", "unreadable"),
        decode_utf8(F.col("msg_value")),
    )
    repaired_json = F.concat(
        F.lit("{"),
        F.array_join(F.transform("members", _repair_invoice_field), ","),
        F.lit("}"),
    )
    original_df = with_members(
        quarantined_df.withColumns(
            {"fault": F.col("reason"), "sent": F.col("msg_value")}
        ),
        payload_text,
    )
    validated_df = validate_invoices(
        with_evaluated(original_df, "msg_value", repaired_json.cast("binary"))
    )
    result_columns = {
        "source": F.lit("invoice"),
        "repaired": F.when(F.isnull("reason"), F.col("msg_value")),
    }
    return validated_df.withColumns(
        result_columns | {"reason": F.col("fault"), "msg_value": F.col("sent")}
    ).select(*REPAIR_RESULT_SCHEMA.names)


def repair_datums(dead_letters_df: DataFrame, schema: str) -> DataFrame:
    """Strip any trailing bytes after each dead letter's Avro datum, returning `REPAIR_RESULT_SCHEMA` rows."""
    trimmed_payload = F.substring(
        "msg_value", 1, F.length("msg_value") - F.col("extra_bytes")
    )
    validated_df = inspect_avro(
        dead_letters_df.withColumn("repaired", trimmed_payload).drop("extra_bytes"),
        schema,
        "repaired",
    )
    return validated_df.withColumn(
        "repaired", F.when(F.col("extra_bytes") == 0, F.col("repaired"))
    ).select(*REPAIR_RESULT_SCHEMA.names)


@command
def replay_repairable(
    spark: SparkSession,
    validated: str,
    dead_letters: str,
    destination: str,
    output: str,
) -> None:
    """Republish repairable quarantined invoices and dead letters with their original topic and key.

    `validated` and `dead_letters` are the outputs of the jobs that rejected them. After publishing, every message is
    recorded in `output`, repaired or not, so reruns skip it. Delivery is at-least-once: a failure between the two
    steps causes duplicates but never data loss.
    """
    results_table = AppendTable(spark, output, REPAIR_RESULT_SCHEMA)
    dead_letters_df = read_files(spark, dead_letters, DEAD_LETTER_SCHEMA)
    results_df = repair_invoices(verdict_tables(spark, validated)[1].read())
    for source, schema in (("flow", FLOW_AVRO_SCHEMA), ("person", PERSON_AVRO_SCHEMA)):
        results_df = results_df.union(
            repair_datums(dead_letters_df.where(F.col("source") == source), schema)
        )
    new_df = storage.stage(
        results_df.join(results_table.read(), ORIGIN_COLUMNS, "left_anti")
    )
    publish(
        new_df.where(F.isnotnull("repaired")).selectExpr(
            "topic", "msg_key AS key", "repaired AS value"
        ),
        destination,
    )
    results_table.write(new_df)


@command
def read_replay_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the result of every replay attempt, including the rejection reason and original payload."""
    return AppendTable(spark, output, REPAIR_RESULT_SCHEMA).read()


@command
def invoice_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined invoice and dead letter with its replay status and any republished message."""
    invoice_path, *avro_paths = (
        get_table_path(data_dir, f"{name}_messages")
        for name in ("invoice", "flow", "person")
    )
    work_dir = storage.create_work_folder(spark, "replay")
    validated_path = drain(start_invoice_validation, spark, invoice_path, topic=None)
    dead_letters_path = drain(
        start_dead_letters, spark, *avro_paths, flow_topic=None, person_topic=None
    )
    replay_repairable(
        spark,
        validated_path,
        dead_letters_path,
        f"{work_dir}/topics",
        f"{work_dir}/outcomes",
    )

    replayed_df = (
        read_topic(spark, f"published:{work_dir}/topics")
        .select("topic", "msg_key", "msg_value")
        .distinct()
    )
    replayed_df = decode_invoices(
        replayed_df.withColumn("sent", F.struct("*")),
        "InvoiceNumber",
        "CreatedTime",
        ITEMS,
    )
    join_key = F.struct("topic", "msg_key", F.col("repaired").alias("msg_value"))
    is_invoice = F.col("source") == "invoice"
    results_df = read_replay_outcomes(spark, f"{work_dir}/outcomes").select(
        "source", *POSITION_COLUMNS, "reason", join_key.alias("sent")
    )
    return results_df.join(replayed_df, "sent", "left").select(
        "source",
        *POSITION_COLUMNS,
        "reason",
        F.isnotnull("msg_value").alias("replayed"),
        "topic",
        F.hex("msg_key").alias("key_hex"),
        F.when(~is_invoice, F.hex("msg_value")).alias("value_hex"),
        *(
            F.when(is_invoice, F.col("invoice")[name]).alias(name)
            for name in ("InvoiceNumber", "CreatedTime")
        ),
        F.when(is_invoice, F.array_size(f"invoice.{ITEMS}")).alias("line_items"),
    )
