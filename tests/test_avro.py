"""Test the Avro kernels against known encodings and the Java Avro library bundled with Spark.

All records are synthetic, and the corrupt ones are intentionally truncated or malformed.
"""

import json

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.avro_schema import parse_flat_fields
from millrace.operators import avro_payloads
from millrace.operators.avro_payloads import decode_avro, encode_avro
from millrace.plans.flows import transport as flows
from millrace.plans.flows.records import decoded_flows
from millrace.plans.persons import transport as persons
from millrace.plans.persons.changes import person_changes
from millrace.plans.persons.transport import PERSON_AVRO_SCHEMA
from millrace.sources.topics import read_topic
from millrace.streaming.runs import drain
from tests.support.builders import (
    add_parquet_file,
    flow,
    encode_flow_datum,
    make_df,
    make_message_df,
    messages,
    add_row_numbers,
    encode_person_datum,
    encode_varint,
)
from tests.support.compare import assert_same_rows, collect_rows

# Field name -> (Avro type, Arrow type, Hypothesis strategy), covering every supported type.
FIELD_SPECS = {
    "flag": ("boolean", pa.bool_(), st.booleans()),
    "small": (
        ["null", "int"],
        pa.int32(),
        st.none() | st.integers(-(2**31), 2**31 - 1),
    ),
    "large": ("long", pa.int64(), st.integers(-(2**63), 2**63 - 1)),
    "text": (["string", "null"], pa.string(), st.none() | st.text(max_size=80)),
    "single": (
        "float",
        pa.float32(),
        st.floats(width=32, allow_nan=False, allow_infinity=False),
    ),
    "double": (
        ["double", "null"],
        pa.float64(),
        st.none() | st.floats(allow_nan=False, allow_infinity=False),
    ),
    "raw": ("bytes", pa.binary(), st.binary(max_size=80)),
}


def record_schema(**field_types) -> str:
    return json.dumps(
        {
            "type": "record",
            "name": "Test",
            "fields": [{"name": n, "type": t} for n, t in field_types.items()],
        }
    )


SCHEMA = record_schema(
    **{name: avro_type for name, (avro_type, _, _) in FIELD_SPECS.items()}
)
FIELDS = parse_flat_fields(SCHEMA)
ARROW_TYPE = pa.struct(
    {name: arrow_type for name, (_, arrow_type, _) in FIELD_SPECS.items()}
)
RECORDS = st.fixed_dictionaries(
    {name: strategy for name, (_, _, strategy) in FIELD_SPECS.items()}
)


def encode_with_java_avro(spark, record: dict) -> bytes:
    def get_avro_class(name: str):
        return getattr(spark._jvm, f"org.apache.avro.{name}")

    json_record = record | {"raw": record["raw"].decode("latin-1")}
    for field in FIELDS:
        if field.null_branch is not None and record[field.name] is not None:
            json_record[field.name] = {field.kind: record[field.name]}
    schema = get_avro_class("Schema$Parser")().parse(SCHEMA)
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    decoder = (
        get_avro_class("io.DecoderFactory")
        .get()
        .jsonDecoder(schema, json.dumps(json_record))
    )
    encoder = (
        get_avro_class("io.EncoderFactory").get().directBinaryEncoder(buffer, None)
    )
    generic_record = get_avro_class("generic.GenericDatumReader")(schema).read(
        None, decoder
    )
    get_avro_class("generic.GenericDatumWriter")(schema).write(generic_record, encoder)
    return bytes(buffer.toByteArray())


@pytest.mark.parametrize(
    "declared",
    [
        "null",
        ["int", "string"],
        ["null", "int", "string"],
        {"type": "array", "items": "int"},
        {"type": "long", "logicalType": "timestamp-micros"},
    ],
)
def test_schema_parsing_rejects_unsupported_types(declared):
    with pytest.raises(ValueError, match="needs the spark-avro package"):
        parse_flat_fields(record_schema(field=declared))


def test_persons_encode_to_known_bytes(spark):
    expected = [
        (1, "Al ", "00020006416C20"),
        (None, None, "0202"),
        (-1, "", "00010000"),
        (64, "é", "0080010004C3A9"),
    ]
    persons_df = make_df(spark, expected, "id bigint, firstname string")
    assert_same_rows(
        encode_avro(persons_df, PERSON_AVRO_SCHEMA).withColumn("value", F.hex("value")),
        expected,
    )


def test_tolerant_decoding_distinguishes_null_from_corrupt_payloads(spark):
    messages_df = make_message_df(
        spark, [encode_person_datum(1, "Al"), None, b"\x00\x02"]
    )
    decoded_df = (
        decode_avro(messages_df, PERSON_AVRO_SCHEMA, tolerant=True)
        .orderBy("msg_offset")
        .select("value")
    )
    assert collect_rows(decoded_df) == [
        ({"id": 1, "firstname": "Al"},),
        (None,),
        ({"id": None, "firstname": None},),
    ]


def test_uses_spark_avro_when_installed(spark, monkeypatch):
    # spark-avro is stubbed with JSON functions, so this verifies the calls to the package, not its serialization.
    modes = []
    nested_schema = record_schema(tags={"type": "array", "items": "int"}, name="string")

    def fake_from_avro(payload, _schema, options):
        modes.append(options["mode"])
        return F.from_json(payload, "tags array<int>, name string")

    monkeypatch.setattr(avro_payloads, "has_spark_avro", lambda _spark: True)
    monkeypatch.setattr(
        avro_payloads, "to_avro", lambda record, _schema: F.to_json(record)
    )
    monkeypatch.setattr(avro_payloads, "from_avro", fake_from_avro)
    encoded_df = encode_avro(
        make_df(spark, [([1], "Al")], "tags array<int>, name string"),
        nested_schema,
        "msg_value",
    )
    for tolerant in (False, True):
        assert_same_rows(
            decode_avro(encoded_df, nested_schema, tolerant=tolerant).select("value.*"),
            [([1], "Al")],
        )
    assert modes == ["FAILFAST", "PERMISSIVE"]


@pytest.mark.parametrize(
    ("decode", "schema", "field"),
    [(decoded_flows, schemas.FLOW, "packets"), (person_changes, schemas.PERSON, "id")],
)
def test_field_level_decoding_uses_spark_avro_when_installed(
    spark, monkeypatch, capsys, decode, schema, field
):
    monkeypatch.setattr(avro_payloads, "has_spark_avro", lambda _spark: True)
    monkeypatch.setattr(
        avro_payloads,
        "from_avro",
        lambda payload, *_: F.from_json(payload.cast("string"), schema),
    )
    decoded_df = decode(
        make_message_df(spark, [json.dumps(flow(id=10)).encode(), b"corrupt", None])
    )
    assert_same_rows(decoded_df.select(field), [(10,)])
    decoded_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("start", "datum"),
    [
        (persons.start_person_decoding, encode_person_datum(1, "Al")),
        (persons.start_person_archive, encode_person_datum(1, "Al")),
        (flows.start_flow_decoding, encode_flow_datum()),
    ],
    ids=["person decoding", "person archive", "flow decoding"],
)
def test_jobs_fail_on_corrupt_datum_by_default(spark, tmp_path, start, datum):
    source = add_parquet_file(tmp_path, messages([datum, None]))
    assert spark.read.parquet(drain(start, spark, source, topic=None)).count() == 2
    add_parquet_file(tmp_path, messages([datum[:-1]]))
    with pytest.raises(StreamingQueryException, match="corrupt Avro datum"):
        drain(start, spark, source, topic=None)


def test_archive_uses_schema_file_and_preserves_struct(spark, tmp_path):
    schema_file = tmp_path / "aged.avsc"
    schema_file.write_text(
        record_schema(id=["int", "null"], name=["string", "null"], age={"type": "int"})
    )
    source = add_parquet_file(
        tmp_path / "topic",
        messages([encode_person_datum(1, "Al") + encode_varint(40)], "avro_topic"),
    )
    archive_df = spark.read.parquet(
        drain(persons.start_person_archive, spark, source, schema_file=str(schema_file))
    )
    assert collect_rows(archive_df) == [({"id": 1, "name": "Al", "age": 40},)]
    assert archive_df.columns == ["value"]
    assert all(path.endswith(".snappy.parquet") for path in archive_df.inputFiles())


def test_publishing_fails_on_invalid_row_unless_quarantine_is_set(spark, tmp_path):
    rows = add_row_numbers(
        [flow(), flow(packets=None), flow(5, event_type="")], "record_id"
    )
    records_path = add_parquet_file(tmp_path / "records", rows, schemas.FLOW_RECORDS)
    topic_path = str(tmp_path / "topic")
    with pytest.raises(SparkRuntimeException, match="packets is null"):
        flows.publish_flows(spark, records_path, topic_path)

    flows.publish_flows(
        spark, records_path, topic_path, quarantine=str(tmp_path / "quarantine")
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantined_df, [(*rows[1].values(), "packets is null")])
    published_df = flows.decode_flows(
        read_topic(spark, f"published:{topic_path}", "netflow")
    ).select("value.*")
    assert_same_rows(
        published_df, [tuple(row.values())[1:] for row in (rows[0], rows[2])]
    )


def test_id_overflow_raises_even_with_ansi_disabled(spark, tmp_path, setting):
    setting("spark.sql.ansi.enabled", False)
    records_path = add_parquet_file(
        tmp_path / "records", [(2**31, "Al")], schemas.PERSON_RECORDS
    )
    with pytest.raises(SparkRuntimeException, match="id does not fit int"):
        persons.publish_persons(spark, records_path, str(tmp_path / "topic"))
