"""Decoder edge cases: reject reasons, lenient parts and calendar roll-over."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.decode import event_time_from_parts, with_decoded
from fleetpulse.operators import messages as ops
from fleetpulse.sources.bus import match_topics, select_topics

BASE = '{"vehicleFactory":"F1","vin":"V1","year":23,"month":6,"day":19,"hours":14,"minutes":35,"seconds":29}'


def _messages(spark, values, topic="ods-realtime"):
    rows = [(topic, 0, i, None, v, dt.datetime(2023, 6, 19, 14, 36, 0)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition_id int, msg_offset bigint, msg_key string, value string, arrival_ts timestamp_ntz")


def _decode(spark, values):
    out = ops.decode(_messages(spark, values)).orderBy("msg_offset").collect()
    return [(r.reject_reason, r.vehicleFactory, r.vin, r.ctime_epoch) for r in out]


def test_accepted_variants(spark):
    got = _decode(spark, [
        BASE,
        BASE.replace('"year":23', '"year":"23"'),
        BASE.replace('}', ',"speed":12.5,"extra":{"a":[1,2]}}'),
        BASE.replace('"vehicleFactory":"F1"', '"vehicleFactory":6'),
        BASE.replace('"vin":"V1",', ''),
        '{"vehicleFactory":"F1","vin":"V1"}',
        BASE.replace('"year":23', '"year":"+23"'),
    ])
    assert got[0] == (None, "F1", "V1", 1687185329)
    assert got[1] == (None, "F1", "V1", 1687185329)
    assert got[2] == (None, "F1", "V1", 1687185329)
    assert got[3] == (None, "6", "V1", 1687185329)
    assert got[4] == (None, "F1", None, 1687185329)
    assert got[5] == (None, "F1", "V1", 943920000)
    assert got[6] == (None, "F1", "V1", 1687185329)


def test_reject_reasons_in_order(spark):
    # Made-up malformed payloads, one per reject reason.
    got = _decode(spark, [
        None, "", "   ", "{oops", "[1,2]",
        '{"vin":"V1","cellVoltages":[3300,3310]}',
        '{"vehicleFactory":true}',
        '{"vehicleFactory":null,"year":"x"}',
        BASE.replace('"year":23', '"year":"x"'),
        BASE.replace('"month":6', '"month":6.0'),
    ])
    assert [g[0] for g in got] == [
        "null_value", "empty", "empty", "bad_json", "bad_json",
        "no_factory", "no_factory", "no_factory", "bad_part", "bad_part",
    ]
    assert all(g[1] is None and g[3] is None for g in got)


@pytest.mark.parametrize("parts,epoch", [
    ((23, 6, 19, 14, 35, 29), 1687185329),
    ((23, 13, 1, 0, 0, 0), 1704067200),
    ((23, 2, 30, 0, 0, 0), 1677715200),
    ((23, 6, 19, 24, 0, 60), 1687219260),
    ((0, 0, 0, 0, 0, 0), 943920000),
    ((2023, 6, 19, 0, 0, 0), 6313077532800),
    ((-1, 6, 19, 0, 0, 0), 0),
    ((23, 6, -1, 0, 0, 0), 0),
])
def test_calendar_parts_roll_over(spark, parts, epoch):
    df = spark.createDataFrame([parts], "y bigint, mo bigint, d bigint, h bigint, mi bigint, s bigint")
    got = df.select(event_time_from_parts(*[F.col(c) for c in df.columns]).alias("e")).first().e
    assert got == epoch


def test_accepted_plus_rejected_is_everything(spark):
    values = [BASE, None, "{oops", '{"vin":"x"}', BASE.replace("23", '"x"', 1)] * 3
    m = _messages(spark, values)
    assert ops.accepted(m).count() + ops.rejected(m).count() == m.count()


def test_recency_bound_is_strict(spark):
    # Event 29, 30 and -5 seconds before arrival at 14:36:00.
    arrivals = []
    for age in (29, 30, -5):
        t = dt.datetime(2023, 6, 19, 14, 36, 0) - dt.timedelta(seconds=age)
        arrivals.append(BASE.replace('"hours":14,"minutes":35,"seconds":29',
                                     f'"hours":{t.hour},"minutes":{t.minute},"seconds":{t.second}'))
    kept = ops.keep_recent(ops.accepted(_messages(spark, arrivals)), 30).select("msg_offset").collect()
    assert sorted(r.msg_offset for r in kept) == [0, 2]


def test_topic_selection(spark):
    rows = [(t, 0, 0, None, BASE, dt.datetime(2023, 6, 19)) for t in ("ods-a", "ods-b", "x_ods-c")]
    m = spark.createDataFrame(rows, "topic string, partition_id int, msg_offset bigint, msg_key string, value string, arrival_ts timestamp_ntz")
    assert sorted(r.topic for r in match_topics(m, "ods-.*").collect()) == ["ods-a", "ods-b"]
    assert [r.topic for r in select_topics(m, ["ods-b"]).collect()] == ["ods-b"]


def test_batch_decode_writes_both_outputs(spark):
    import tempfile

    from fleetpulse.plans.messages import write_decoded
    from fleetpulse.sources.tables import read_messages
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    acc, rej = write_decoded(spark, d, tempfile.mkdtemp(prefix="decoded-"))
    m = read_messages(spark, d)
    assert spark.read.parquet(acc).count() == ops.accepted(m).count()
    rejects = spark.read.parquet(rej)
    assert rejects.count() == ops.rejected(m).count()
    assert rejects.count() + spark.read.parquet(acc).count() == m.count()
    assert set(rejects.columns) == set(ops.REJECT_COLUMNS)


def test_payload_must_be_one_strict_json_object(spark):
    # Payloads made up for the test.
    good = '{"vehicleFactory":"A","vin":"V","year":25}'
    bad = [good + " xyz", good + good, good + "," + good, good + "] [", "{'vehicleFactory':'A'}", '{"vehicleFactory":"A","vin":NaN}']
    df = spark.createDataFrame([(v,) for v in [good, *bad]], "value string")
    reasons = {r.value: r.reject_reason for r in with_decoded(df.select("value", F.col("value").alias("v"))).collect()}
    assert reasons == {good: None, **{v: "bad_json" for v in bad}}
    late = spark.createDataFrame([('{"vehicleFactory":"A","year":"25\\n"}',)], "value string")
    assert with_decoded(late).first().reject_reason == "bad_part"


def test_field_profile_of_odd_payloads(spark):
    # Payloads made up for the test: repeated names, an empty object, and texts that are no JSON object.
    values = ['{"a":1,"a":"x"}', '{"o":{"b":1,"b":2},"s":"y"}', "{}", '{"a":null,"l":[1],"n":1.5e3}', "[1]", '{"a":NaN}', "x", None]
    rows = spark.createDataFrame([("t", 0, i, None, v) for i, v in enumerate(values)],
                                 "topic string, partition_id int, msg_offset bigint, msg_key string, value string")
    got = ops.field_profile(rows.selectExpr("*", "TIMESTAMP_NTZ '2025-06-02 00:00:00' AS arrival_ts")).collect()
    assert {(r.field, r.json_type, r.messages, r.share) for r in got} == {
        ("a", "string", 1, 0.25), ("o", "object", 1, 0.25), ("s", "string", 1, 0.25),
        ("a", "null", 1, 0.25), ("l", "array", 1, 0.25), ("n", "number", 1, 0.25)}


def test_field_types_where_an_inner_object_repeats_a_name(spark):
    # Payload made up for the test: texts that look like other types, next to an inner object with a repeated name.
    fields = '"a":"123","b":"true","c":{"x":1,"x":"2"},"d":-5.0e1,"e":["s"],"f":null,"g":false,"h":"{\\"q\\":1}","":"","a\\"b":1'
    value = '{"vehicleFactory":"F1","vin":"V1","year":23,"month":6,"day":19,"hours":1,"minutes":2,"seconds":3,' + fields + "}"
    found = {r.field: r.json_type for r in ops.field_profile(_messages(spark, [value])).collect()}
    expected = {"a": "string", "b": "string", "c": "object", "d": "number", "e": "array", "f": "null", "g": "boolean", "h": "string",
                "": "string", 'a"b': "number", "vin": "string", "year": "number"}
    assert expected.items() <= found.items()
