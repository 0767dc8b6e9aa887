"""Each conversion on made-up field values, including odd ones."""

import json

import pytest
from pyspark.sql import functions as F

from trackshape.functions import convert as C
from trackshape.functions import json as J
from trackshape.operators import reshape as RS

from helpers import raw_events


def convert(spark, values, fn):
    """Apply ``fn(Value)`` to field ``x`` of one record per raw JSON value text (None: field missing)."""
    bodies = ['{"x":' + v + "}" if v is not None else "{}" for v in values]
    events = RS.parse_events(raw_events(spark, bodies))
    x = C.Value.of(J.lookup(F.col("fk"), F.col("fv"), F.lit("x")))
    rows = events.select("kafka_offset", fn(x).alias("r")).orderBy("kafka_offset").collect()
    return [r["r"] for r in rows]


def test_cast_string(spark):
    got = convert(spark, ['"a b"', "true", "1", "12.50", '{"b":1,"a":[1,null]}', "null", None, '"é😀"'], C.cast_string)
    assert got[:3] == ["a b", "true", "1"]
    assert got[3] in ("12.5", "12.50")
    assert json.loads(got[4]) == {"a": [1, None], "b": 1}
    assert got[5:7] == [None, None]
    assert got[7] == "é😀"


def test_truncate_counts_code_points(spark):
    values = ["a" * 2000, "a" * 2047, "a" * 2048, "a" * 5000, "😀" * 2048]
    bodies = [json.dumps(v) for v in values]
    got = convert(spark, bodies, lambda x: C.truncate_string(x.text))
    assert [len(g) for g in got] == [2000, 2047, 2000, 2000, 2000]
    assert got[4] == "😀" * 2000


@pytest.mark.parametrize(
    "raw,expected,rejected",
    [
        ("12", 12, False), ('"12"', 12, False), ("12.9", 12, False), ("-12.9", -12, False),
        ("12345678.9", 12345678, False), ('"-0.5"', 0, False), (None, None, False), ('""', None, False),
        ('"null"', None, False), ('"NULL"', None, False), ("null", None, False), ('"abc"', None, True),
        ('"NaN"', None, True), ('" 1"', None, True), ("true", None, True), ("[1]", None, True),
        ("1" * 40, None, True), ('"' + "9" * 38 + '"', int("9" * 38), False),
    ],
)
def test_cast_number(spark, raw, expected, rejected):
    got = convert(spark, [raw], lambda x: F.struct(C.integer_value(x).alias("v"), C.number_rejected(x, C.integer_value(x)).alias("r")))[0]
    assert (None if got["v"] is None else int(got["v"])) == expected
    assert got["r"] is rejected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("true", True), ("1", True), ("1.5", True), ('"1"', True), ('"TRUE"', True), ('"True"', True), ('"Y"', True),
        ('"T"', True), ("false", False), ("0", False), ("2", False), ("-1", False), ('"0"', False), ('"N"', False),
        ('"F"', False), ('""', False), ('"false"', False), (None, False), ("null", False),
        ('"yes"', None), ('"2"', None), ('" 1"', None), ("{}", None),
    ],
)
def test_cast_boolean(spark, raw, expected):
    assert convert(spark, [raw], C.boolean_value)[0] is expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("0", "1970-01-01 00:00:00.000"),
        ("1658249302771", "2022-07-19 16:48:22.771"),
        ('"1658249302771"', "2022-07-19 16:48:22.771"),
        ('"2024-01-01 12:00:00"', "2024-01-01 04:00:00.000"),
        ('"2024-13-01 12:00:00"', None), ('""', None), ('"abc"', None), ("null", None), (None, None),
    ],
)
def test_format_event_time(spark, raw, expected):
    assert convert(spark, [raw], C.format_event_time)[0] == expected


def test_format_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert convert(spark, ['"2024-03-10 10:30:00"'], C.format_event_time)[0] == "2024-03-10 02:30:00.000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "raw,expected",
    [
        ('{"x":[{"id":101},{"id":102}]}', ["101", "102"]),
        ('{"x":[{"id":"x"}]}', ['"x"']),
        ('{"x":[{"t":"12:30"}]}', ['"12']),
        ('{"x":[{"n":2,"id":1}]}', ['1,"n"']),
        ('{"x":[]}', []),
        ('"{\\"x\\":[{\\"id\\":7}]}"', ["7"]),
        ('{"z":1}', None), ('{"x":[101]}', None), ('{"x":[{}]}', None),
    ],
)
def test_array_from_objects(spark, raw, expected):
    assert convert(spark, [raw], lambda x: C.array_items(x, F.lit("x")))[0] == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ('"1,2,3,"', ["1", "2", "3"]), ('"1,2,3"', ["1", "2"]), ('"10,20"', ["10", "2"]),
        ('"a,,b,,,"', ["a", "", "b"]), ('","', [""]), ('",,"', []), ("[1,2]", ["[1", "2"]),
        ("123", ["12"]), ('""', None), (None, None),
    ],
)
def test_array_from_delimited(spark, raw, expected):
    assert convert(spark, [raw], lambda x: C.array_items(x, F.lit("x")))[0] == expected


def test_unwrap_json_array(spark):
    raws = ['{"x":[{"id":101,"n":null}]}', '{"z":1}', None, '"{\\"x\\":[1]}"', "[1]", '{"x":null}']
    got = convert(
        spark, raws,
        lambda x: F.struct(C.unwrapped_json(C.wrapped_member(x, F.lit("x"))).alias("j"), (~C.is_object_value(x)).alias("r")),
    )
    assert json.loads(got[0]["j"]) == [{"id": 101, "n": None}] and not got[0]["r"]
    assert got[1]["j"] is None and not got[1]["r"]
    assert got[2]["r"] and got[4]["r"]
    assert json.loads(got[3]["j"]) == [1]
    assert got[5]["j"] is None and not got[5]["r"]


def test_change_direction(spark):
    bodies = ['{"old_cnt":1,"new_cnt":2}', '{"old_cnt":2,"new_cnt":1}', '{"old_cnt":2,"new_cnt":"2"}', '{"old_cnt":1}']
    events = RS.parse_events(raw_events(spark, bodies))
    got = events.select(
        C.change_direction(RS.field_value(F.lit("old_cnt")), RS.field_value(F.lit("new_cnt"))).alias("d")
    ).collect()
    assert [r["d"] for r in got] == ["增加", "减少", "减少", None]


def test_alias_route(spark):
    bodies = ['{"_eventname":"sub_seven_day_remind"}', '{"_eventname":"Login"}', '{"_eventname":" login"}', '{"a":1}',
              '{"_eventname":null}', '{"_eventname":"a","_eventname":"b"}']
    got = RS.parse_events(raw_events(spark, bodies)).orderBy("kafka_offset").select("raw_name", "route").collect()
    assert [tuple(r) for r in got] == [
        ("sub_seven_day_remind", "remind"), ("Login", "Login"), (" login", " login"), (None, None), (None, None), ("b", "b"),
    ]
