"""The whole reshaping on made-up records and rules: golden record, envelope, reasons."""

import json
import re

from pyspark.sql import functions as F

from trackshape.operators import reshape as RS

from helpers import by_offset, raw_events, rule_specs

# A made-up rule with every plain type tag and one target listed twice.
RACE_RULE = (
    '{"#user":["_accountid","String"],"#at":["_time","Date"],"#offset":["","Zone"],"laps":["lap_text","Number"],'
    '"won":["is_first","Boolean"],"prizes":["cups","Array"],"track_ids":["id_list","Array"],'
    '"rivals":["others","JSONARRAY","0"],"speed":["weather","String"],"speed":["top_speed","Number"]}'
)
# A made-up event; its time is 2023-11-14 22:13:20 UTC.
RACE_EVENT = (
    '{"_eventname":"race_end","_accountid":"7_55","_time":1700000000000,"lap_text":"12.9","is_first":"Y",'
    '"cups":{"cups":[{"id":31},{"id":8}]},"id_list":"4,15,","others":{"others":["kim",3]},"weather":"wet","top_speed":-88.7}'
)


def outcome(spark, bodies, rules):
    return {r["kafka_offset"]: r for r in RS.reshape_events(raw_events(spark, bodies), rule_specs(spark, rules)).collect()}


def test_golden_record(spark):
    out = outcome(spark, [RACE_EVENT], {"race_end": RACE_RULE})[0]
    assert out["reason"] is None
    assert json.loads(out["track"]) == {
        "#user": "7_55",
        "#at": "2023-11-14 22:13:20.000",
        "#offset": 8,
        "#type": "track",
        "properties": {"laps": 12, "won": True, "prizes": ["31", "8"], "track_ids": ["4", "15"], "rivals": ["kim", 3], "speed": -88},
    }


def test_filters_do_not_repeat_the_conversion(spark):
    rows = RS.track_records(RS.reshape_events(raw_events(spark, [RACE_EVENT]), rule_specs(spark, {"race_end": RACE_RULE})))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("transform(" in line for line in filters)


def test_record_text_is_built_once(spark):
    rows = RS.track_records(RS.reshape_events(raw_events(spark, [RACE_EVENT]), rule_specs(spark, {"race_end": RACE_RULE})))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"zip_with\(specs#\d+\.props", plan)) == 1


def test_members_are_not_all_read_as_variants(spark):
    rows = RS.track_records(RS.reshape_events(raw_events(spark, [RACE_EVENT]), rule_specs(spark, {"race_end": RACE_RULE})))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"\bfv#", plan)


def test_texts_depend_on_the_type_only_where_it_matters(spark):
    # Made-up members: the same characters as text and as a JSON number, object or list.
    body = (
        '{"_eventname":"e","a":"1.50","b":1.50,"c":"-0","d":-0,"f":"{\\"x\\": 1}","g":{"y": 1, "x": [1.0]},"h":"[1, 2]","i":[1, 2],'
        '"j":"a\\"b","k":' + "9" * 40 + "}"
    )
    out = outcome(spark, [body], {"e": {n: [n, "String"] for n in "abcdfghijk"}})[0]
    assert json.loads(out["track"])["properties"] == {
        "a": "1.50", "b": "1.5", "c": "-0", "d": "0", "f": '{"x": 1}', "g": '{"x":[1],"y":1}', "h": "[1, 2]", "i": "[1,2]",
        "j": 'a"b', "k": "9" * 40,
    }


def test_repeated_members_give_their_last_value(spark):
    out = outcome(spark, ['{"_eventname":"e","a":1,"b":2,"a":3,"l":"1,","l":{"l":[{"id":7},{"id":8}]}}'], {"e": {"a": ["a", "Number"], "b": ["b", "String"], "l": ["l", "Array"]}})
    assert json.loads(out[0]["track"])["properties"] == {"a": 3, "b": "2", "l": ["7", "8"]}


def test_extreme_times_reject_one_record_only(spark):
    times = ["9223372036854775807", "-9223372036854775808", "999999999999999999", '"9223372036854775807"', "0"]
    bodies = [f'{{"_eventname":"e","_time":{t}}}' for t in times]
    out = outcome(spark, bodies, {"e": {"t": ["_time", "Date"]}})
    assert [out[i]["reason"] for i in range(5)] == ["bad_value"] * 4 + [None]


def test_number_text_with_line_break_is_rejected(spark):
    out = outcome(spark, ['{"_eventname":"e","x":"12\\n"}'], {"e": {"n": ["x", "Number"]}})
    assert out[0]["reason"] == "bad_value"


def test_envelope_and_type(spark):
    rules = {
        "e": {"a#b": ["x", "String"], "#type": ["x", "String"], "p": ["y", "Number"], "gone": ["nope", "String"]},
        "empty": {},
    }
    out = outcome(spark, ['{"_eventname":"e","x":"v","y":"3"}', '{"_eventname":"empty"}'], rules)
    rec = json.loads(out[0]["track"])
    assert rec == {"a#b": "v", "#type": "track", "properties": {"p": 3}}
    assert json.loads(out[0]["top_json"]) == {"a#b": "v", "#type": "v"}
    assert json.loads(out[1]["track"]) == {"#type": "track", "properties": {}}


def test_unknown_tags_and_later_entry(spark):
    rule = (
        '{"f":["x","Float"],"s":["x","string"],"c":["x","CHANGETYPE"],"m":["t","JSONARRAY","2"],'
        '"d":["x","Number"],"d":["x","String"]}'
    )
    out = outcome(spark, ['{"_eventname":"e","x":5,"t":{"t":[1]}}'], {"e": rule})[0]
    assert json.loads(out["track"]) == {"#type": "track", "properties": {"d": "5"}}


def test_alias_names_and_remind_types(spark):
    rules = {
        "remind": {"#event_name": ["_eventname", "String"], "kind": ["", "REMINDTYPE"]},
        "sub_seven_day_remind": {"never": ["x", "String"]},
    }
    out = outcome(spark, ['{"_eventname":"sub_seven_day_remind"}'], rules)[0]
    assert json.loads(out["track"]) == {"#event_name": "remind", "#type": "track", "properties": {"kind": "sub_seven_day_remind"}}


def test_nested_object(spark):
    nested = '{"direction":["","CHANGETYPE"],"before":["old_cnt","Number"],"flag":["is_vip","Boolean"],"t":["x","Date"]}'
    rule = json.dumps({"cnt": [nested, "JSONARRAY", "1"]})
    out = outcome(spark, ['{"_eventname":"e","old_cnt":"3","new_cnt":3}', '{"_eventname":"e","old_cnt":1}'], {"e": rule})
    assert json.loads(out[0]["track"])["properties"] == {"cnt": {"direction": "减少", "before": 3, "flag": False}}
    assert (out[1]["reason"], out[1]["target"]) == ("bad_value", "cnt")


def test_reasons(spark):
    rules = {
        "ok": {"n": ["n", "Number"], "a": ["a", "Number"]},
        "broken": '{"x":["x"]}',
        "cut": '{"x":["x","String"]',
        "nomode": {"t": ["t", "JSONARRAY"]},
        "badnest": {"t": ["{oops", "JSONARRAY", "1"]},
        "cleared": None,
    }
    bodies = [
        "[1]", '{"a":1}', '{"_eventname":"none"}', '{"_eventname":"broken"}', '{"_eventname":"cut"}',
        '{"_eventname":"nomode"}', '{"_eventname":"badnest"}', '{"_eventname":"ok","n":"abc","a":"x"}',
        '{"_eventname":"ok","n":"1"}', '{"_eventname":"cleared"}',
    ]
    spec = {k: v for k, v in rules.items() if v is not None}
    out = outcome(spark, bodies, spec)
    got = [(out[i]["reason"], out[i]["target"]) for i in range(len(bodies))]
    assert got == [
        ("not_object", None), ("no_route", None), ("no_rule", None), ("bad_rule", None), ("bad_rule", None),
        ("bad_rule", None), ("bad_rule", None), ("bad_value", "a"), (None, None), ("no_rule", None),
    ]


def test_plan_keeps_events_unshuffled(spark):
    df = RS.reshape_events(raw_events(spark, [RACE_EVENT]), rule_specs(spark, {"race_end": RACE_RULE}))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    event_side = plan.split("BroadcastExchange")[0]
    assert "Exchange" not in event_side.replace("BroadcastExchange", "")


def test_text_targets_keep_every_digit_of_long_integers(spark):
    digits = "1234567890" * 4
    events = raw_events(spark, [f'{{"_eventname":"e","n":1,"n":-{digits},"f":1.5}}', f'{{"_eventname":"e","n":"{digits}"}}'])
    specs = rule_specs(spark, {"e": {"n": ["n", "String"], "f": ["f", "String"]}})
    got = by_offset(RS.track_records(RS.reshape_events(events, specs)), "value")
    assert json.loads(got[0])["properties"] == {"n": f"-{digits}", "f": "1.5"}
    assert json.loads(got[1])["properties"] == {"n": digits}


def test_null_as_text_is_false(spark):
    events = raw_events(spark, [f'{{"_eventname":"e","b":{b}}}' for b in ('"null"', '"NULL"', '"Null"')])
    outcome = RS.reshape_events(events, rule_specs(spark, {"e": {"b": ["b", "Boolean"]}}))
    assert by_offset(outcome, "reason") == {0: None, 1: None, 2: "bad_value"}
