"""Which record bodies count as one JSON object."""

from trackshape.operators import reshape as RS

from helpers import raw_events

KEPT = ['{"a":1}', "{}", '{"a":1,"a":2}', "{'a':'q'}", ' {"a":1} ', '{"n":{"k":1,"k":2}}']
# Made up for the test: cut-off, trailing text, lenient and non-object bodies.
DROPPED = ["[1]", "1", '{"a":', '{"a":1} x', "", "   ", "null", None, "{a:1}", '"text"', '{"a":1}{"b":2}']


def test_filter_json_objects(spark):
    df = raw_events(spark, KEPT + DROPPED)
    kept = sorted(r["kafka_offset"] for r in RS.filter_json_objects(df).collect())
    assert kept == list(range(len(KEPT)))
