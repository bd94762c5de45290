"""User JSON parsing with rescue, landing de-duplication and spend type hints."""

import datetime as dt
import json
import re

from lakehold.sources.landing import first_landing, landed_since
from lakehold.sources.spend import type_spend
from lakehold.sources.users import field_kinds, infer_field_types, parse_lines, parse_user_lines, rescue_reasons

T0 = dt.datetime(2024, 1, 1)


def lines(spark, bodies, file_name="f1", at=T0):
    rows = [(file_name, i + 1, at, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, line_no int, arrived_at timestamp, body string")


def test_rescue_causes_and_clean_row(spark):
    # Made-up user records for the test; some lines are deliberately malformed.
    bodies = [
        '{"id": 1, "email": "a@x", "referrer": "ad"}',      # unknown field
        '{"id": 2, "Email": "b@x"}',                          # wrong-case name
        '{"id": "x123", "email": "c@x"}',                     # id not a whole number
        '{"id": 4, "email": "d@x"',                           # truncated line
        '{"id": 5, "email": "e@x", "postcode": 7150}',        # clean; postcode as a JSON number
        '{"id": 6.0, "firstname": " mARY-ann o\'neil"}',      # whole id written with a fraction
    ]
    out = {r.id if r.id is not None else -1: r for r in parse_user_lines(lines(spark, bodies)).collect()}
    assert json.loads(out[1]._rescued_data) == {"referrer": "ad"}
    assert out[2].email is None and json.loads(out[2]._rescued_data) == {"Email": "b@x"}
    rows = parse_user_lines(lines(spark, bodies)).collect()
    bad_id = [r for r in rows if r.email == "c@x"][0]
    assert bad_id.id is None and json.loads(bad_id._rescued_data) == {"id": "x123"}
    broken = [r for r in rows if r._rescued_data == bodies[3]][0]
    assert broken.id is None and broken.email is None
    assert out[5]._rescued_data is None and out[5].postcode == "7150"
    assert out[6]._rescued_data is None and out[6].firstname == " mARY-ann o'neil"


def test_id_forms(spark):
    bodies = ['{"id": 7}', '{"id": 7.0}', '{"id": "7"}', '{"id": 7.5}', '{"id": -3}', '{"id": null}', '{}']
    got = [(r.id, r._rescued_data is None) for r in parse_user_lines(lines(spark, bodies)).collect()]
    assert sorted(got, key=str) == sorted([(7, True), (7, True), (None, False), (None, False), (-3, True),
                                            (None, True), (None, True)], key=str)


def test_rescue_reasons_count_each_reason(spark):
    bodies = ['{"id": 1, "Email": "x", "referrer": "y"}', 'not json', '{"id": 1.5}', '{"id": 2}']
    reasons = sorted(r.reason for r in rescue_reasons(lines(spark, bodies)).collect())
    assert reasons == ["bad_id", "malformed", "unknown:Email", "unknown:referrer"]


def test_first_landing_keeps_earliest_delivery_and_lines_once(spark):
    early = lines(spark, ['{"id": 1}', '{"id": 2}'], "a", T0)
    late = lines(spark, ['{"id": 1}', '{"id": 2}', '{"id": 3}'], "a", T0 + dt.timedelta(days=1))
    dup = lines(spark, ['{"id": 1}'], "a", T0)
    kept = first_landing(early.unionByName(late).unionByName(dup))
    assert kept.count() == 2
    assert {r.arrived_at for r in kept.collect()} == {T0}


def test_backfill_skips_files_first_landed_before_start(spark):
    old = lines(spark, ['{"id": 1}'], "old", T0)
    old_again = lines(spark, ['{"id": 1}'], "old", T0 + dt.timedelta(days=40))
    new = lines(spark, ['{"id": 2}'], "new", T0 + dt.timedelta(days=40))
    kept = landed_since(old.unionByName(old_again).unionByName(new), dt.datetime(2024, 2, 1))
    assert [r.file_name for r in kept.collect()] == ["new"]


def test_schema_inference_kinds(spark):
    bodies = ['{"a": 1, "b": 1.5, "c": "x", "d": null, "e": 1}', '{"a": 2, "b": 2, "c": 3, "d": null, "e": "y"}']
    types = {r.field_name: r.data_type for r in infer_field_types(field_kinds(lines(spark, bodies))).collect()}
    assert types == {"a": "bigint", "b": "double", "c": "string", "d": "string", "e": "string"}


def test_int_hints_and_rescue(spark):
    vals = ["7", "7.0", " 7 ", "1.5", "x123", "", None, "-", "+4"]
    rows = [(v, "Female", v, v, v) for v in vals]
    df = spark.createDataFrame(rows, "id string, gender string, age string, annual_income string, spending_core string")
    got = [(r.age, r._rescued_data) for r in type_spend(df).collect()]
    ages = [a for a, _ in got]
    assert ages == [7, 7, 7, None, None, None, None, None, 4]
    rescued = [json.loads(x)["age"] if x else None for _, x in got]
    assert rescued == [None, None, None, "1.5", "x123", None, None, "-", None]


def test_ids_are_judged_once_per_line_and_misfits_rescued(spark):
    bodies = ['{"id":7,"city":"A"}', '{"id":7.0}', '{"id":7e2}', '{"id":7.5,"Email":"a"}', '{"id":"7"}', '{"Email":"a","id":7}', "[7]"]
    parsed = parse_user_lines(spark.createDataFrame([(b,) for b in bodies], "body string").coalesce(1))
    assert [(r.id, r._rescued_data) for r in parsed.collect()] == [
        (7, None), (7, None), (700, None), (None, '{"id":"7.5","Email":"a"}'), (None, '{"id":"7"}'), (7, '{"Email":"a"}'), (None, "[7]")]
    # What stands in the filter over a line's fields is evaluated for each of them.
    filters = re.findall(r"map_filter\(.*?lambdafunction\(.*?, lambda [^,]*, lambda [^,]*, false\)", parsed._jdf.queryExecution().toString())
    assert filters and not any("cast" in f for f in filters)


def test_typed_lines_keep_what_does_not_fit(spark):
    # Made-up lines for the test; some are deliberately malformed, repeat a field or lack a value.
    rescued = {
        '{"id": "a", "n": 1}': None,
        '{"id": "b", "n": "x", "more": 2}': {"n": "x", "more": "2"},
        '{"id": "c", "n": null, "more": null}': {"more": None},
        '{"n": "x", "n": 5}': {"n": "5"},  # a reader of the rescued text sees the last one
        "{}": None,
        '{"id": "d", ': '{"id": "d", ',
        "": "",
        None: None,
    }
    out = parse_lines(lines(spark, list(rescued)), {"id": "string", "n": "int"}, keep=["body"]).collect()
    assert {r.body: r._rescued_data if r.body in ("", '{"id": "d", ') else r._rescued_data and json.loads(r._rescued_data)
            for r in out} == rescued
    assert {(r.id, r.n) for r in out} == {("a", 1), ("b", None), ("c", None), (None, None)}


def test_a_line_is_judged_once_not_once_per_field(spark):
    out = parse_lines(lines(spark, ["{}"]), {"id": "string", "n": "int"}, keep=[])
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[n] as int") == 2  # for the value, and to see whether it fits
