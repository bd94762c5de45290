"""Quality rules: NULL fails, counts over all rows, drop counts a row once."""

from lakehold.operators.quality import Rule, RuleCheck


def test_keep_rule_counts_and_keeps(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "id int")
    rc = RuleCheck("d", [Rule("valid_id", "id IS NOT NULL AND id > 0")])
    assert rc.apply(df).count() == 3
    res = rc.results()
    assert res["expectations"][0]["passed_records"] == 1
    assert res["expectations"][0]["failed_records"] == 2
    assert res["dropped_records"] == 0


def test_drop_rules_count_each_rule_and_drop_once(spark):
    df = spark.createDataFrame([(1, 1), (None, None), (-1, 2), (3, None)], "a int, b int")
    rc = RuleCheck("d", [Rule("a_ok", "a > 0", drop=True), Rule("b_ok", "b IS NOT NULL", drop=True),
                         Rule("warn", "a > 2")])
    kept = rc.apply(df).collect()
    assert [(r.a, r.b) for r in kept] == [(1, 1)]
    res = rc.results()
    by = {e["name"]: (e["passed_records"], e["failed_records"]) for e in res["expectations"]}
    assert by == {"a_ok": (2, 2), "b_ok": (2, 2), "warn": (1, 3)}
    assert res["dropped_records"] == 3 and res["output_records"] == 1
