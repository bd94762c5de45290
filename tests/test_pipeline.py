"""The incremental user pipeline: exactly-once files, reruns, evolution and equality
with the batch transforms."""

import datetime as dt
import json

from lakehold.plans import medallion as M

T0 = dt.datetime(2024, 1, 1)


def user(i, **extra):
    # A made-up user record for the test.
    rec = {"id": i, "email": f"u{i}@x", "firstname": "ann", "lastname": "lee", "address": "1 Road",
           "city": "Town", "postcode": f"{i:05d}", "creation_date": "01-02-2014 03:04:05",
           "last_activity_date": "02-03-2020 04:05:06", "last_ip": "10.0.0.1"}
    rec.update(extra)
    return json.dumps(rec)


def land_users(spark, path, file_name, at, bodies):
    rows = [(file_name, i + 1, at, b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, M.USER_LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def land_spend(spark, path, file_name, at, recs):
    rows = [(file_name, i + 2, at, *r) for i, r in enumerate(recs)]
    spark.createDataFrame(rows, M.SPEND_LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_deliveries_reruns_and_schema_evolution(spark, tmp_path):
    users, spend = str(tmp_path / "users"), str(tmp_path / "spend")
    land_users(spark, users, "u1.json", T0, [user(1), user(2), "{broken"])  # a deliberately truncated line
    land_spend(spark, spend, "s1.csv", T0, [("1.0", "Female", "30", "50", "60.0"), ("2", "Male", "", "40", "x")])
    p = M.MedallionPipeline(spark, str(tmp_path / "lake"), users, spend)
    gold1 = p.refresh()
    assert gold1.count() == 1  # user 2 lacks an age; the broken line has no id
    assert "loyalty_tier" not in p.bronze.schema.fieldNames()

    p.refresh()  # nothing new: no table changes
    assert p.bronze.read().count() == 3 and p.gold.read().count() == 1

    # u1.json lands again (ignored), a new file brings a new field
    land_users(spark, users, "u1.json", T0 + dt.timedelta(days=1), [user(1), user(2), user(3)])
    land_users(spark, users, "u2.json", T0 + dt.timedelta(days=2), [user(3, loyalty_tier="gold")])
    land_spend(spark, spend, "s2.csv", T0 + dt.timedelta(days=2), [("3", "Female", "41", "70", "80")])
    p.ingest_spend()
    p.ingest_users()
    assert "loyalty_tier" in p.bronze.schema.fieldNames()
    bronze = p.bronze_rows().collect()
    assert len(bronze) == 4
    assert sorted((r.id, r.loyalty_tier) for r in bronze if r.id) == [(1, None), (2, None), (3, "gold")]

    # the incremental result equals the batch transforms over all landed rows
    lines = spark.read.parquet(users)
    batch = M.bronze_users(lines).drop("loyalty_tier")
    assert sorted(map(tuple, p.bronze.read().drop("loyalty_tier").collect()), key=str) == \
        sorted(map(tuple, batch.collect()), key=str)


def test_gold_inner_streams_against_loaded_spend(spark, tmp_path):
    users, spend = str(tmp_path / "users"), str(tmp_path / "spend")
    land_users(spark, users, "u1.json", T0, [user(1, firstname="mARY-ann o'neil"), user(2), user(2)])
    land_spend(spark, spend, "s1.csv", T0, [("1", "Female", None, "50", "60"), ("2", "Male", "20", "40", "30"),
                                            ("2", "Male", "21", "40", "30")])
    p = M.MedallionPipeline(spark, str(tmp_path / "lake"), users, spend)
    p.ingest_spend()
    p.ingest_users()
    p.refine_users_titlecase()
    p.build_gold_inner()
    gold = p.gold_inner.read().collect()
    assert len(gold) == 1 + 2 * 2  # user 1 once (NULL age still joins); user 2 twice x two spend rows
    assert {r.firstname for r in gold if r.id == 1} == {"Mary-ann O'neil"}
    p.build_gold_inner()
    assert p.gold_inner.read().count() == 5


def test_event_log_feeds_the_quality_reports(spark, tmp_path):
    from lakehold.plans.quality_reports import by_dataset, expectations, lineage

    users, spend = str(tmp_path / "users"), str(tmp_path / "spend")
    land_users(spark, users, "u1.json", T0, [user(1), user(-2), '{"id": 3, "Email": "x"}'])
    land_spend(spark, spend, "s1.csv", T0, [("1", "Female", "30", "50", "60"), ("3", "Male", None, "40", "70")])
    p = M.MedallionPipeline(spark, str(tmp_path / "lake"), users, spend)
    p.refresh()
    events = p.log.read()
    report = {(r.dataset, r.name): (r.passed_records, r.failed_records, r.dropped_records)
              for r in expectations(events).collect()}
    assert report[("users_bronze", "correct_schema")] == (2, 1, 0)
    assert report[("users_silver", "valid_id")] == (2, 1, 0)
    assert report[("spend_silver", "valid_id")] == (2, 0, 0)
    assert report[("users_gold", "valid_age")] == (1, 2, 2)
    assert {r.output_dataset for r in lineage(events).collect()} == {
        "users_bronze", "users_silver", "spend_silver", "users_gold"}
    assert by_dataset(expectations(events)).count() == 4


def test_landing_folders_of_json_and_csv_files(spark, tmp_path):
    users, spend = tmp_path / "landing_users", tmp_path / "landing_spend"
    (users / "2024-01-01").mkdir(parents=True)
    spend.mkdir()
    # made-up landed files; one line is deliberately truncated
    (users / "2024-01-01" / "part-0.json").write_text("\n".join([user(1), user(2), "{broken"]) + "\n")
    (spend / "part-0.csv").write_text("id,gender,age,annual_income,spending_core\n1.0,Female,30,50,60\n")
    # a later file with its columns in another order must bind by header name
    (spend / "part-1.csv").write_text("age,id,spending_core,gender,annual_income\n41,2,77.0,Male,12\n")
    p = M.MedallionPipeline(spark, str(tmp_path / "lake"), str(users), str(spend), landing_format="files")
    p.refresh()
    bronze = p.bronze_rows().collect()
    assert sorted(r.id for r in bronze if r.id is not None) == [1, 2] and len(bronze) == 3
    got = sorted((r.id, r.gender, r.age, r.annual_income, r.spending_core) for r in p.spend.read().collect())
    assert got == [(1, "Female", 30, 50, 60), (2, "Male", 41, 12, 77)]
    assert p.gold.read().count() == 2
    p.refresh()
    assert p.bronze.read().count() == 3
    (users / "2024-01-02").mkdir()
    (users / "2024-01-02" / "part-0.json").write_text(user(3) + "\n")
    p.ingest_users()
    assert p.bronze.read().count() == 4


def test_continuous_streams_carry_new_files_to_gold(spark, tmp_path):
    users, spend = str(tmp_path / "users"), str(tmp_path / "spend")
    land_spend(spark, spend, "s1.csv", T0, [("1", "Female", "30", "50", "60"), ("2", "Male", "40", "40", "40")])
    land_users(spark, users, "u1.json", T0, [user(1)])
    p = M.MedallionPipeline(spark, str(tmp_path / "lake"), users, spend)
    queries = p.start(every="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        land_users(spark, users, "u2.json", T0 + dt.timedelta(hours=1), [user(2)])
        for _ in range(2):  # bronze first, then the stages that stream from it
            for q in queries:
                q.processAllAvailable()
        assert sorted(r.id for r in p.gold.read().collect()) == [1, 2]
    finally:
        for q in queries:
            q.stop()


def test_backfill_start_skips_files_first_landed_before_it(spark, tmp_path):
    users, spend = str(tmp_path / "users"), str(tmp_path / "spend")
    start = T0 + dt.timedelta(days=10)
    land_users(spark, users, "old.json", T0, [user(1)])
    land_users(spark, users, "new.json", start + dt.timedelta(hours=1), [user(2)])
    land_spend(spark, spend, "s.csv", T0, [("1", "Female", "30", "50", "60")])
    p = M.MedallionPipeline(spark, str(tmp_path / "lake"), users, spend, start_at=start)
    p.ingest_users()
    assert [r.id for r in p.bronze_rows().collect()] == [2]
    land_users(spark, users, "old.json", start + dt.timedelta(days=1), [user(1), user(3)])  # lands again later
    p.ingest_users()
    assert [r.id for r in p.bronze_rows().collect()] == [2]


def test_segmented_gold_stream_restart_adds_nothing(spark, tmp_path):
    from lakehold.operators.segments import SegmentModel
    from lakehold.streaming.tables import BatchTable, run_once

    users, spend = str(tmp_path / "users"), str(tmp_path / "spend")
    land_users(spark, users, "u1.json", T0, [user(1), user(2)])
    land_spend(spark, spend, "s1.csv", T0, [("1", "Female", "30", "50", "60"), ("2", "Male", "60", "20", "10")])
    p = M.MedallionPipeline(spark, str(tmp_path / "lake"), users, spend)
    p.refresh()
    model = SegmentModel(bounds={"age": (18, 70), "annual_income": (15, 137), "spending_core": (1, 99)},
                         centroids=[[5, 5, 1], [5, 5, 4], [5, 5, 7], [5, 5, 9]])
    out = BatchTable(spark, str(tmp_path / "lake" / "users_gold_segmented"))

    def process(batch, batch_id):
        out.write(batch.withColumn("segment", model.segment()), batch_id)

    for _ in range(2):  # the second run finds nothing new on the same checkpoint
        run_once(p.gold.read_stream(), process, str(tmp_path / "lake" / "_checkpoints" / "segmented"))
    got = sorted((r.id, r.segment) for r in out.read().collect())
    assert got == [(1, "large_spenders"), (2, "small_spenders")]


def test_spend_reaches_gold_whichever_side_lands_first(spark, tmp_path):
    """Every pair of a user row and a spend row appears once, over several refreshes."""
    users, spend = str(tmp_path / "u"), str(tmp_path / "s")
    full = ("Male", "30", "40", "50")
    land_users(spark, users, "u1.json", T0, [user(1), user(2)])
    land_spend(spark, spend, "s1.csv", T0, [("1", *full)])
    p = M.MedallionPipeline(spark, str(tmp_path / "lake"), users, spend)
    assert sorted(r.id for r in p.refresh().collect()) == [1]
    land_spend(spark, spend, "s2.csv", T0 + dt.timedelta(days=1), [("2", *full), ("3", *full)])
    assert sorted(r.id for r in p.refresh().collect()) == [1, 2]
    land_users(spark, users, "u2.json", T0 + dt.timedelta(days=2), [user(3), user(1)])
    land_spend(spark, spend, "s3.csv", T0 + dt.timedelta(days=2), [("1", *full)])
    assert sorted(r.id for r in p.refresh().collect()) == [1, 1, 1, 1, 2, 3]
    assert p.refresh().count() == 6
