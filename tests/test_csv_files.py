"""Landed CSV files: unknown columns are rescued and column types come from every file."""

import json

from lakehold.plans.medallion import MedallionPipeline


def test_spend_files_keep_unknown_columns_and_broken_lines(spark, tmp_path):
    folder = tmp_path / "spend"
    folder.mkdir()
    (folder / "a.csv").write_text('id,gender,age,annual_income,spending_core\n1.0,Male,30,50,7\n2,,x1,"",8\n')
    pipeline = MedallionPipeline(spark, str(tmp_path / "lake"), str(tmp_path / "none"), str(folder), landing_format="files")
    pipeline.ingest_spend()
    (folder / "b.csv").write_text('coupon,age,Gender,id,spending_core\n"a ""b"",\nc",unknown,F,3,9\n,40,,4,5\n1,2,3\n')
    pipeline.ingest_spend()
    pipeline.ingest_spend()
    rows = {r.id: (r.gender, r.age, r.annual_income, r.spending_core, r._rescued_data) for r in pipeline.spend.read().collect()}
    short = rows.pop(None)
    assert rows == {
        1: ("Male", 30, 50, 7, None), 2: (None, None, None, 8, '{"age":"x1"}'),
        3: (None, None, None, 9, '{"Gender":"F","age":"unknown","coupon":"a \\"b\\",\\nc"}'), 4: (None, 40, None, 5, None)}
    assert json.loads(short[-1]) == {"Gender": "3", "_corrupt_record": "1,2,3", "coupon": "1"} and short[1] == 2
