"""Layout jobs keep rows and make files skippable."""

from pyspark.sql import functions as F

from lakehold.operators.layout import compact_table, file_ranges, write_clustered_partitions, zorder
from lakehold.plans.catalog_jobs import new_database, register_folder
from lakehold.streaming.tables import BatchTable, run_once


def touched(df, col, value):
    r = file_ranges(df, [col])
    return r.where((F.col(f"{col}_min") <= value) & (F.col(f"{col}_max") >= value)).count()


def test_zorder_skips_on_both_columns(spark, tmp_path):
    data = spark.range(0, 40000).select(
        F.concat(F.lit("n"), F.lpad(((F.col("id") * 7919) % 200).cast("string"), 3, "0")).alias("firstname"),
        F.lpad(((F.col("id") * 104729) % 997).cast("string"), 5, "0").alias("postcode"))
    z, by_post, by_name = str(tmp_path / "z"), str(tmp_path / "p"), str(tmp_path / "n")
    zorder(data, ["firstname", "postcode"], 16).write.parquet(z)
    data.repartitionByRange(16, "postcode").sortWithinPartitions("postcode").write.parquet(by_post)
    data.repartitionByRange(16, "firstname").sortWithinPartitions("firstname").write.parquet(by_name)
    zdf = spark.read.parquet(z)
    assert zdf.count() == 40000
    assert zdf.exceptAll(data).count() == 0
    assert touched(zdf, "firstname", "n100") < touched(spark.read.parquet(by_post), "firstname", "n100")
    assert touched(zdf, "postcode", "00500") < touched(spark.read.parquet(by_name), "postcode", "00500")


def test_compaction_rewrites_into_few_files(spark, tmp_path):
    src = str(tmp_path / "small")
    spark.range(0, 5000).repartition(40).write.parquet(src)
    db = "layout_test_db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path}/db'")
    spark.sql(f"CREATE TABLE {db}.t (id BIGINT) USING parquet LOCATION '{src}'")
    before = sorted(r.id for r in spark.table(f"{db}.t").collect())
    assert compact_table(spark, f"{db}.t") == 1
    files = spark.table(f"{db}.t").select(F.input_file_name()).distinct().count()
    assert files == 1
    assert sorted(r.id for r in spark.table(f"{db}.t").collect()) == before


def test_partitioned_write_spreads_a_hot_value_and_keeps_nulls(spark, tmp_path):
    from lakehold.operators.layout import write_partitioned

    df = spark.range(0, 9000).select("id", F.when(F.col("id") % 3 == 0, None)
                                     .otherwise(F.when(F.col("id") < 6000, 2020).otherwise(2021)).alias("year"))
    out = str(tmp_path / "by_year")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4k")  # tiny target size so this small input counts as skewed
    try:
        write_partitioned(df, out, "year")
    finally:
        spark.conf.set(key, before)
    back = spark.read.parquet(out)
    assert back.count() == 9000
    assert back.where(F.col("year").isNull()).count() == 3000
    per_year = back.select("year", F.col("_metadata.file_path").alias("f")).groupBy("year").agg(
        F.countDistinct("f").alias("files")).collect()
    assert max(r.files for r in per_year) > 1


def test_zorder_tells_texts_with_a_long_common_start_apart(spark):
    start = "https://shop.example/products/"
    rows = [(f"{start}{k:04d}", (k * 37) % 512) for k in range(512)] + [(None, 0)]
    out = zorder(spark.createDataFrame(rows, "url string, n int"), ["url", "n"], files=8)
    spans = [r for r in out.groupBy(F.spark_partition_id()).agg(F.min("url").alias("low"), F.max("url").alias("high")).collect() if r.low]
    widths = [int(r.high[-4:]) - int(r.low[-4:]) for r in spans]
    assert out.count() == len(rows)
    assert sum(widths) / len(widths) < 300


def test_clustered_partitions_skip_on_all_three_columns(spark, tmp_path):
    """One postcode holds a quarter of all rows, and names differ from year to year."""
    data = spark.range(0, 40000).selectExpr(
        "if(id % 7 = 0, NULL, 2020 + id % 3) AS year", "concat('https://shop/', id % 3, '/n', lpad(id * 7919 % 211, 3, '0')) AS name",
        "if(id % 4 = 1, '00500', lpad(id * 104729 % 997, 5, '0')) AS code")
    write_clustered_partitions(data, str(tmp_path / "t"), "year", "name", "code", 600)
    table = spark.read.parquet(str(tmp_path / "t"))
    assert table.select(data.columns).exceptAll(data).isEmpty() and table.count() == 40000
    for year, name in ((2020, "https://shop/0/n100"), (2021, "https://shop/1/n100")):
        here = table.where(F.col("year") == year)
        files = here.select("_metadata.file_path").distinct().count()
        assert files > 10
        assert all(touched(here, column, value) < files / 2 for column, value in (("name", name), ("code", "00400"), ("code", "00500")))


def test_compacted_table_keeps_growing(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), BatchTable(spark, str(tmp_path / "t"), "id long")

    def land(first: int) -> None:
        spark.range(first, first + 100, 1, 4).write.mode("append").parquet(landing)
        stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(landing)
        run_once(stream, table.write, str(tmp_path / "checkpoint"))

    def ids() -> list[int]:
        return sorted(r.id for r in table.read().collect())

    def files() -> int:
        return table.read().select(F.input_file_name()).distinct().count()

    land(0)
    assert files() == 4 and table.compact() == 1 and files() == 1 and ids() == list(range(100))
    assert table.compact() == 0
    land(100)
    assert ids() == list(range(200)) and files() == 5
    assert table.read(before=2).count() == 50 and table.read(since=4).count() == 100
    assert table.compact() == 1 and files() == 1 and ids() == list(range(200))
    out = BatchTable(spark, str(tmp_path / "downstream"), "id long")
    run_once(table.read_stream(), out.write, str(tmp_path / "downstream-checkpoint"))
    assert out.read().count() == 200


def test_folders_become_tables_once(spark, tmp_path):
    folder, before = str(tmp_path / "data"), spark.catalog.currentDatabase()
    spark.range(5).selectExpr("id AS b", "id AS a").write.parquet(f"{folder}/one")
    spark.catalog.setCurrentDatabase(new_database(spark, "folder_tables"))
    try:
        assert [tuple(r) for r in register_folder(spark, folder).collect()] == [("one", ["a", "b"], 5)]
        spark.range(2).write.parquet(f"{folder}/two")
        assert sorted(tuple(r) for r in register_folder(spark, folder).collect()) == [("one", ["a", "b"], 5), ("two", ["id"], 2)]
        spark.sql("DROP TABLE one")
        assert spark.read.parquet(f"{folder}/one").count() == 5 and register_folder(spark, folder).count() == 2
    finally:
        spark.catalog.setCurrentDatabase(before)
