"""Jobs over users and spend: ingestion, refinement, gold joins and their reports.

Each job takes ``(spark, source_dir)``, reads the landing logs ``user_landing`` and
``spend_landing`` from ``source_dir`` and returns a DataFrame.  Jobs whose purpose is a
table (bronze, silver, gold) run the incremental pipeline into a fresh workspace and
return the table read back; report jobs apply the same transforms in batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.functions.columns import try_cast
from lakehold.plans import medallion as M
from lakehold.runtime import checkpoint_root, table_path
from lakehold.sources.landing import first_landing, landed_files
from lakehold.sources.users import field_kinds, infer_field_types, rescue_reasons

LANDED_TABLES = [
    "user_landing", "spend_landing", "user_updates", "customer_changes",
    "transaction_changes", "flow_events", "store_sales",
]


# ---------------------------------------------------------------- batch views of the layers

def bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.bronze_users(M.user_landing(spark, source_dir))


def spend_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.silver_spend(M.spend_landing(spark, source_dir))


def gold_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = M.silver_users_titlecase(bronze(spark, source_dir))
    return M.gold_users_inner(silver, spend_silver(spark, source_dir))


def gold_checked(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = M.silver_users_typed(bronze(spark, source_dir))
    return M.gold_users_checked(silver, spend_silver(spark, source_dir))


# ---------------------------------------------------------------- ingestion and refinement jobs

def users_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run-once incremental load of landed user files into bronze; returns the bronze table."""
    p = M.pipeline_for(spark, source_dir, "users-bronze")
    p.ingest_users()
    return p.bronze_rows()


def ingest_backfill(spark: SparkSession, source_dir: str,
                    start_at: dt.datetime = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Bronze load that starts at ``start_at``: files first landed earlier are never read."""
    p = M.pipeline_for(spark, source_dir, "users-backfill", start_at=start_at)
    p.ingest_users()
    return p.bronze_rows()


def users_silver_titlecase(spark: SparkSession, source_dir: str) -> DataFrame:
    p = M.pipeline_for(spark, source_dir, "users-silver-titlecase")
    p.ingest_users()
    p.refine_users_titlecase()
    return p.silver_titlecase.read()


def users_silver_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    p = M.pipeline_for(spark, source_dir, "users-silver-typed")
    p.ingest_users()
    p.refine_users_typed()
    return p.silver.read()


def spend_silver_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run-once incremental load of landed spend files, at most ten per micro-batch."""
    p = M.pipeline_for(spark, source_dir, "spend-silver", spend_files_per_batch=10)
    p.ingest_spend()
    return p.spend.read()


def users_gold_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend is loaded first, then title-cased users stream against the spend table."""
    p = M.pipeline_for(spark, source_dir, "users-gold-inner")
    p.ingest_spend()
    p.ingest_users()
    p.refine_users_titlecase()
    p.build_gold_inner()
    return p.gold_inner.read()


def users_gold_checked(spark: SparkSession, source_dir: str) -> DataFrame:
    p = M.pipeline_for(spark, source_dir, "users-gold-checked")
    p.ingest_spend()
    p.ingest_users()
    p.refine_users_typed()
    p.build_gold_checked()
    return p.gold.read()


def medallion_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One scheduled refresh of all four user tables with rules and an event log."""
    return M.pipeline_for(spark, source_dir, "medallion").refresh()


# ---------------------------------------------------------------- reports over bronze users

def count_by_postcode(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze(spark, source_dir).groupBy("postcode").agg(F.count(F.lit(1)).alias("c"))


def rank_postcodes(bronze_rows: DataFrame, n: int = 10) -> DataFrame:
    """The n most common postcodes; ties by postcode ascending, NULL after all others."""
    counts = bronze_rows.groupBy("postcode").agg(F.count(F.lit(1)).alias("c"))
    return counts.orderBy(F.desc("c"), F.asc_nulls_last("postcode")).limit(n)


def top_postcodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """From landed files through a run-once bronze load to the ten largest postcodes."""
    p = M.pipeline_for(spark, source_dir, "top-postcodes")
    p.ingest_users()
    return rank_postcodes(p.bronze_rows())


def approx_top_postcodes(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Postcodes holding at least ``min_share`` of bronze rows.

    Postcodes are a bounded domain, so the exact grouped count (partial aggregation on
    every map task) is as cheap as a sketch and has no error.
    """
    # The grouped counts are small; checkpointing them cuts the lineage so the total and
    # the filter read them back instead of parsing bronze twice.
    checkpoint_root(spark)
    counts = count_by_postcode(spark, source_dir).checkpoint()
    total = counts.agg(F.sum("c")).first()[0] or 0
    out = counts.where(F.col("c") >= F.lit(min_share * total))
    return out.select("postcode", F.col("c").cast("bigint").alias("c"))


def rescue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = first_landing(M.user_landing(spark, source_dir))
    return rescue_reasons(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def infer_schema_sample(spark: SparkSession, source_dir: str, n_files: int = 10) -> DataFrame:
    """Field names and inferred types from the first ``n_files`` landed files (by name)."""
    lines = M.user_landing(spark, source_dir)
    files = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").limit(n_files).collect()]
    # At most n_files names: an IN filter the Parquet scan applies (row groups skipped).
    sample = first_landing(lines.where(F.col("file_name").isin(files)))
    return infer_field_types(field_kinds(sample))


def scan_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Query a folder of JSON files directly, with a schema inferred from all lines.

    Inference runs over every line as a distributed aggregation (one row per field name
    comes back).  Of names that differ only in case (``email`` and ``Email``) the lower-case one keeps
    its name and the others get a number (``Email_2``), so no value is lost in a case-insensitive
    session.  Lines that are not JSON objects land in ``_corrupt_record``.
    """
    lines = spark.read.text(folder).select(F.col("value").alias("body"))
    types = {r.field_name: r.data_type for r in infer_field_types(field_kinds(lines)).collect()}
    record = F.from_json("body", "map<string,string>")
    columns, seen = [], {}
    for name in sorted(types, key=lambda n: (n.lower(), n != n.lower(), n)):
        seen[name.lower()] = n = seen.get(name.lower(), 0) + 1
        columns.append(F.col("_record").getItem(name).try_cast(types[name]).alias(name if n == 1 else f"{name}_{n}"))
    corrupt = F.when(F.col("_record").isNull(), F.col("body")).alias("_corrupt_record")
    return lines.select("body", record.alias("_record")).select(*columns, corrupt)


# ---------------------------------------------------------------- reports over spend

def spend_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose spend rows carry two or more distinct feature tuples (NULLs equal)."""
    s = spend_silver(spark, source_dir).where(F.col("id").isNotNull())
    tuples = s.groupBy("id", *M.SPEND_FEATURES).agg(F.count(F.lit(1)).alias("n"))
    per_id = tuples.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"), F.sum("n").cast("bigint").alias("rows"))
    return per_id.where(F.col("versions") >= 2)


def approx_spend_quantiles(spark: SparkSession, source_dir: str,
                           quantiles: tuple = (0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Quartiles of age, income and score; rank error at most n/accuracy."""
    feats = ["age", "annual_income", "spending_core"]
    s = spend_silver(spark, source_dir)
    qs = F.array(*[F.lit(q) for q in quantiles])
    row = s.agg(*[F.percentile_approx(f, qs, accuracy).alias(f) for f in feats])
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("values")) for f in feats])).alias("s"))
    out = stacked.select("s.feature", F.posexplode("s.values").alias("i", "value"))
    out = out.withColumn("q", F.element_at(qs, F.col("i") + 1))
    return out.select("feature", F.col("q").cast("double"), F.col("value").cast("double"))


# ---------------------------------------------------------------- gold reports

def filter_compare(spark: SparkSession, source_dir: str, threshold: int = 50000) -> DataFrame:
    """Gold users whose postcode, read as a plain decimal number, exceeds ``threshold``."""
    g = gold_inner(spark, source_dir)
    text = F.trim("postcode")
    plain = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    value = F.when(plain, try_cast(text, "decimal(38,9)"))
    return g.where(F.coalesce(value > F.lit(threshold), F.lit(False)))


# ---------------------------------------------------------------- landing inventory

def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [
        spark.read.parquet(table_path(source_dir, t)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), F.col("rows").cast("bigint"))
        for t in LANDED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    def rd(t):
        return spark.read.parquet(table_path(source_dir, t))
    return (
        landed_files(rd("user_landing"), "user_landing", True)
        .unionByName(landed_files(rd("spend_landing"), "spend_landing", True))
        .unionByName(landed_files(rd("customer_changes"), "customer_changes", False))
        .unionByName(landed_files(rd("transaction_changes"), "transaction_changes", False))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

# Bronze lines: each file at its earliest landing, each (file, line) once.
_BRONZE_LINES = """
WITH landed AS (
  SELECT file_name, line_no, body, arrived_at, min(arrived_at) OVER (PARTITION BY file_name) AS first_at
  FROM user_landing),
lines AS (
  SELECT file_name, line_no, max(body) AS body FROM landed WHERE arrived_at = first_at
  GROUP BY file_name, line_no),
objs AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj FROM lines)
"""

LANDED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows FROM {t}" for t in LANDED_TABLES)

BRONZE_POSTCODE_COUNTS = _BRONZE_LINES + """
SELECT CASE WHEN is_obj THEN json_extract_string(body, '$.postcode') END AS postcode, count(*)::BIGINT AS c
FROM objs GROUP BY 1
"""

TOP_TEN_POSTCODES = "SELECT * FROM (" + BRONZE_POSTCODE_COUNTS + ") ORDER BY c DESC, postcode ASC NULLS LAST LIMIT 10"

RESCUE_REASON_COUNTS = _BRONZE_LINES + """,
typed AS (SELECT *, CASE WHEN is_obj THEN json_type(body, '$.id') END AS id_type FROM objs),
reasons AS (
  SELECT 'malformed' AS reason FROM typed WHERE NOT is_obj
  UNION ALL
  SELECT 'unknown:' || k FROM (SELECT unnest(json_keys(CASE WHEN is_obj THEN body END)) AS k FROM typed)
  WHERE k NOT IN ('id', 'email', 'firstname', 'lastname', 'address', 'city', 'postcode',
                  'creation_date', 'last_activity_date', 'last_ip', 'loyalty_tier')
  UNION ALL
  SELECT 'bad_id' FROM typed
  WHERE id_type IS NOT NULL AND id_type <> 'NULL' AND NOT (
    id_type IN ('UBIGINT', 'BIGINT')
    OR (id_type = 'DOUBLE' AND CASE WHEN id_type = 'DOUBLE' THEN json_extract(body, '$.id')::DOUBLE
                                    = floor(json_extract(body, '$.id')::DOUBLE) END))
)
SELECT reason, count(*)::BIGINT AS lines FROM reasons GROUP BY reason
"""

LANDED_FILE_INVENTORY = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, file_name, {lines}::BIGINT AS lines,
       count(DISTINCT arrived_at)::BIGINT AS deliveries, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at FROM {t} GROUP BY file_name"""
    for t, lines in [("user_landing", "count(DISTINCT line_no)"), ("spend_landing", "count(DISTINCT line_no)"),
                     ("customer_changes", "count(*)"), ("transaction_changes", "count(*)")])

# Spend silver with the int hint: trimmed whole-number text, else NULL.
_SPEND_SILVER = """
WITH landed AS (
  SELECT *, min(arrived_at) OVER (PARTITION BY file_name) AS first_at FROM spend_landing),
rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY id DESC NULLS LAST,
             gender DESC NULLS LAST, age DESC NULLS LAST, annual_income DESC NULLS LAST,
             spending_core DESC NULLS LAST) AS rn
    FROM landed WHERE arrived_at = first_at)
  WHERE rn = 1),
silver AS (
  SELECT """ + ", ".join(
    f"CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.0*)?$') "
    f"THEN TRY_CAST(TRY_CAST(trim({c}) AS DECIMAL(38,9)) AS INTEGER) END AS {c}"
    for c in ["id", "age", "annual_income", "spending_core"]) + """, gender FROM rows)
"""

CONFLICTING_SPEND_USERS = _SPEND_SILVER + """
SELECT id, count(*)::BIGINT AS versions, sum(n)::BIGINT AS rows
FROM (SELECT id, gender, age, annual_income, spending_core, count(*) AS n FROM silver
      WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING count(*) >= 2
"""

# Bronze user fields (all but the rescued text itself) and whether the line was rescued.
BRONZE_FIELDS = _BRONZE_LINES + """,
typed AS (SELECT *, CASE WHEN is_obj THEN json_type(body, '$.id') END AS id_type FROM objs),
parsed AS (
  SELECT *,
    CASE WHEN id_type IN ('UBIGINT', 'BIGINT') THEN json_extract(body, '$.id')::BIGINT
         WHEN id_type = 'DOUBLE' AND json_extract(body, '$.id')::DOUBLE = floor(json_extract(body, '$.id')::DOUBLE)
         THEN json_extract(body, '$.id')::DOUBLE::BIGINT END AS id_value,
    CASE WHEN is_obj THEN len(list_filter(json_keys(body), lambda k: k NOT IN (
      'id', 'email', 'firstname', 'lastname', 'address', 'city', 'postcode', 'creation_date',
      'last_activity_date', 'last_ip', 'loyalty_tier'))) END AS n_unknown
  FROM typed)
SELECT id_value AS id, """ + ", ".join(
    f"CASE WHEN is_obj THEN json_extract_string(body, '$.{c}') END AS {c}"
    for c in ["email", "firstname", "lastname", "address", "city", "postcode", "creation_date",
              "last_activity_date", "last_ip", "loyalty_tier"]) + """,
  NOT (is_obj AND n_unknown = 0 AND (id_type IS NULL OR id_type = 'NULL' OR id_value IS NOT NULL)) AS rescued
FROM parsed
"""

# Typed silver users: int id (NULL outside the int range), SHA-1 email, parsed dates.
SILVER_USERS_TYPED = """
SELECT TRY_CAST(id AS INTEGER) AS id, sha1(email) AS email, firstname, lastname, address, city, postcode,
       try_strptime(creation_date, '%m-%d-%Y %H:%M:%S') AS creation_date,
       try_strptime(last_activity_date, '%m-%d-%Y %H:%M:%S') AS last_activity_date, last_ip
FROM (""" + BRONZE_FIELDS + """) AS bronze
"""


def _title_sql(col: str) -> str:
    """Lower-case, then upper-case the first character of every space-separated word."""
    return (f"array_to_string(list_transform(string_split(lower({col}), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")


# Title-cased silver users: names title-cased, SHA-1 email, parsed dates, loyalty tier kept.
SILVER_USERS_TITLECASE = """
SELECT id, sha1(email) AS email, """ + _title_sql("firstname") + " AS firstname, " + _title_sql("lastname") + """ AS lastname,
       address, city, postcode,
       try_strptime(creation_date, '%m-%d-%Y %H:%M:%S') AS creation_date,
       try_strptime(last_activity_date, '%m-%d-%Y %H:%M:%S') AS last_activity_date, last_ip, loyalty_tier
FROM (""" + BRONZE_FIELDS + """) AS bronze
"""

# Gold users: title-cased silver users joined to spend silver on equal ids.
GOLD_USERS_INNER = """
SELECT u.*, s.gender, s.age, s.annual_income, s.spending_core
FROM (""" + SILVER_USERS_TITLECASE + """) AS u
JOIN (""" + _SPEND_SILVER + """ SELECT * FROM silver) AS s ON u.id = s.id
"""

# Gold users whose postcode, read as a plain decimal number, exceeds 50000.
GOLD_USERS_POSTCODE_OVER_50000 = "SELECT * FROM (" + GOLD_USERS_INNER + """) AS g
WHERE regexp_matches(trim(postcode), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
  AND TRY_CAST(trim(postcode) AS DECIMAL(38,9)) > 50000
"""

_KNOWN_FIELDS = ("'id', 'email', 'firstname', 'lastname', 'address', 'city', 'postcode', 'creation_date', "
                 "'last_activity_date', 'last_ip', 'loyalty_tier'")

# Bronze users in full: the unplaced fields (unknown names, a non-whole id) as a JSON
# object of their text in line order, or the whole line when it is not a JSON object.
BRONZE_USERS = """
WITH f AS (""" + BRONZE_FIELDS.replace(
    "  NOT (is_obj AND n_unknown = 0", "  body, is_obj, id_type, id_value AS idv,\n  NOT (is_obj AND n_unknown = 0") + """),
r AS (
  SELECT *, CASE WHEN NOT is_obj THEN body
    WHEN rescued THEN '{' || array_to_string(list_transform(
      list_filter(json_keys(body), lambda k: k NOT IN (""" + _KNOWN_FIELDS + """)
                  OR (k = 'id' AND id_type IS NOT NULL AND id_type <> 'NULL' AND idv IS NULL)),
      lambda k: to_json(k) || ':' || coalesce(to_json(json_extract_string(body, '$."' || k || '"')), 'null')),
      ',') || '}' END AS _rescued_data
  FROM f)
SELECT id, email, firstname, lastname, address, city, postcode, creation_date, last_activity_date, last_ip,
       loyalty_tier, _rescued_data FROM r
"""

# The ten declared user columns of bronze users, for the typed Parquet and ORC tables.
BRONZE_USER_TABLE = ("SELECT id, email, firstname, lastname, address, city, postcode, creation_date, "
                     "last_activity_date, last_ip FROM (" + BRONZE_USERS + ")")

# Bronze users of the files whose earliest landing is on or after 2024-02-01 UTC.
BRONZE_USERS_SINCE_FEBRUARY = BRONZE_USERS.replace(
    "FROM landed WHERE arrived_at = first_at",
    "FROM landed WHERE arrived_at = first_at AND first_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'")

# Spend silver: int-hinted values and the rescued original text as a JSON object.
SPEND_SILVER_ROWS = _SPEND_SILVER.replace("""silver AS (
  SELECT """, """silver AS (
  SELECT rows.id AS id_text, rows.age AS age_text, rows.annual_income AS income_text,
         rows.spending_core AS score_text, """) + """,
flagged AS (
  SELECT *, list_filter([""" + ", ".join(
    f"CASE WHEN {t} IS NOT NULL AND trim({t}) <> '' AND {c} IS NULL THEN to_json('{c}') || ':' || to_json({t}) END"
    for c, t in [("id", "id_text"), ("age", "age_text"), ("annual_income", "income_text"),
                 ("spending_core", "score_text")]) + """], lambda x: x IS NOT NULL) AS parts
  FROM silver)
SELECT id, gender, age, annual_income, spending_core,
       CASE WHEN len(parts) > 0 THEN '{' || array_to_string(parts, ',') || '}' END AS _rescued_data
FROM flagged
"""

# Checked gold users: typed silver users LEFT JOIN spend, rows lacking a feature dropped.
GOLD_USERS_CHECKED = """
SELECT u.*, s.gender, s.age, s.annual_income, s.spending_core, s._rescued_data
FROM (""" + SILVER_USERS_TYPED + """) AS u LEFT JOIN (""" + SPEND_SILVER_ROWS + """) AS s ON u.id = s.id
WHERE s.age IS NOT NULL AND s.annual_income IS NOT NULL AND s.spending_core IS NOT NULL
"""

# Field types inferred from the first ten landed files (by name), Spark JSON-style.
SAMPLE_FIELD_TYPES = _BRONZE_LINES.replace(
    "FROM landed WHERE arrived_at = first_at",
    "FROM landed WHERE arrived_at = first_at AND file_name IN "
    "(SELECT DISTINCT file_name FROM user_landing ORDER BY file_name LIMIT 10)") + """,
kv AS (SELECT unnest(json_keys(CASE WHEN is_obj THEN body END)) AS k, body FROM objs),
kinds AS (
  SELECT k, CASE json_type(body, '$."' || k || '"')
      WHEN 'NULL' THEN 'null' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'fractional' WHEN 'VARCHAR' THEN 'string' ELSE 'other' END AS kind
  FROM kv)
SELECT k AS field_name,
  CASE WHEN count(*) FILTER (WHERE kind IN ('string', 'other')) = 0
            AND count(*) FILTER (WHERE kind = 'fractional') = 0
            AND count(*) FILTER (WHERE kind = 'integer') > 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE kind IN ('string', 'other')) = 0
            AND count(*) FILTER (WHERE kind = 'fractional') > 0 THEN 'double'
       ELSE 'string' END AS data_type
FROM kinds GROUP BY k
"""

# Postcodes holding at least 1% of bronze rows, with their exact counts.
HEAVY_HITTER_POSTCODES = ("WITH counts AS (" + BRONZE_POSTCODE_COUNTS + ") SELECT postcode, c FROM counts "
                          "WHERE c >= 0.01 * (SELECT sum(c) FROM counts)")
