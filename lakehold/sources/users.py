"""User records from landed JSON lines: bronze parsing, rescue of misfit content,
rescue reasons and schema inference from a sample of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.functions.columns import try_cast

# Fields of a user record, in bronze column order; loyalty_tier arrives with later files.
USER_FIELDS = [
    "id", "email", "firstname", "lastname", "address", "city", "postcode",
    "creation_date", "last_activity_date", "last_ip", "loyalty_tier",
]
# The ten columns of the declared user tables (no loyalty tier).
USER_TABLE_FIELDS = USER_FIELDS[:10]

BRONZE_SCHEMA = (
    "id bigint, email string, firstname string, lastname string, address string, city string, "
    "postcode string, creation_date string, last_activity_date string, last_ip string, "
    "loyalty_tier string, _rescued_data string"
)


def _record_map(body: Column) -> Column:
    """Top-level fields of a JSON object as text (numbers as their text); NULL if not an object."""
    return F.from_json(body, "map<string,string>")


def _id_is_number(body: Column) -> Column:
    """TRUE when the line's ``id`` is a JSON number (a string such as "123" is not)."""
    return F.from_json(body, "struct<id:double>").getField("id").isNotNull()


def _whole_id(is_number: Column, id_text: Column) -> tuple[Column, Column]:
    """(id, bad): id is a JSON integer, or a number with zero fraction, as a bigint.

    A JSON string such as "123" or "x123", a fraction such as 12.5, or a value beyond the
    bigint range is not a whole id; it gives NULL and must be rescued.
    """
    as_dec = try_cast(id_text, "decimal(38,9)")
    whole = as_dec.isNotNull() & (as_dec == F.floor(as_dec))
    # Plain integers, nearly all ids, need no decimal arithmetic.
    value = F.when(is_number, F.coalesce(try_cast(id_text, "bigint"), F.when(whole, try_cast(as_dec, "bigint"))))
    bad = id_text.isNotNull() & value.isNull()
    return value, bad


def parse_user_lines(lines: DataFrame, body_col: str = "body", keep: list[str] | None = None,
                     fields: list[str] | None = None) -> DataFrame:
    """Bronze user rows from raw JSON lines.

    Fields bind by exact, case-sensitive name.  ``_rescued_data`` is NULL for a clean line;
    otherwise it holds the unplaced fields (unknown names, a non-whole id) as a JSON
    object, or the whole line when it is not a JSON object.
    """
    fields = fields or USER_FIELDS
    keep = keep or []
    body = F.col(body_col)
    parsed = lines.select(*keep, body.alias("_body"), _record_map(body).alias("_m"),
                          _id_is_number(body).alias("_num"))
    m = F.col("_m")
    id_value, id_bad = _whole_id(F.col("_num"), m.getItem("id"))
    # The id is judged once per line, not once per field, and fields are gathered only where one is unplaced.
    others = F.map_filter(m, lambda k, v: ~k.isin(fields))
    others_and_id = F.map_filter(m, lambda k, v: ~k.isin([f for f in fields if f != "id"]))
    rescued = (
        F.when(m.isNull(), F.col("_body"))
        .when(id_bad, F.to_json(others_and_id))
        .when(F.exists(F.map_keys(m), lambda k: ~k.isin(fields)), F.to_json(others))
    )
    cols = [id_value.alias("id")] + [m.getItem(f).alias(f) for f in fields if f != "id"]
    return parsed.select(*keep, *cols, rescued.alias("_rescued_data"))


def parse_lines(lines: DataFrame, types: dict[str, str], keep: list[str]) -> DataFrame:
    """Typed rows from raw JSON lines (column ``body``) without losing anything.

    ``_rescued_data`` is NULL for a clean line.  Otherwise it holds the fields that ``types`` lacks, or whose
    value does not fit its type, as a JSON object; or the whole line when it is not a JSON object.
    """
    m = F.col("_m")
    values = {f: try_cast(m.getItem(f), t) for f, t in types.items()}
    # Any text fits a text field.  The other fields are judged once per line, not once per field of it.
    unfit = F.array_compact(F.array(*[F.when(m.getItem(f).isNotNull() & v.isNull(), F.lit(f))
                                      for f, v in values.items() if types[f] != "string"]).cast("array<string>"))
    parsed = lines.select(*keep, F.col("body").alias("_body"), _record_map(F.col("body")).alias("_m")).select(
        "*", unfit.alias("_unfit"))

    def unplaced(k: Column) -> Column:
        return ~k.isin([*types]) | F.array_contains("_unfit", k)

    # Fields are gathered only where one is unplaced.
    rescued = F.when(m.isNull(), F.col("_body")).when(
        F.exists(F.map_keys(m), unplaced), F.to_json(F.map_filter(m, lambda k, v: unplaced(k))))
    return parsed.select(*[v.alias(f) for f, v in values.items()], rescued.alias("_rescued_data"), *keep)


def rescue_reasons(lines: DataFrame, body_col: str = "body", fields: list[str] | None = None) -> DataFrame:
    """One row per (line, reason): 'malformed', 'unknown:<field>' or 'bad_id'."""
    fields = fields or USER_FIELDS
    body = F.col(body_col)
    m = _record_map(body)
    parsed = lines.select(body.alias("_body"), m.alias("_m"), _id_is_number(body).alias("_num"))
    _, id_bad = _whole_id(F.col("_num"), F.col("_m").getItem("id"))
    known = F.array(*[F.lit(f) for f in fields])
    unknown = F.filter(F.map_keys(F.col("_m")), lambda k: ~F.array_contains(known, k))
    reasons = (
        F.when(F.col("_m").isNull(), F.array(F.lit("malformed")))
        .otherwise(
            F.concat(
                F.transform(unknown, lambda k: F.concat(F.lit("unknown:"), k)),
                F.when(id_bad, F.array(F.lit("bad_id"))).otherwise(F.array().cast("array<string>")),
            )
        )
    )
    return parsed.select(F.explode(reasons).alias("reason"))


def field_kinds(lines: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per top-level field name and value kind seen in JSON-object lines.

    Kinds: 'integer' (a JSON integer token), 'fractional' (a number with a fraction or
    exponent), 'string', 'null' or 'other'.  The text map tells integers from fractions
    (``629.0`` keeps its point); the variant map tells numbers from strings.
    """
    body = F.col(body_col)
    text = F.from_json(body, "map<string,string>")
    var = F.try_variant_get(F.try_parse_json(body), "$", "map<string,variant>")
    zipped = F.map_zip_with(
        text, var,
        lambda k, t, v: F.struct(t.alias("text"), F.schema_of_variant(v).alias("vtype")),
    )
    pairs = lines.select(F.explode(zipped).alias("field_name", "kv"))
    vtype = F.col("kv.vtype")
    txt = F.col("kv.text")
    number = vtype.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | vtype.startswith("DECIMAL")
    kind = (
        F.when(txt.isNull() | (vtype == "VOID"), F.lit("null"))
        .when(number & txt.rlike(r"^-?[0-9]+$"), F.lit("integer"))
        .when(number, F.lit("fractional"))
        .when(vtype == "STRING", F.lit("string"))
        .otherwise(F.lit("other"))
    )
    return pairs.select("field_name", kind.alias("kind"))


def infer_field_types(kinds: DataFrame) -> DataFrame:
    """Spark-style JSON type inference per field: bigint, double, or string."""
    agg = kinds.groupBy("field_name").agg(
        F.count_if(F.col("kind") == "integer").alias("n_int"),
        F.count_if(F.col("kind") == "fractional").alias("n_frac"),
        F.count_if(F.col("kind").isin("string", "other")).alias("n_other"),
    )
    data_type = (
        F.when((F.col("n_other") == 0) & (F.col("n_frac") == 0) & (F.col("n_int") > 0), F.lit("bigint"))
        .when((F.col("n_other") == 0) & (F.col("n_frac") > 0), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return agg.select("field_name", data_type.alias("data_type"))
