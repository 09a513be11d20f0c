"""Strict parsing of JSON Lines exports.

Spark's JSON reader coerces numbers to strings, accepts single quotes and ignores content after
the first value. Lines are parsed as variants instead, which preserve each value's JSON type. The
variant parser rejects nesting deeper than 1,000 levels, numbers over 1,000 digits and field names
over 50,000 characters, so such lines are treated as malformed and quarantined with their raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from quaymark.functions.rows import all_of
from quaymark.functions.text import is_blank

LOADED = "loaded"
STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'


def parse_json_objects(df: DataFrame, text_column: str) -> DataFrame:
    """Parse each line into a variant column, `_object`, null unless it is exactly one JSON object.

    To detect trailing content, the line is wrapped in an array as `[line, hash(line)]`. The hash
    is parsed as the second element only if the line contains a single value and nothing else.
    """
    sentinel = xxhash64(text_column)
    wrapped = concat(lit("["), text_column, lit(","), sentinel.cast("string"), lit("]"))
    is_single_value = try_variant_get("_parsed", "$[1]", "bigint") == sentinel
    is_object = col(text_column).rlike(r"\A\s*\{")
    return (
        df.withColumn("_parsed", when(is_object, try_parse_json(wrapped)))
        .withColumn(
            "_object",
            when(is_single_value, try_variant_get("_parsed", "$[0]", "variant")),
        )
        .drop("_parsed")
    )


def json_type(variant_type: Column) -> Column:
    """Map a `schema_of_variant` result to string, number, boolean, array, object or null."""
    return (
        when(variant_type == "VOID", "null")
        .when(
            variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith("DECIMAL"),
            "number",
        )
        .otherwise(lower(substring_index(variant_type, "<", 1)))
    )


def declared_json_type(data_type: DataType) -> str:
    """Return the JSON type expected for a Spark data type."""
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, BooleanType):
        return "boolean"
    if isinstance(data_type, ArrayType):
        return "array"
    return "object" if isinstance(data_type, StructType | MapType) else "string"


def decode_lines(df: DataFrame, text_column: str, schema: StructType) -> DataFrame:
    """Parse each line against `schema`, adding `outcome` and a column per declared field.

    The outcome is blank, malformed (not exactly one JSON object), bad_type (a declared field has
    the wrong JSON type or is out of range) or loaded. Fields are populated only for loaded lines.
    Missing fields are null, and undeclared fields are ignored.
    """
    variants = {
        name: try_variant_get("_object", f"$['{name}']", "variant")
        for name in schema.names
    }
    variant_types = {f"_kind_{name}": schema_of_variant(name) for name in schema.names}
    typed_values = {field.name: _cast_field(field, text_column) for field in schema}
    outcome = (
        when(isnull(text_column) | is_blank(text_column), "blank")
        .when(isnull("_object"), "malformed")
        .when(all_of(map(_matches_declared_type, schema)), LOADED)
        .otherwise("bad_type")
    )
    fields = [
        when(col("outcome") == LOADED, col(name)).alias(name) for name in schema.names
    ]
    return (
        parse_json_objects(df, text_column)
        .withColumns(variants)
        .withColumns(variant_types | typed_values)
        .withColumn("outcome", outcome)
        .select(*df.columns, "outcome", *fields)
    )


def _cast_field(field: StructField, text_column: str) -> Column:
    """Cast a field's variant value to its declared type.

    The parser stores numbers with an exponent or over 38 digits as doubles, so casting to decimal
    would round twice. For decimal fields, such lines are reparsed with their numbers quoted.
    """
    value = col(field.name).try_cast(field.dataType)
    if not isinstance(field.dataType, DecimalType):
        return value
    quoted = try_parse_json(regexp_replace(text_column, STRING_OR_NUMBER, '"$1$2"'))
    raw_number = try_variant_get(quoted, f"$['{field.name}']", "string")
    is_in_range = F.abs(col(field.name).try_cast("double")).between(1e-40, 1e40)
    needs_reparse = (schema_of_variant(field.name) == "DOUBLE") & is_in_range
    return when(needs_reparse, raw_number.try_cast(field.dataType)).otherwise(value)


def _matches_declared_type(field: StructField) -> Column:
    """Check that a field is missing, null, or of the expected JSON type and cast successfully."""
    variant_type = col(f"_kind_{field.name}")
    if isinstance(field.dataType, IntegralType):
        type_matches = variant_type == "BIGINT"
    else:
        type_matches = json_type(variant_type) == declared_json_type(field.dataType)
    return (
        variant_type.isNull()
        | (variant_type == "VOID")
        | (type_matches & isnotnull(field.name))
    )


def observed_fields(
    df: DataFrame, text_column: str, time_column: str, schema: StructType
) -> DataFrame:
    """Return the line count and first and last seen times per top-level field and JSON type.

    `finding` reports schema drift against `schema`: declared, type_changed or undeclared.
    """
    field_map = col("_object").cast("map<string, variant>")
    field_stats = (
        parse_json_objects(df, text_column)
        .select(time_column, explode(field_map).alias("field_name", "value"))
        .withColumn("kind", schema_of_variant("value"))
        .groupBy("field_name", json_type(col("kind")).alias("json_type"))
        .agg(
            count("*").alias("line_count"),
            F.min(time_column).alias("first_seen"),
            F.max(time_column).alias("last_seen"),
        )
    )
    pairs = [(field.name, declared_json_type(field.dataType)) for field in schema]
    declared = create_map(*[lit(item) for pair in pairs for item in pair])[
        col("field_name")
    ]
    finding = (
        when(declared.isNull(), "undeclared")
        .when(col("json_type").isin(declared, "null"), "declared")
        .otherwise("type_changed")
    )
    return field_stats.withColumn("finding", finding)
