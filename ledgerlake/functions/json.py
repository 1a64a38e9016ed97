"""Column expressions for a schemaless JSON feed, built on Spark's VARIANT type.

A payload is *usable* when its bytes are valid UTF-8 and the whole text, apart
from JSON white space (space, tab, CR, LF) around it, is one JSON object.
``try_parse_json`` alone is not enough: it returns the first value of a text and
ignores whatever follows it. So the text is parsed as the first element of an
array that ends with the text's own hash: if the second element is that hash,
the text was exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_WHITESPACE = " \t\r\n"

# White space of any kind at either end of a text.
OUTER_SPACE = r"(?U)^\s+|\s+\z"

# Reasons a message cannot be used, in the order they are tested.
REASONS = ("null_value", "not_utf8", "not_json", "not_object")


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, null, object, array.

    A SQL NULL (a missing field) gives NULL.
    """
    s = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_json_integer(value: Column) -> Column:
    """True when a VARIANT number was written without fraction or exponent."""
    return F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def decode_payload(df: DataFrame, value: str = "value", repair_utf8: bool = False) -> DataFrame:
    """Add ``doc`` (VARIANT object, NULL unless usable), ``usable`` and ``reason``.

    With ``repair_utf8`` each invalid byte becomes U+FFFD before parsing, as a
    lenient string decoder does; otherwise invalid UTF-8 makes the payload
    unusable. The work is staged over separate projections so that the parse
    runs once per row and stays inside generated code.
    """
    raw = F.col(value).cast("string")
    staged = df.withColumns(
        {
            "_valid": F.is_valid_utf8(raw),
            "_text": F.make_valid_utf8(raw) if repair_utf8 else raw,
        }
    )
    text = F.col("_text")
    staged = staged.withColumn("_hash", F.when(F.lit(repair_utf8) | F.col("_valid"), F.sha2(text, 256)))
    staged = staged.withColumn(
        "_pair", F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.col("_hash"), F.lit('"]')))
    )
    one_value = F.coalesce(F.try_variant_get("_pair", "$[1]", "string") == F.col("_hash"), F.lit(False))
    staged = staged.withColumn("_whole", one_value)
    is_object = F.ltrim(text, F.lit(JSON_WHITESPACE)).startswith("{")
    staged = staged.withColumn("usable", F.col("_whole") & is_object)
    reason = (
        F.when(F.col(value).isNull(), "null_value")
        .when(F.lit(not repair_utf8) & ~F.col("_valid"), "not_utf8")
        .when(F.col("usable"), F.lit(None).cast("string"))
        .when(F.col("_whole"), "not_object")
        .otherwise("not_json")
    )
    doc = F.when(F.col("usable"), F.try_variant_get("_pair", "$[0]", "variant"))
    return staged.withColumns({"doc": doc, "reason": reason}).drop("_valid", "_text", "_hash", "_pair", "_whole")


def keep_rows(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``, without a Filter node.

    A filter on an expensive derived column would be pushed below the
    projection that computes it and evaluated twice. A generator that emits
    zero or one row keeps the expression in a single projection.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def field(doc: Column, name: str) -> Column:
    """A top-level field of a VARIANT object: VARIANT, NULL when missing.

    An explicit JSON null is a VARIANT null, not a SQL NULL, so presence and
    null stay distinguishable.
    """
    path = "$." + name if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"
    return F.try_variant_get(doc, path, "variant")


def as_text(value: Column) -> Column:
    """The VARIANT value if it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_number(value: Column) -> Column:
    """The VARIANT value as DOUBLE if it is a JSON number, else NULL."""
    return F.when(json_kind(value) == "number", F.try_variant_get(value, "$", "double"))


def as_decimal(value: Column, precision: int = 38, scale: int = 10) -> Column:
    """The VARIANT value as an exact DECIMAL if it is a JSON number, else NULL."""
    return F.when(
        json_kind(value) == "number",
        F.try_variant_get(value, "$", f"decimal({precision},{scale})"),
    )


def as_integer(value: Column) -> Column:
    """A JSON integer, or a string that trimmed is only digits, as BIGINT."""
    s = F.try_variant_get(value, "$", "string")
    trimmed = F.regexp_replace(s, OUTER_SPACE, "")
    return (
        F.when(is_json_integer(value), F.try_variant_get(value, "$", "bigint"))
        .when(
            (F.schema_of_variant(value) == "STRING") & trimmed.rlike(r"^[0-9]+\z"),
            trimmed.try_cast("bigint"),
        )
    )


def strict_json_integer(value: Column) -> Column:
    """The VARIANT value as BIGINT only if it is a JSON integer."""
    return F.when(is_json_integer(value), F.try_variant_get(value, "$", "bigint"))


ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def as_instant(value: Column) -> Column:
    """A JSON string of the form yyyy-MM-ddTHH:mm:ss[.fff](Z|+hh:mm) as TIMESTAMP."""
    s = as_text(value)
    return F.when(s.rlike(ISO_INSTANT), s.try_cast("timestamp"))


def object_entries(doc: Column) -> Column:
    """The top-level members of a VARIANT object as MAP<STRING, VARIANT>."""
    return F.try_variant_get(doc, "$", "map<string,variant>")
