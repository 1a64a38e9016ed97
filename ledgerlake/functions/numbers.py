"""Number reading and rendering rules of the alert path.

The alert filter reads ``valor_total`` leniently: JSON numbers as they are,
numeric text after trimming (sign, digits with single underscores between
them, fraction, exponent, or ``inf``/``infinity``/``nan`` in any case), ``true``
as 1 and ``false`` as 0, a missing field as 0. Alert fields are stored as the
text a dynamic language prints for the decoded value (:func:`with_python_texts`):
integers in plain digits, other numbers as the shortest round-trip decimal with
``.0`` kept and scientific notation only below 1e-4 or from 1e16,
``True``/``False``/``None``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.json import OUTER_SPACE, json_kind

_DIGITS = r"[0-9](?:_?[0-9])*"
_DECIMAL = rf"(?:(?:{_DIGITS})?\.{_DIGITS}|{_DIGITS}\.?)(?:[eE][+-]?{_DIGITS})?"
NUMERIC_TEXT = rf"^[+-]?(?:{_DECIMAL}|(?i:inf|infinity|nan))$"


def numeric_text_value(s: Column) -> Column:
    """DOUBLE value of numeric text, NULL when the text is not a number literal."""
    trimmed = F.regexp_replace(s, OUTER_SPACE, "")
    return F.when(trimmed.rlike(r"^[+-]?(?i:nan)$"), F.lit(float("nan"))).when(
        trimmed.rlike(NUMERIC_TEXT),
        F.regexp_replace(trimmed, "_", "").try_cast("double"),
    )


def text_reads_as_number(s: Column) -> Column:
    """True when a string would be accepted by the lenient number reading."""
    return F.regexp_replace(s, OUTER_SPACE, "").rlike(NUMERIC_TEXT)


def lenient_amount(value: Column, missing_as: float = 0.0) -> Column:
    """Read a VARIANT field as a number the way the alert filter does.

    Missing gives ``missing_as``; JSON null, objects, arrays and non-numeric
    text give NULL. The result may be NaN or infinite.
    """
    kind = json_kind(value)
    return (
        F.when(value.isNull(), F.lit(missing_as).cast("double"))
        .when(kind == "number", F.try_variant_get(value, "$", "double"))
        .when(kind == "boolean", F.try_variant_get(value, "$", "boolean").cast("double"))
        .when(kind == "string", numeric_text_value(F.try_variant_get(value, "$", "string")))
    )


def above(amount: Column, threshold: float) -> Column:
    """Strictly above the threshold; NaN and NULL never are."""
    return F.coalesce(~F.isnan(amount) & (amount > F.lit(threshold)), F.lit(False))


_SCI = r"^([0-9])(?:\.([0-9]*))?E([+-][0-9]+)$"


def _sci_text(ad: Column, decimals: Column) -> Column:
    """``ad`` in scientific form with ``decimals`` digits after the point."""
    fmt = F.concat(F.lit("%."), decimals.cast("string"), F.lit("E"))
    return F.call_function("format_string", fmt, ad)


def _shortest_sci(d: Column) -> Column:
    """|d| in scientific form with the fewest significant digits that read back
    as the same double.

    Spark's own text of a double round-trips but on some JDKs carries surplus
    digits, so every length up to its own is tried, and the shortest kept.
    """
    ad = F.abs(d)
    mantissa = F.regexp_extract(ad.cast("string"), r"^([0-9.]+)", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"^0+|0+$", "")
    most = F.greatest(F.length(digits), F.lit(1)) - 1
    exact = F.filter(F.sequence(F.lit(0), most), lambda n: _sci_text(ad, n).try_cast("double") == ad)
    return F.when(d.isNotNull(), _sci_text(ad, F.coalesce(F.array_min(exact), most)))


def _sci_parts(sci: Column) -> tuple[Column, Column, Column]:
    """Leading digit, fraction digits without trailing zeros, and exponent."""
    lead = F.regexp_extract(sci, _SCI, 1)
    frac = F.regexp_extract(F.regexp_extract(sci, _SCI, 2), r"^([0-9]*?)0*$", 1)
    exp = F.regexp_extract(sci, _SCI, 3).try_cast("int")
    return lead, frac, exp


def _format_parts(d: Column, lead: Column, frac: Column, exp: Column) -> Column:
    """Dynamic-language text of ``d`` from its shortest digits and exponent."""
    digits = F.concat(lead, frac)
    ndigits = F.length(digits)
    int_part = F.when(
        ndigits <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - ndigits))
    ).otherwise(F.substring(digits, F.lit(1), exp + 1))
    frac_part = F.when(ndigits <= exp + 1, F.lit("0")).otherwise(
        F.substring(digits, exp + 2, F.lit(1 << 20))
    )
    plain_pos = F.concat(int_part, F.lit("."), frac_part)
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci = F.concat(
        lead,
        F.when(frac == "", "").otherwise(F.concat(F.lit("."), frac)),
        F.lit("e"),
        F.when(exp < 0, "-").otherwise("+"),
        F.format_string("%02d", F.abs(exp)),
    )
    body = (
        F.when(F.abs(d) == 0, F.lit("0.0"))
        .when((exp >= 0) & (exp < 16), plain_pos)
        .when((exp < 0) & (exp >= -4), plain_neg)
        .otherwise(sci)
    )
    sign = F.when(d.cast("string").startswith("-"), "-").otherwise("")
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(d), "nan")
        .when(d == float("inf"), "inf")
        .when(d == float("-inf"), "-inf")
        .otherwise(F.concat(sign, body))
    )


def with_float_text(df: DataFrame, source: str, out: str) -> DataFrame:
    """Add ``out``: the shortest round-trip text of DOUBLE column ``source``.

    Plain notation from 1e-4 up to 1e16 with ``.0`` kept, otherwise scientific
    with a signed two-digit exponent (``1e-05``, ``1.5e+16``); the digits are
    the fewest that read back as the same double. Staged over projections so
    each step runs once per row.
    """
    staged = df.withColumn("_e", _shortest_sci(F.col(source)))
    lead, frac, exp = _sci_parts(F.col("_e"))
    staged = staged.withColumns({"_l": lead, "_r": frac, "_x": exp})
    text = _format_parts(F.col(source), F.col("_l"), F.col("_r"), F.col("_x"))
    return staged.withColumn(out, text).drop("_e", "_l", "_r", "_x")


def _fraction_cents(x: Column) -> Column:
    """A fraction from 0 up to 1 in cents, rounded half-even on its exact binary value.

    Scaling by a power of two is exact, so ``m = x * 2^k`` with
    ``k = 53 - floor(log2 x)`` is an integer below 2^55, and ``100 m`` still
    fits a BIGINT. Shifting right by ``k`` gives the cents and the bits shifted
    out decide the rounding exactly. Fractions below 0.001 give 0.
    """
    k = (F.lit(53) - F.floor(F.log2(x))).cast("int")
    prod = (x * F.pow(F.lit(2.0), k)).cast("bigint") * F.lit(100).cast("bigint")
    q = F.call_function("shiftright", prod, k)
    r = prod - F.call_function("shiftleft", q, k)
    half = F.call_function("shiftleft", F.lit(1).cast("bigint"), k - 1)
    rounded = F.when(r > half, q + 1).when(r < half, q).otherwise(q + F.pmod(q, F.lit(2)))
    return F.when(x < 0.001, F.lit(0).cast("bigint")).otherwise(rounded)


_HIGH_UNIT = 2**62


def money_text(x: Column, width: int = 9) -> Column:
    """``x`` with two decimals (exact half-even), right-aligned to ``width``, never cut.

    The whole part is put together as a DECIMAL from multiples of 2^62 and the
    rest, both exact. From 2^125 on, beyond any DECIMAL, the digits after the
    17th are zeros.
    """
    ax = F.abs(x)
    high = F.floor(ax / float(_HIGH_UNIT))
    rest = ax - high * float(_HIGH_UNIT)
    low = F.floor(rest)
    cents = _fraction_cents(rest - low)
    whole = high.cast("decimal(19,0)") * F.lit(Decimal(_HIGH_UNIT)) + low + F.floor(cents / 100)
    body = (
        F.when(ax == float("inf"), "inf")
        .when(ax >= float(2**125), F.format_string("%.2f", ax))
        .otherwise(
            F.concat(whole.cast("string"), F.lit("."), F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0"))
        )
    )
    return F.format_string(f"%{width}s", F.concat(F.when(x < 0, "-").otherwise(""), body))


_INTEGER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# VARIANT keeps an integer beyond 64 bits as a DECIMAL of 19 digits or more without a fraction.
_LONG_INTEGER = r"^DECIMAL\((19|[23][0-9]),0\)$"


def with_python_texts(df: DataFrame, texts: dict[str, tuple[Column, str | None]]) -> DataFrame:
    """Add one column per entry ``name: (variant, missing)`` with the value's text.

    Strings as sent, integers plain, other numbers as in :func:`with_float_text`,
    ``None`` for null, ``True``/``False`` for booleans, ``missing`` when the field
    is absent, objects and arrays as their JSON text. The work is staged over
    separate projections (type, number, number text, final text) so each step
    runs once per row and the generated code stays small even for several fields.
    """
    names = list(texts)
    staged = df.withColumns({f"_v_{n}": texts[n][0] for n in names})
    staged = staged.withColumns({f"_s_{n}": F.schema_of_variant(f"_v_{n}") for n in names})
    staged = staged.withColumns(
        {
            f"_d_{n}": F.when(
                F.col(f"_s_{n}").startswith("DECIMAL")
                | F.col(f"_s_{n}").isin("DOUBLE", "FLOAT"),
                F.try_variant_get(f"_v_{n}", "$", "double"),
            )
            for n in names
        }
    )
    staged = staged.withColumns({f"_e_{n}": _shortest_sci(F.col(f"_d_{n}")) for n in names})
    parts = {}
    for n in names:
        lead, frac, exp = _sci_parts(F.col(f"_e_{n}"))
        parts.update({f"_l_{n}": lead, f"_r_{n}": frac, f"_x_{n}": exp})
    staged = staged.withColumns(parts)
    staged = staged.withColumns(
        {
            f"_f_{n}": _format_parts(F.col(f"_d_{n}"), F.col(f"_l_{n}"), F.col(f"_r_{n}"), F.col(f"_x_{n}"))
            for n in names
        }
    )
    out = {}
    for n in names:
        v, s = F.col(f"_v_{n}"), F.col(f"_s_{n}")
        missing = texts[n][1]
        out[n] = (
            F.when(v.isNull(), F.lit(missing).cast("string"))
            .when(s == "STRING", F.try_variant_get(v, "$", "string"))
            .when(s == "VOID", "None")
            .when(s == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
            .when(s.isin(*_INTEGER_SCHEMAS), F.try_variant_get(v, "$", "bigint").cast("string"))
            .when(s.rlike(_LONG_INTEGER), F.to_json(v))
            .when(F.col(f"_d_{n}").isNotNull(), F.col(f"_f_{n}"))
            .otherwise(F.to_json(v))
        )
    temps = [f"_{p}_{n}" for n in names for p in "vsdelrxf"]
    return staged.withColumns(out).drop(*temps)


def exact_sum(amount: Column) -> Column:
    """The sum of DOUBLE amounts as if written in decimal digits, whatever their order; 0 without any.

    Amounts that need more than 28 digits before the point are summed as they are.
    """
    digits = amount.try_cast("decimal(38,10)")
    exact = F.when(F.count(digits) == F.count(amount), F.try_sum(digits).cast("double"))
    return F.coalesce(exact, F.sum(amount), F.lit(0.0))
