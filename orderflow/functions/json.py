"""JSON column expressions: strict basket parsing and per-key JSON type checks.

Baskets are JSON objects from product name to a number. Each text is parsed once
into ``map<string, variant>``: that keeps every key (including repeats) and the
JSON type of every value, so type checks and typed values come from one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
QUANTITY_TYPE = "decimal(10,0)"


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_json(text: Column, schema: str) -> Column:
    """Parse a text that is one JSON object and nothing else as ``schema``; null for any other text.

    A JSON reader stops after the first value. Here the text stands in an array
    before an end marker, which is read only if the text is exactly one value.
    """
    length = F.length(text)
    marked = F.concat(F.lit("["), text, F.lit(',{"end":'), length.cast("string"), F.lit("}]"))
    both = F.from_json(marked, f"array<struct<{schema},end:int>>", STRICT)
    return F.transform(F.array(both), lambda x: F.when((F.size(x) == 2) & (F.get(x, F.lit(1))["end"] == length), F.get(x, F.lit(0))))[0]


def is_whole_json(text: Column) -> Column:
    """True for a text that is exactly one JSON value of any type."""
    length = F.length(text)
    marked = F.concat(F.lit("["), text, F.lit(","), length.cast("string"), F.lit("]"))
    both = F.from_json(marked, "array<string>", STRICT)
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == length.cast("string")), F.lit(False))


# The name of an entry, then its value if that is neither a text nor nested.
_ENTRY = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:\s*+([^"\s,{}\[\]]*+)'


def written_numbers(text: Column) -> Column:
    """The numbers of a flat JSON object as written, in the order of its entries; other values are not told apart."""
    return F.regexp_extract_all(text, F.lit(_ENTRY), F.lit(1))


def written_decimals(number: Column) -> Column:
    """Decimal places of a JSON number as written: 3 in 1.500, 2 in 1.15e0."""
    exponent = F.coalesce(F.regexp_extract(number, "[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    return F.length(F.regexp_extract(number, r"\.([0-9]+)", 1)) - exponent


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let nested JSON objects repeat a key, of which the last counts, as it does at the top of a document.

    Spark has only a session setting for this. Otherwise it refuses the whole text, so
    every job that reports on texts of any kind sets it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def variant_map(text: Column) -> Column:
    """Parse a text that is one JSON object into ``map<string, variant>``; null for any other text."""
    length = F.length(text)
    marked = F.concat(F.lit("["), text, F.lit(',{"end":'), length.cast("string"), F.lit("}]"))
    both = F.from_json(marked, "array<map<string,variant>>", STRICT)

    def first(values: Column) -> Column:
        end = F.try_element_at(F.get(values, F.lit(1)), F.lit("end")).try_cast("int")
        return F.when((F.size(values) == 2) & (end == length), F.get(values, F.lit(0)))

    return F.transform(F.array(both), first)[0]


def json_type(v: Column) -> Column:
    """Schema name of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID, OBJECT<...>."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL(")


def all_numbers(m: Column) -> Column:
    """True when every value of a variant map is a JSON number."""
    return F.forall(F.map_values(m), lambda x: is_json_number(x))


def last_key_wins(m: Column) -> Column:
    """Drop every entry whose key occurs again later in the map (JSON: the last one counts).

    Maps without a repeated key, the common case, are returned as they are.
    """
    keys = F.map_keys(m)
    kept = F.filter(
        F.map_entries(m),
        lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), e["key"]),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), m).otherwise(F.map_from_entries(kept))


def _cast_values(m: Column, value_type: str) -> Column:
    return F.transform_values(m, lambda k, v: v.try_cast(value_type))


def with_baskets(df: DataFrame, specs: list[tuple[str, str, str, str]], passthrough: list) -> DataFrame:
    """Parse basket text columns once each and type them.

    ``specs`` holds (text column, output name, value type, label); ``passthrough``
    the other output columns. The parse, the typed map and the final map are
    separate projections that refer to each other's output: Catalyst does not
    inline an expensive expression that is referenced several times, so each text
    is parsed once and each value cast once.
    """
    n = range(len(specs))
    parsed = df.select(
        *passthrough,
        *[F.col(specs[i][0]).alias(f"_text_{i}") for i in n],
        *[variant_map(F.col(specs[i][0])).alias(f"_variant_{i}") for i in n],
    )
    keep = [c for c in parsed.columns if not c.startswith(("_text_", "_variant_", "_typed_", "_ok_"))]
    typed = parsed.select(
        *keep,
        *[F.col(f"_text_{i}") for i in n],
        *[_cast_values(F.col(f"_variant_{i}"), specs[i][2]).alias(f"_typed_{i}") for i in n],
        *[(F.col(f"_variant_{i}").isNotNull() & all_numbers(F.col(f"_variant_{i}"))).alias(f"_ok_{i}") for i in n],
    )
    out = []
    for i in n:
        t, m = F.col(f"_text_{i}"), F.col(f"_typed_{i}")
        ok = F.col(f"_ok_{i}") & F.forall(F.map_values(m), lambda x: x.isNotNull())
        out.append(
            F.when(t.isNull(), F.lit(None)).when(ok, last_key_wins(m)).otherwise(
                F.raise_error(F.concat(F.lit(f"invalid {specs[i][3]} basket: "), t))
            ).alias(specs[i][1])
        )
    return typed.select(*keep, *out)


def strict_timestamp_ntz(text: Column, what: str) -> Column:
    """Zone-less timestamp from text; null stays null, unparseable text fails the job."""
    ts = text.try_cast("timestamp_ntz")
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(ts, F.raise_error(F.concat(F.lit(f"invalid {what}: "), text)).cast("timestamp_ntz"))
    )


def strict_cast(text: Column, to: str, what: str) -> Column:
    """Cast text to ``to``; null stays null, text that does not convert fails the job."""
    v = text.try_cast(to)
    return F.when(text.isNull(), F.lit(None).cast(to)).otherwise(
        F.coalesce(v, F.raise_error(F.concat(F.lit(f"invalid {what}: "), text)).cast(to))
    )
