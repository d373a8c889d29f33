"""JSON helpers over Spark's variant type.

Parsing into a variant keeps an absent key (SQL NULL) apart from an explicit
JSON null (a variant null), which the validation rules depend on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.dates import iso_datetime_text

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Parse JSON text into a variant; NULL when the text is not exactly one JSON value.

    The parser stops after the first value it reads, so the text is read as the
    first of two array elements: anything after it moves or hides the second,
    a checksum of the text that the text itself cannot foresee.
    """
    end = F.md5(_col(text))
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"'), end, F.lit('"]')))

    def only(v: Column) -> Column:
        second = F.try_variant_get(v, "$[1]", "string")
        third = F.try_variant_get(v, "$[2]", "variant")
        return F.when((second == end) & third.isNull(), F.variant_get(v, "$[0]", "variant"))

    # Inside an array the text is parsed once, however often the value is used.
    return F.get(F.transform(F.array(pair), only), 0)


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns that later steps use many times, such as a parsed text.

    A plain column is copied into every expression and pushed-down filter that
    uses it. The output of a generator, here over a single row, is not.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def keys_of(v: Column, keys: list[str]) -> Column:
    """The named keys of a variant object, read in one pass, as a struct of variants.

    NULL when the variant is no object; an absent key is SQL NULL.
    """
    layout = ", ".join(f"`{k}`: variant" for k in keys)
    return F.try_variant_get(v, "$", f"struct<{layout}>")


def key_path(*keys: str) -> str:
    """A variant path to nested object keys, e.g. key_path('a', '@b') is $["a"]["@b"]."""
    return "$" + "".join(f'["{k}"]' for k in keys)


def get(v: Column, *keys: str) -> Column:
    """The variant under nested keys; SQL NULL when a key is absent or a step is no object."""
    return F.variant_get(v, key_path(*keys), "variant")


def kind(v: Column) -> Column:
    """Type name of a variant: STRING, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return kind(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return kind(v).startswith("ARRAY")


def is_number(t: Column) -> Column:
    """Whether a kind name is numeric."""
    return t.isin(*INTEGER_KINDS) | t.startswith("DECIMAL") | (t == "DOUBLE")


def type_name(v: Column) -> Column:
    """What JSON calls the type of a variant: string, number, boolean, object, array or null."""
    t = kind(v)
    return (
        F.when(is_number(t), "number")
        .when(t == "VOID", "null")
        .otherwise(F.lower(F.regexp_extract(t, "^[A-Z]+", 0)))
    )


def paths(v: Column) -> Column:
    """The distinct (path, json_type) of all values in a variant object.

    Keys of nested objects are joined by '.'; lists are not entered. Each step
    opens the objects that the step before it found, and an object is nested no
    deeper than its type names objects.
    """
    layout = "array<struct<path: string, json_type: string, value: variant>>"
    root = F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit("object").alias("json_type"), v.alias("value")))

    def inside(found: Column) -> Column:
        entries = F.map_entries(F.try_variant_get(found.value, "$", "map<string,variant>"))
        return F.transform(entries, lambda e: F.struct(
            F.concat_ws(".", found.path, e.key).alias("path"), type_name(e.value).alias("json_type"), e.value.alias("value")
        ))

    def step(state: Column, _: Column) -> Column:
        found = F.flatten(F.transform(F.filter(state.open, lambda x: x.json_type == "object"), inside))
        seen = F.concat(state.seen, F.transform(found, lambda x: F.struct(x.path.alias("path"), x.json_type.alias("json_type"))))
        return F.struct(seen.alias("seen"), found.cast(layout).alias("open"))

    start = F.struct(F.array().cast("array<struct<path: string, json_type: string>>").alias("seen"), root.cast(layout).alias("open"))
    depth = F.regexp_count(kind(v), F.lit("OBJECT<"))
    return F.array_distinct(F.aggregate(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), start, step, lambda s: s.seen))


def as_text(v: Column) -> Column:
    """Text of a variant string; NULL for any other kind."""
    return F.when(kind(v) == "STRING", F.variant_get(v, "$", "string"))


def as_text_or_json(v: Column) -> Column:
    """Text of a string, JSON text of any other non-null value, NULL for null or absent."""
    t = kind(v)
    return (
        F.when(t == "STRING", F.variant_get(v, "$", "string"))
        .when(v.isNotNull() & (t != "VOID"), F.to_json(v))
    )


def employer_name(offer: Column) -> Column:
    """entreprise.nom of an offer variant: its text, other values as JSON text, else NULL."""
    return as_text_or_json(get(offer, "entreprise", "nom"))


def json_object(columns: list[tuple[str, Column]]) -> Column:
    """A JSON object text of the named values, NULLs written as null."""
    return F.to_json(
        F.struct(*[c.alias(n) for n, c in columns]), {"ignoreNullFields": "false"}
    )


def row_json(df_columns: list[tuple[str, str]]) -> Column:
    """JSON object of a row: dates and timestamps as ISO text, NULLs as null."""
    parts = []
    for name, dtype in df_columns:
        c = F.col(name)
        if dtype.startswith("timestamp"):
            c = iso_datetime_text(c)
        elif dtype == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        parts.append((name, c))
    return json_object(parts)


def raw_payload(raw: Column | str, layout: list[tuple[str, str]]) -> Column:
    """The stored source record, or the flat row itself as JSON when none was kept."""
    return F.coalesce(_col(raw), row_json(layout))
