"""Field-list-driven validation of JSON records held as variants.

A record is checked against a list of fields, each with a JSON key, an optional
second name it may be read by when the key is absent, and a declared kind.
Coercion follows common lax model rules: integral numbers, digit text and
booleans are integers; numbers, numeric text and booleans are floats; booleans,
0, 1 and a fixed set of words are flags. One bad field rejects the record and
the reason names it, so bad rows are kept apart instead of stopping the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions import json as J

# Flag words accepted in any case, true ones first.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DOT_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class Field:
    key: str
    kind: str  # string, object, int, flag, float
    out: str
    alias: str | None = None
    required: bool = False


def _accepts(v: Column, t: Column, kind: str) -> Column:
    s = F.variant_get(v, "$", "string")
    if kind == "string":
        return t == "STRING"
    if kind == "object":
        return t.startswith("OBJECT")
    if kind == "int":
        d = F.try_variant_get(v, "$", "double")
        integral_double = (t == "DOUBLE") & (d == F.floor(d)) & ~F.isnan(d)
        return (
            t.isin(*J.INTEGER_KINDS)
            | t.rlike(r"^DECIMAL\([0-9]+,0\)$")
            | integral_double
            | (t == "BOOLEAN")
            | ((t == "STRING") & s.rlike(SIGNED_DIGITS))
        )
    if kind == "flag":
        d = F.try_variant_get(v, "$", "double")
        return (
            (t == "BOOLEAN")
            | (J.is_number(t) & d.isin(0.0, 1.0))
            | ((t == "STRING") & F.lower(s).isin(*TRUE_WORDS, *FALSE_WORDS))
        )
    if kind == "float":
        return J.is_number(t) | (t == "BOOLEAN") | ((t == "STRING") & s.rlike(DOT_DECIMAL))
    raise ValueError(f"unknown field kind {kind}")


def _value(v: Column, t: Column, kind: str) -> Column:
    s = F.variant_get(v, "$", "string")
    b = F.variant_get(v, "$", "boolean")
    if kind == "string":
        return F.when(t == "STRING", s)
    if kind == "object":
        return F.when(t.startswith("OBJECT"), v)
    if kind == "int":
        return (
            F.when(t == "BOOLEAN", F.when(b, 1).otherwise(0))
            .when(t == "STRING", s.try_cast("int"))
            .when(t != "VOID", F.try_variant_get(v, "$", "int"))
        )
    if kind == "flag":
        d = F.try_variant_get(v, "$", "double")
        return (
            F.when(t == "BOOLEAN", b)
            .when(J.is_number(t), d == 1.0)
            .when(t == "STRING", F.lower(s).isin(*TRUE_WORDS))
        )
    if kind == "float":
        return (
            F.when(t == "BOOLEAN", F.when(b, 1.0).otherwise(0.0))
            .when(t == "STRING", s.try_cast("double"))
            .when(t != "VOID", F.try_variant_get(v, "$", "double"))
        )
    raise ValueError(f"unknown field kind {kind}")


def checked_fields(df: DataFrame, rec: str, fields: list[Field]) -> DataFrame:
    """Add the typed value of each field and a ``reason`` (NULL when valid).

    ``rec`` names a variant column; a record that is not a JSON object is
    rejected. The struct column ``given`` keeps each field as it was sent, so
    that an absent key (SQL NULL) can be told from a JSON null.
    """
    keys = [k for f in fields for k in (f.key, f.alias) if k]
    read = J.computed_once(df, J.keys_of(F.col(rec), keys).alias("_read"))
    given = J.computed_once(read, F.struct(*[
        F.coalesce(*[F.col(f"_read.{k}") for k in (f.key, f.alias) if k]).alias(f.out) for f in fields
    ]).alias("given"))
    kinds = J.computed_once(given, F.struct(*[J.kind(F.col(f"given.{f.out}")).alias(f.out) for f in fields]).alias("_kinds"))
    values = []
    failures = [F.when(F.col("_read").isNull(), F.lit("not a JSON object"))]
    for f in fields:
        v, t = F.col(f"given.{f.out}"), F.col(f"_kinds.{f.out}")
        present = v.isNotNull() & (t != "VOID")
        if f.required:
            failures.append(F.when(~present, F.lit(f"{f.key}: missing or null")))
        failures.append(F.when(present & ~_accepts(v, t, f.kind), F.lit(f"{f.key}: expected {f.kind}")))
        values.append(_value(v, t, f.kind).alias(f.out))
    reason = F.nullif(F.concat_ws("; ", F.array_compact(F.array(*failures))), F.lit(""))
    return J.computed_once(kinds, *values, reason.alias("reason")).drop("_read", "_kinds")
