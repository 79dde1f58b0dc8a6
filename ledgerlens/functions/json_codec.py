"""JSON payloads: decoding with a declared schema, classifying, encoding.

Decoding rules, field by field:

* names match exactly; extra keys are ignored; a missing key or JSON null
  gives null;
* a number or boolean in a string field gives its JSON text;
* a non-number in a double field (a string such as ``"12.50"`` or ``"NaN"``
  included) or a non-boolean in a boolean field gives null for that field
  alone;
* a payload that is not one JSON object (truncated, empty, null, an array, a
  scalar, or bytes that are not UTF-8) gives an all-null row, which is kept so
  that no message disappears silently.

Spark's ``from_json`` does most of this natively. Two details differ and are
corrected here with native expressions: it reads the *strings* ``"NaN"`` and
``"Infinity"`` as numbers, and it keeps the fields it parsed before a
truncation. A second parse with every field typed as a string tells the two
apart: it reports a corrupt record only when the text is not JSON, and it
returns the raw content of string tokens but the quoted form of bare ``NaN``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions._cols import as_col

CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
_LAST = "_nothing_follows_d41c7e"

# Strings Spark's JSON reader would turn into special doubles.
_NON_NUMERIC_STRINGS = ["NaN", "Infinity", "+Infinity", "-Infinity", "INF", "+INF", "-INF"]


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def is_one_object(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON object, with nothing after it.

    The reader stops after the first value, so the text is read as the first
    element of an array that a marker ends: anything more shifts the marker.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_LAST}":true}}]')),
                        f"array<struct<{_LAST}: boolean>>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(parts) == 2) & F.get(parts, F.lit(0)).isNotNull()
                      & F.get(parts, F.lit(1))[_LAST], F.lit(False))


def _as_text(schema: T.StructType) -> T.StructType:
    return _with_corrupt(T.StructType(
        [T.StructField(f.name, T.StringType(), True) for f in schema.fields]))


def payload_text(value: Column | str) -> Column:
    """The payload as a string; null when the bytes are not valid UTF-8."""
    value = as_col(value)
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def payload_display(value: Column | str) -> Column:
    """The payload as UTF-8 text for reports, invalid bytes shown as U+FFFD."""
    return F.make_valid_utf8(as_col(value))


def _with_number_text(value: Column, text: Column, name: str) -> Column:
    """A string field's ``value``, with a number written as the payload ``text`` has it.

    The reader renders numbers anew (``12.50`` as ``12.5``), so the token is taken
    from the text: an unquoted number after the field's name that equals the value.
    """
    tokens = F.regexp_extract_all(text, F.lit(rf'"{re.escape(name)}"\s*:\s*(-?[0-9][-+.0-9eE]*)'), F.lit(1))
    same = F.filter(tokens, lambda t: t.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"),
                  F.coalesce(F.get(F.reverse(same), F.lit(0)), value)).otherwise(value)


class Parsed:
    """The two parses of a payload, held in columns of a DataFrame.

    :meth:`add` parses each payload once into four columns (the text, the
    typed parse, the all-string parse, and whether it is one object); the other methods read fields from
    those columns. Keeping the parses in their own projection matters: an
    expression that referred to ``from_json`` once per field would parse the
    payload once per field.
    """

    def __init__(self, schema: T.StructType, name: str = "_json"):
        self.schema = schema
        self.text = f"{name}_text"
        self.typed = f"{name}_typed"
        self.loose = f"{name}_loose"
        self.single = f"{name}_single"

    def add(self, df: DataFrame, value: Column, binary: bool = True) -> DataFrame:
        """``df`` with the parse columns.

        The parses sit behind a one-element ``explode``, which neither filters
        nor projections are moved across, so a later condition on a decoded
        field cannot copy the parse into itself and run it again.
        """
        text = payload_text(value) if binary else value
        wrapped = df.withColumn(self.text, text).withColumn("_parse", F.explode(F.array(F.struct(
            F.from_json(F.col(self.text), _with_corrupt(self.schema),
                        _PARSE_OPTIONS).alias(self.typed),
            F.from_json(F.col(self.text), _as_text(self.schema),
                        _PARSE_OPTIONS).alias(self.loose),
            is_one_object(F.col(self.text)).alias(self.single)))))
        return wrapped.select(*[F.col(c) for c in wrapped.columns if c != "_parse"],
                              F.col(f"_parse.{self.typed}").alias(self.typed),
                              F.col(f"_parse.{self.loose}").alias(self.loose),
                              F.col(f"_parse.{self.single}").alias(self.single))

    def is_json_object(self) -> Column:
        loose = F.col(self.loose)
        return F.col(self.single) & loose.isNotNull() & loose[CORRUPT].isNull()

    def _string_token_in_number(self, name: str) -> Column:
        return F.coalesce(F.col(self.loose)[name].isin(_NON_NUMERIC_STRINGS), F.lit(False))

    def field(self, f: T.StructField) -> Column:
        typed = F.col(self.typed)[f.name]
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            typed = F.when(~self._string_token_in_number(f.name), typed)
        elif isinstance(f.dataType, T.StringType):
            typed = _with_number_text(typed, F.col(self.text), f.name)
        return F.when(self.is_json_object(), typed)

    def fields(self) -> list[Column]:
        return [self.field(f).alias(f.name) for f in self.schema.fields]

    def struct(self) -> Column:
        return F.struct(*self.fields())

    def has_type_mismatch(self) -> Column:
        """True when a double or boolean field holds a value of another JSON type."""
        bad = F.col(self.typed)[CORRUPT].isNotNull()
        for f in self.schema.fields:
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                bad = bad | self._string_token_in_number(f.name)
        return bad

    def columns(self) -> list[str]:
        return [self.text, self.typed, self.loose, self.single]


def decode_frame(df: DataFrame, value: str, schema: T.StructType,
                 keep: tuple[str, ...] = (), binary: bool = True,
                 corrupt_column: str | None = None) -> DataFrame:
    """``keep`` columns of ``df`` followed by ``value`` decoded into the fields of ``schema``.

    With ``corrupt_column``, a last column holds the payload's text when it
    does not decode cleanly (not one JSON object, or a field of the wrong
    JSON type), and null otherwise; empty and null payloads are not reported.
    """
    parsed = Parsed(schema)
    cols = [*keep, *parsed.fields()]
    if corrupt_column:
        raw = F.col(value)
        text = payload_display(raw) if binary else raw
        blank = F.coalesce(text.rlike(r"^[ \t\r\n]*$"), F.lit(True))
        bad = ~blank & (F.col(parsed.text).isNull() | ~parsed.is_json_object()
                        | parsed.has_type_mismatch())
        cols.append(F.when(bad, text).alias(corrupt_column))
    return parsed.add(df, F.col(value), binary).select(*cols)


def decode(value: Column | str, schema: T.StructType) -> Column:
    """Decode one binary JSON payload column into a struct of ``schema``.

    For a single use in a projection; pipelines that read several fields use
    :func:`decode_frame`, which parses each payload once.
    """
    return _decode_expr(payload_text(as_col(value)), schema)


def decode_text(text: Column | str, schema: T.StructType) -> Column:
    """Decode one textual JSON payload column into a struct of ``schema``."""
    return _decode_expr(as_col(text), schema)


def _decode_expr(text: Column, schema: T.StructType) -> Column:
    typed = F.from_json(text, _with_corrupt(schema), _PARSE_OPTIONS)
    loose = F.from_json(text, _as_text(schema), _PARSE_OPTIONS)
    ok = is_one_object(text) & loose.isNotNull() & loose[CORRUPT].isNull()
    out = []
    for f in schema.fields:
        v = typed[f.name]
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            v = F.when(~F.coalesce(loose[f.name].isin(_NON_NUMERIC_STRINGS), F.lit(False)), v)
        elif isinstance(f.dataType, T.StringType):
            v = _with_number_text(v, text, f.name)
        out.append(F.when(ok, v).alias(f.name))
    return F.struct(*out)


def _string_token(c: Column) -> Column:
    quoted = F.to_json(F.array(c))
    return F.when(c.isNull(), F.lit("null")).otherwise(
        F.substring(quoted, F.lit(2), F.length(quoted) - 2))


def _double_token(c: Column) -> Column:
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.isnan(c), F.lit("NaN"))
            .when(c == float("inf"), F.lit("Infinity"))
            .when(c == float("-inf"), F.lit("-Infinity"))
            .otherwise(c.cast("string")))


def _plain_token(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def encode(schema: T.StructType, prefix: str | None = None) -> Column:
    """One JSON object holding every field of ``schema`` under its own name.

    Null fields are written as ``null`` rather than left out, strings keep
    their exact characters, and doubles are written so they read back as the
    same double: NaN and infinities as the bare tokens ``NaN``, ``Infinity``
    and ``-Infinity``, which Spark's and Python's JSON readers accept.
    """
    parts = []
    for f in schema.fields:
        c = F.col(f"{prefix}.{f.name}" if prefix else f.name)
        if isinstance(f.dataType, T.StringType):
            token = _string_token(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            token = _double_token(c)
        else:
            token = _plain_token(c)
        parts.append(F.concat(F.lit(f'"{f.name}":'), token))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
