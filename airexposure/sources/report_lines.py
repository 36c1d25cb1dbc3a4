"""Validation and typing of raw JSON report lines.

A line is blank when it is empty or white space.  Otherwise it is valid
when it is one JSON object with an integer ``Id`` and every other known
report field is absent, null or of its JSON type: integers for
GAlt/Alt/PosTime, numbers for Lat/Long/Spd/Trak, booleans for
Gnd/PosStale/CallSus and strings for the rest.  Unknown fields are ignored
and escaped Unicode decodes like literal text.  The line is parsed once
into a VARIANT, whose per-field type tells an integer from a decimal and a
string from a number, so the check runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airexposure.functions.json_text import listed_with_hash
from airexposure.operators.common import fence
from airexposure.schemas import REPORT_COLUMNS, REPORT_FIELDS

# JSON kinds accepted per Spark type of a report field, as VARIANT type names.
_INTEGER = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _field_ok(v: Column, f: T.StructField) -> Column:
    kind = _kind(v, f.name)
    absent = kind.isNull() | (kind == "VOID")
    if isinstance(f.dataType, T.LongType):
        ok = kind.isin(*_INTEGER)
    elif isinstance(f.dataType, T.DoubleType):
        ok = F.lit(False)
        for prefix in _NUMBER_PREFIXES:
            ok = ok | kind.startswith(prefix)
    elif isinstance(f.dataType, T.BooleanType):
        ok = kind == "BOOLEAN"
    else:
        ok = kind == "STRING"
    return absent | ok


def one_json_value(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON value, else null.

    The parser stops after the first value.  So the text is put into a list, with its own hash behind
    it: only behind exactly one value is the hash the second element.
    """
    listed = F.try_parse_json(listed_with_hash(text))
    alone = F.try_variant_get(listed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Classify each line and type its fields.

    Adds ``status`` ('blank', 'valid' or 'invalid') and, for valid lines,
    the report columns (archive and member come from the line's row).
    """
    blank = F.coalesce(F.col("line"), F.lit("")).rlike(r"^\s*$")
    staged = fence(lines.withColumn("_v", one_json_value(F.col("line"))), ["_v"])
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    id_ok = _kind(v, "Id").isin(*_INTEGER)
    fields_ok = F.lit(True)
    for f in REPORT_FIELDS:
        if f.name != "Id":
            fields_ok = fields_ok & _field_ok(v, f)
    status = (F.when(blank, F.lit("blank"))
              .when(v.isNotNull() & is_object & id_ok & fields_ok, F.lit("valid"))
              .otherwise(F.lit("invalid")))
    typed = {f.name: F.when(F.col("status") == "valid", F.variant_get(v, f"$.{f.name}", f.dataType.simpleString()))
             for f in REPORT_FIELDS}
    return fence(staged.withColumn("status", status), ["status"]).withColumns(typed).drop("_v")


def valid_reports(parsed: DataFrame) -> DataFrame:
    """Valid lines as report rows, once per (archive, member, line_no)."""
    return (parsed.where(F.col("status") == "valid")
            .dropDuplicates(["archive", "member", "line_no"])
            .select(*REPORT_COLUMNS, "line_no"))


def invalid_lines(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("status") == "invalid")
            .dropDuplicates(["archive", "member", "line_no"])
            .select("archive", "member", "line_no", "line"))
