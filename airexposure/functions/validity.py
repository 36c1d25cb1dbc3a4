"""Validity instants of an advisory from its bulletin text and file date.

A bulletin states its validity as `` VALID DDHHMM/DDHHMM``.  The file date D
(``yyyyMMdd`` at the start of the file name) supplies month and year: a
token whose day of month equals D's gets D; otherwise a start gets the day
before and an end the day after.  The token's own day is only compared,
never used.  Times are UTC epoch milliseconds computed arithmetically, so
the session time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airexposure.functions.grid import DAY_MS

CLAUSE = " VALID "
CLAUSE_CHARS = 14

NO_CLAUSE = "no_valid_clause"
MALFORMED = "malformed_clause"
BAD_START = "bad_start"
BAD_END = "bad_end"


def file_date(file_name: Column) -> Column:
    return F.try_to_date(F.substring(file_name, 1, 8), "yyyyMMdd")


def clause_position(raw_text: Column) -> Column:
    """1-based position of the first `` VALID `` (0 when absent)."""
    return F.coalesce(F.instr(raw_text, CLAUSE), F.lit(0))


def clause_parts(raw_text: Column) -> Column:
    """The 14 characters after `` VALID `` split on '/', or null without the clause."""
    pos = clause_position(raw_text)
    clause = F.substr(raw_text, pos + F.lit(len(CLAUSE)), F.lit(CLAUSE_CHARS))
    return F.when(pos > 0, F.split(clause, "/", -1))


def tokens(raw_text: Column) -> tuple[Column, Column]:
    parts = clause_parts(raw_text)
    ok = F.size(parts) == 2
    return F.when(ok, F.get(parts, 0)), F.when(ok, F.get(parts, 1))


def token_date(token: Column, day: Column, step: int) -> Column:
    """D when the token's day matches D's day of month, else D + step days."""
    same_day = F.substring(token, 1, 2) == F.date_format(day, "dd")
    return F.when(token.isNotNull(),
                  F.when(same_day, day).otherwise(F.date_add(day, step)))


def nearest_token_date(token: Column, day: Column, reach: int = 31) -> Column:
    """The date nearest to D whose day of month is the token's, earlier on a tie."""
    dd = F.substring(token, 1, 2)
    wanted = F.when(dd.rlike("^[0-9]{2}$"), dd.cast("int"))
    window = F.sequence(F.date_sub(day, reach), F.date_add(day, reach))
    candidates = F.filter(window, lambda d: F.dayofmonth(d) == wanted)
    ranked = F.array_sort(F.transform(
        candidates, lambda d: F.struct(F.abs(F.datediff(d, day)).alias("gap"), d.alias("date"))))
    return F.when(wanted.isNotNull(), F.get(ranked, 0)["date"])


def _two_digits(text: Column) -> Column:
    return text.rlike("^[0-9]{2}$")


def token_valid_time(token: Column) -> Column:
    hh, mm = F.substring(token, 3, 2), F.substring(token, 5, 2)
    return (_two_digits(hh) & _two_digits(mm)
            & (hh.cast("int") <= 23) & (mm.cast("int") <= 59))


def token_epoch_ms(token: Column, date: Column) -> Column:
    """Epoch milliseconds of ``date`` at the token's HHMM, or null if invalid."""
    hh, mm = F.substring(token, 3, 2), F.substring(token, 5, 2)
    ms = (F.unix_date(date).cast("bigint") * F.lit(DAY_MS)
          + hh.cast("bigint") * F.lit(3_600_000) + mm.cast("bigint") * F.lit(60_000))
    return F.when(token.isNotNull() & date.isNotNull() & token_valid_time(token), ms)


def with_validity_columns(df: DataFrame, raw_text: str, file_name: str) -> DataFrame:
    """Add tokens, dates, instants and a reject reason to ``df``.

    Columns are added in stages that refer to earlier ones by name, so each
    intermediate value is computed once per row instead of being re-inlined
    into every expression that uses it.  A null start makes the end null
    too, and the end may precede the start.
    """
    raw = F.col(raw_text)
    staged = df.withColumns({
        "_vpos": clause_position(raw),
        "file_date": file_date(F.col(file_name)),
    })
    clause = F.substr(raw, F.col("_vpos") + F.lit(len(CLAUSE)), F.lit(CLAUSE_CHARS))
    staged = staged.withColumn("_vparts", F.when(F.col("_vpos") > 0, F.split(clause, "/", -1)))
    ok = F.size("_vparts") == 2
    staged = staged.withColumns({
        "from_token": F.when(ok, F.get(F.col("_vparts"), 0)),
        "to_token": F.when(ok, F.get(F.col("_vparts"), 1)),
    })
    day = F.col("file_date")
    staged = staged.withColumns({
        "from_date": token_date(F.col("from_token"), day, -1),
        "to_date": token_date(F.col("to_token"), day, 1),
    })
    staged = staged.withColumn("from_ms", token_epoch_ms(F.col("from_token"), F.col("from_date")))
    staged = staged.withColumn("to_ms", F.when(F.col("from_ms").isNotNull(),
                                                token_epoch_ms(F.col("to_token"), F.col("to_date"))))
    reason = (F.when(F.col("_vpos") == 0, F.lit(NO_CLAUSE))
              .when(F.col("from_token").isNull(), F.lit(MALFORMED))
              .when(F.col("from_ms").isNull(), F.lit(BAD_START))
              .when(F.col("to_ms").isNull(), F.lit(BAD_END)))
    return staged.withColumn("reject_reason", reason).drop("_vpos", "_vparts")
