"""Writing results as JSON lines and reading them back as flat tables.

Results travel between stages in a *nested-pair* layout: each record is a
pair ``{"_1": key, "_2": value}`` whose parts may be pairs again, e.g. the
share of an airline in a cell is ``{"_1": {"_1": {"_1": lat, "_2": lon},
"_2": op}, "_2": p}``.  The layouts below name the shapes in use; every
layout maps flat named columns to that nesting and back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _pair(a: Column, b: Column) -> Column:
    return F.struct(a.alias("_1"), b.alias("_2"))


def _cell() -> Column:
    return _pair(F.col("cell_lat"), F.col("cell_lon"))


# layout name -> (flat columns, builder of the nested record, reader of it)
LAYOUTS = {
    # ((cell, op), value): shares, encounter shares, exposure per cell
    "cell_op_value": (
        ["cell_lat", "cell_lon", "op", "p"],
        lambda: _pair(_pair(_cell(), F.col("op")), F.col("p")),
        lambda: [F.col("_1._1._1").alias("cell_lat"), F.col("_1._1._2").alias("cell_lon"),
                 F.col("_1._2").alias("op"), F.col("_2").alias("p")],
    ),
    # (cell, value): weather frequency, one airline's surface
    "cell_value": (
        ["cell_lat", "cell_lon", "p"],
        lambda: _pair(_cell(), F.col("p")),
        lambda: [F.col("_1._1").alias("cell_lat"), F.col("_1._2").alias("cell_lon"),
                 F.col("_2").alias("p")],
    ),
    # (cell, (n, p)): traffic density
    "cell_count_value": (
        ["cell_lat", "cell_lon", "n", "p"],
        lambda: _pair(_cell(), _pair(F.col("n"), F.col("p"))),
        lambda: [F.col("_1._1").alias("cell_lat"), F.col("_1._2").alias("cell_lon"),
                 F.col("_2._1").alias("n"), F.col("_2._2").alias("p")],
    ),
    # (cell, (op, p)): dominant airline
    "cell_op_pair": (
        ["cell_lat", "cell_lon", "op", "p"],
        lambda: _pair(_cell(), _pair(F.col("op"), F.col("p"))),
        lambda: [F.col("_1._1").alias("cell_lat"), F.col("_1._2").alias("cell_lon"),
                 F.col("_2._1").alias("op"), F.col("_2._2").alias("p")],
    ),
    # (op, value): totals per airline
    "op_value": (
        ["op", "p"],
        lambda: _pair(F.col("op"), F.col("p")),
        lambda: [F.col("_1").alias("op"), F.col("_2").alias("p")],
    ),
}

_CELL_T = T.StructType([T.StructField("_1", T.DoubleType()), T.StructField("_2", T.DoubleType())])


def _pair_t(a: T.DataType, b: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("_1", a), T.StructField("_2", b)])


LAYOUT_SCHEMAS = {
    "cell_op_value": _pair_t(_pair_t(_CELL_T, T.StringType()), T.DoubleType()),
    "cell_value": _pair_t(_CELL_T, T.DoubleType()),
    "cell_count_value": _pair_t(_CELL_T, _pair_t(T.LongType(), T.DoubleType())),
    "cell_op_pair": _pair_t(_CELL_T, _pair_t(T.StringType(), T.DoubleType())),
    "op_value": _pair_t(T.StringType(), T.DoubleType()),
}


def to_nested(df: DataFrame, layout: str) -> DataFrame:
    _, build, _ = LAYOUTS[layout]
    record = build()
    return df.select(record["_1"].alias("_1"), record["_2"].alias("_2"))


def from_nested(df: DataFrame, layout: str) -> DataFrame:
    _, _, read = LAYOUTS[layout]
    return df.select(*read())


def write_result(df: DataFrame, path: str, layout: str | None = None) -> None:
    """Write JSON lines, replacing earlier output; nested when a layout is given."""
    out = to_nested(df, layout) if layout else df
    out.write.mode("overwrite").json(path)


def write_single_file(df: DataFrame, path: str, layout: str | None = None) -> None:
    """Write one JSON-lines part file.

    Upstream work stays parallel; only the final, already aggregated rows
    are brought into one task.  Use for bounded results (per airline, per
    cell of one airline).
    """
    out = to_nested(df, layout) if layout else df
    out.repartition(1).write.mode("overwrite").json(path)


def write_array_file(df: DataFrame, path: str, layout: str) -> None:
    """Write one file that holds a single JSON array of nested-pair records.

    The whole array is one value of one task, so use it only for results
    bounded by the grid, such as one airline's surface.
    """
    records = F.sort_array(F.collect_list(F.struct("_1", "_2")))
    to_nested(df, layout).agg(F.to_json(records).alias("value")).write.mode("overwrite").text(path)


def read_result(spark: SparkSession, path: str, layout: str | None = None,
                schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines written by :func:`write_result`, flattened for a layout."""
    if layout:
        return from_nested(spark.read.schema(LAYOUT_SCHEMAS[layout]).json(path), layout)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_result_arrays(spark: SparkSession, path: str, layout: str = "cell_value") -> DataFrame:
    """Read files that each hold one JSON array of nested-pair records.

    Each file is a single JSON document, so multi-line mode is required; the
    array's elements become rows.
    """
    raw = spark.read.schema(LAYOUT_SCHEMAS[layout]).option("multiLine", True).json(path)
    return from_nested(raw, layout)
