"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fence(df: DataFrame, cols: list[str]) -> DataFrame:
    """Materialise ``cols`` so later filters on them are not pushed beneath.

    Catalyst pushes a filter below the projection that defines its columns
    and inlines their definitions.  For long derived expressions (validity
    parsing, JSON ring extraction) that copies the whole derivation into
    the filter, many times over.  Passing the values through a one-row
    generator keeps them computed once; the generator adds no shuffle.
    """
    others = [c for c in df.columns if c not in cols]
    packed = F.inline(F.array(F.struct(*[F.col(c).alias(c) for c in cols])))
    return df.select(*others, packed)


def spread(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-distribute a small table before work that multiplies its rows.

    A single small file is read by one task; exploding it into many rows
    (cell cover, time buckets) would then run on one core.  An explicit
    partition count is not coalesced away by adaptive execution, and hash
    partitioning keeps the layout deterministic when tasks are retried.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small, reused intermediate once and cut its lineage.

    The rows are written to the session's shared checkpoint folder, so every
    later use reads them back instead of recomputing the plan, and a lost
    executor does not force the whole lineage to rerun.  Use only for
    results bounded independently of the traffic volume (prepared
    advisories, one airline's surface).
    """
    from airexposure.session import storage_root
    storage_root(df.sparkSession)  # makes sure a checkpoint folder is set
    return df.checkpoint(eager=True)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored Parquet table; empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
