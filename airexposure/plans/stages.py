"""Stages shared by several jobs, composed from operators over input DataFrames.

Every stage is lazy; Catalyst sees one plan from the Parquet scans to the
result, so filters and column pruning reach the scans and identical
sub-plans (such as the cell-airline counts feeding two shares) reuse one
exchange.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airexposure.functions.grid import CELL_KEYS, CELL_SIZE, YEAR_MS, centres
from airexposure.operators import advisories as adv
from airexposure.operators import encounters as enc
from airexposure.operators import exposure as ex
from airexposure.operators import positions as pos
from airexposure.operators import traffic as tr
from airexposure.operators import weather as wx
from airexposure.operators.common import materialize
from airexposure.operators.cover import cell_cover, with_geometry
from airexposure.session import default_location
from airexposure.sources import results


@dataclass(frozen=True)
class ExposureOptions:
    """Variants of the exposure estimate.

    ``encounter_mode``: 'cover' (the ring test within covered cells),
    'coarse' (covered cells only) or 'exact' (the ring alone).
    ``inclusive_cover``: also test the last row and column of each box.
    ``encounter_month``: restrict encounter shares to one month's archives.
    ``period_ms``: the weather period, 365 days by default.
    """
    encounter_mode: str = "cover"
    inclusive_cover: bool = False
    encounter_month: str | None = None
    period_ms: int = YEAR_MS
    bucket_ms: int = enc.DEFAULT_BUCKET_MS


def traffic_counts(reports: DataFrame) -> DataFrame:
    """(cell, op, n) over clean, airline-named reports."""
    return tr.cell_airline_counts(pos.clean_reports_with_operator(reports))


def prepared_advisories(features: DataFrame) -> DataFrame:
    """Weather advisories parsed once and checkpointed, for jobs that read them
    several times (cell cover, the index size check, the index, the rings).

    The ring geometry (closed ring, box, edges) is computed before the
    checkpoint too.  The table grows with the advisory archive, not with
    traffic."""
    return materialize(with_geometry(adv.weather_advisories(features)))


def weather_cover(advisories: DataFrame, inclusive: bool = False) -> DataFrame:
    """Cell cover of prepared advisories (see :func:`adv.weather_advisories`)."""
    return cell_cover(advisories, CELL_SIZE, inclusive)


def weather_frequency(advisories: DataFrame, inclusive: bool = False, period_ms: int = YEAR_MS,
                      by: tuple[str, ...] = ()) -> DataFrame:
    return wx.weather_frequency(advisories, inclusive, period_ms, by)


def encounters(reports: DataFrame, advisories: DataFrame, mode: str = "cover",
               inclusive: bool = False, bucket_ms: int = enc.DEFAULT_BUCKET_MS) -> DataFrame:
    """Encounter pairs of raw reports and prepared advisories."""
    return enc.encounter_pairs(pos.clean_reports_timed(reports), adv.encounter_advisories(advisories),
                               mode=mode, inclusive=inclusive, bucket_ms=bucket_ms)


def encounter_shares(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """P(op|wx,cell) (and per extra keys): encounter counts normalised per cell."""
    return tr.share_within(enc.encounter_counts(pairs, by), CELL_KEYS + list(by))


def exposure_factors(reports: DataFrame, features: DataFrame,
                     opts: ExposureOptions = ExposureOptions(), hazard: bool = False) -> DataFrame:
    prepared = prepared_advisories(features)
    pairs = encounters(reports, prepared, opts.encounter_mode, opts.inclusive_cover, opts.bucket_ms)
    if opts.encounter_month:
        pairs = pairs.where(F.col("archive").startswith(F.lit(f"{opts.encounter_month}-")))
    hz = ("hazard",) if hazard else ()
    return ex.exposure_factors(
        traffic_counts(reports),
        weather_frequency(prepared, opts.inclusive_cover, opts.period_ms, by=hz),
        enc.encounter_counts(pairs, hz), hazard=hazard)


def cell_exposure(reports: DataFrame, features: DataFrame,
                  opts: ExposureOptions = ExposureOptions(), hazard: bool = False) -> DataFrame:
    return ex.cell_exposure(exposure_factors(reports, features, opts, hazard))


def keep_result(result: DataFrame, data_dir: str, name: str, layout: str, output: str | None = None,
                single_file: bool = False) -> DataFrame:
    """Store a job's result as JSON lines, replacing earlier output, and return it.

    Without ``output`` it goes to the folder ``name`` of the default storage.
    Results have at most one row per cell and airline; they are computed once.
    """
    done = materialize(result)
    write = results.write_single_file if single_file else results.write_result
    write(done, output or default_location(done.sparkSession, data_dir, name), layout)
    return done


def with_centres(df: DataFrame, *cols: str) -> DataFrame:
    """Replace cell indices by cell centres, followed by ``cols``."""
    return df.select(*centres(), *cols)
