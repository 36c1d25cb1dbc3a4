"""Weather exposure of airlines, computed with Spark.

The package turns aircraft position reports and weather advisories (SIGMETs)
into per-cell and per-airline estimates of how much flying happens under
hazardous weather.  Every step is a DataFrame transformation:

* ``sources``    – declared-schema readers, raw-file scanners and result sinks.
* ``functions``  – Column expressions: grid cells, polygon tests, validity
  parsing and map projections.
* ``operators``  – DataFrame -> DataFrame building blocks (cleaning, cover,
  encounters, shares, exposure, rasters).
* ``plans``      – jobs that wire sources to operators, one per result, plus
  the end-to-end exposure pipeline and the incremental loaders.
* ``streaming``  – Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"
