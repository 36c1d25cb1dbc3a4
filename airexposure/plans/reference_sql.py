"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one self-contained query over views named after the
input tables (``position_reports``, ``sigmet_features``).  They are an
independent, row-at-a-time statement of the rules, used by the tests to
check the Spark jobs; shared steps are written once as CTE fragments.
"""

CLEAN = """GAlt > 0 AND Lat IS NOT NULL AND "Long" IS NOT NULL AND Reg IS NOT NULL AND Reg <> ''
  AND Reg <> Call AND PosStale IS NULL AND CallSus = false"""

CELL = """CAST(floor(Lat / 0.5::DOUBLE) AS BIGINT) AS lat_idx,
  CAST(floor("Long" / 0.5::DOUBLE) AS BIGINT) AS lon_idx"""

def report_ctes(source: str = "position_reports") -> str:
    """Clean reports (with airline, and timed) and their cell-airline counts."""
    return f"""
clean_op AS (SELECT *, {CELL} FROM {source} WHERE {CLEAN} AND Op IS NOT NULL),
clean_timed AS (SELECT * FROM clean_op WHERE PosTime > 0),
counts AS (SELECT lat_idx, lon_idx, Op AS op, count(*) AS n FROM clean_op GROUP BY ALL)"""


REPORT_CTES = report_ctes()


def _valid_time(tok: str) -> str:
    return (f"(regexp_full_match(substr({tok}, 3, 2), '[0-9]{{2}}') AND regexp_full_match(substr({tok}, 5, 2), '[0-9]{{2}}')"
            f" AND TRY_CAST(substr({tok}, 3, 2) AS INT) <= 23 AND TRY_CAST(substr({tok}, 5, 2) AS INT) <= 59)")


def _epoch(tok: str, day: str) -> str:
    return (f"date_diff('day', DATE '1970-01-01', {day})::BIGINT * 86400000"
            f" + TRY_CAST(substr({tok}, 3, 2) AS BIGINT) * 3600000 + TRY_CAST(substr({tok}, 5, 2) AS BIGINT) * 60000")


VALIDITY_CTES = f"""
v0 AS (SELECT *, properties.rawSigmet AS raw_text,
         coalesce(instr(properties.rawSigmet, ' VALID '), 0) AS vpos,
         CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS d
       FROM sigmet_features),
v1 AS (SELECT *, CASE WHEN vpos > 0 THEN string_split(substr(raw_text, vpos + 7, 14), '/') END AS parts FROM v0),
v2 AS (SELECT *, CASE WHEN len(parts) = 2 THEN parts[1] END AS from_token,
                 CASE WHEN len(parts) = 2 THEN parts[2] END AS to_token FROM v1),
v3 AS (SELECT *,
         CASE WHEN from_token IS NOT NULL THEN
           CASE WHEN substr(from_token, 1, 2) = strftime(d, '%d') THEN d ELSE d - 1 END END AS from_date,
         CASE WHEN to_token IS NOT NULL THEN
           CASE WHEN substr(to_token, 1, 2) = strftime(d, '%d') THEN d ELSE d + 1 END END AS to_date
       FROM v2),
v4 AS (SELECT *, CASE WHEN from_date IS NOT NULL AND {_valid_time('from_token')}
                      THEN {_epoch('from_token', 'from_date')} END AS from_ms FROM v3),
validity AS (SELECT *, CASE WHEN from_ms IS NOT NULL AND to_date IS NOT NULL AND {_valid_time('to_token')}
                      THEN {_epoch('to_token', 'to_date')} END AS to_ms FROM v4)"""

RING_CTES = """
r0 AS (SELECT *, TRY_CAST(CASE WHEN json_valid(geometry.coordinates)
                               THEN json_extract(geometry.coordinates, '$[0]') END AS DOUBLE[][]) AS ring0
       FROM validity),
rings AS (SELECT *, ring0 AS ring,
            CASE WHEN ring0[len(ring0)] = ring0[1] THEN ring0 ELSE list_append(ring0, ring0[1]) END AS closed
          FROM r0
          WHERE len(ring0) > 0
            AND list_bool_and(list_transform(ring0, lambda v: coalesce(len(v) = 2 AND v[1] IS NOT NULL AND v[2] IS NOT NULL, false)))),
bounds AS (SELECT *,
             CAST(floor(list_min(list_transform(closed, lambda v: v[2])) / 0.5::DOUBLE) AS BIGINT) AS min_lat_idx,
             CAST(floor(list_max(list_transform(closed, lambda v: v[2])) / 0.5::DOUBLE) AS BIGINT) AS max_lat_idx,
             CAST(floor(list_min(list_transform(closed, lambda v: v[1])) / 0.5::DOUBLE) AS BIGINT) AS min_lon_idx,
             CAST(floor(list_max(list_transform(closed, lambda v: v[1])) / 0.5::DOUBLE) AS BIGINT) AS max_lon_idx
           FROM rings)"""


def inside(lat: str, lon: str, ring: str) -> str:
    """The even-odd rule: an edge counts when min(lon1,lon2) < lon <= max(lon1,lon2),
    lat <= max(lat1,lat2) and (lat1 = lat2 or lat <= (lon-lon1)*(lat2-lat1)/(lon2-lon1)+lat1)."""
    a, b = f"{ring}[k]", f"{ring}[k % len({ring}) + 1]"
    edge = (f"least({a}[1], {b}[1]) < {lon} AND {lon} <= greatest({a}[1], {b}[1])"
            f" AND {lat} <= greatest({a}[2], {b}[2])"
            f" AND ({a}[2] = {b}[2] OR {lat} <= ({lon} - {a}[1]) * ({b}[2] - {a}[2]) / ({b}[1] - {a}[1]) + {a}[2])")
    return f"(len(list_filter(range(1, len({ring}) + 1), lambda k: {edge})) % 2 = 1)"


def _cover(source: str, inclusive: bool = False) -> str:
    end = "+ 1" if inclusive else ""
    return f"""(SELECT * FROM (
      SELECT *, unnest(range(min_lon_idx, max_lon_idx {end})) AS lon_idx FROM (
        SELECT *, unnest(range(min_lat_idx, max_lat_idx {end})) AS lat_idx FROM {source}))
    WHERE {inside('(lat_idx + 0.5) * 0.5', '(lon_idx + 0.5) * 0.5', 'closed')})"""


def advisory_ctes(inclusive: bool = False) -> str:
    """Validity, rings, cover and weather frequency; ``inclusive`` tests the
    last row and column of each box too."""
    return f"""{VALIDITY_CTES},{RING_CTES},
weather_adv AS (SELECT * FROM bounds WHERE from_ms IS NOT NULL AND to_ms IS NOT NULL),
weather_cover AS {_cover('weather_adv', inclusive)},
weather AS (SELECT lat_idx, lon_idx, sum(to_ms - from_ms) / 31536000000.0 AS p FROM weather_cover GROUP BY ALL),
enc_adv AS (SELECT *, CASE WHEN properties.top = 0 OR properties.top = properties.base THEN 100000
                           ELSE properties.top END AS ceiling,
                      coalesce(properties.hazard, '') AS hazard
            FROM weather_adv WHERE properties.base IS NOT NULL AND properties.top IS NOT NULL),
enc_cover AS {_cover('enc_adv', inclusive)}"""


ADVISORY_CTES = advisory_ctes()

PAIR_SELECT = """SELECT r.Id, r.PosTime, r.Lat, r."Long", r.GAlt, r.Op AS op, r.lat_idx, r.lon_idx,
                 r.archive, a.file_name, a.feature_no, a.hazard"""
BOUNDS_TEST = """a.from_ms < r.PosTime AND r.PosTime < a.to_ms AND a.properties.base < r.GAlt AND r.GAlt < a.ceiling"""


def encounter_ctes(mode: str = "cover", inclusive: bool = False, month: str | None = None,
                   source: str = "position_reports") -> str:
    """Everything up to per-cell exposure.  ``mode``: 'cover' (covered cell and
    ring), 'coarse' (covered cell only) or 'exact' (ring only); ``month``
    limits the encounter shares to reports of that month's archives."""
    in_month = f"WHERE starts_with(archive, '{month}-')" if month else ""
    same_cell = "r.lat_idx = a.lat_idx AND r.lon_idx = a.lon_idx"
    ring = inside('r.Lat', 'r."Long"', 'a.closed')
    if mode == "cover":
        pairs = f"{PAIR_SELECT} FROM clean_timed r JOIN enc_cover a ON {same_cell} AND {BOUNDS_TEST} WHERE {ring}"
    elif mode == "coarse":
        pairs = f"{PAIR_SELECT} FROM clean_timed r JOIN enc_cover a ON {same_cell} AND {BOUNDS_TEST}"
    else:
        pairs = f"{PAIR_SELECT} FROM clean_timed r JOIN enc_adv a ON {BOUNDS_TEST} WHERE {ring}"
    return f"""{report_ctes(source)},{advisory_ctes(inclusive)},
pairs AS ({pairs}),
enc_counts AS (SELECT lat_idx, lon_idx, op, count(*) AS n FROM pairs {in_month} GROUP BY ALL),
factors AS (
  SELECT c.lat_idx, c.lon_idx, c.op,
         c.n / sum(c.n) OVER (PARTITION BY c.lat_idx, c.lon_idx) AS share,
         c.n / sum(c.n) OVER (PARTITION BY c.op) AS cell_given
  FROM counts c),
wx_share AS (SELECT lat_idx, lon_idx, op, n / sum(n) OVER (PARTITION BY lat_idx, lon_idx) AS share_wx FROM enc_counts),
cell_exposure AS (
  SELECT f.lat_idx, f.lon_idx, f.op, f.share, w.p AS weather, e.share_wx, f.cell_given,
         f.cell_given * (e.share_wx * w.p / f.share) AS p
  FROM factors f JOIN wx_share e USING (lat_idx, lon_idx, op) JOIN weather w USING (lat_idx, lon_idx))"""


ENCOUNTER_CTES = encounter_ctes()

CENTRES = "(lat_idx + 0.5::DOUBLE) * 0.5::DOUBLE AS cell_lat, (lon_idx + 0.5::DOUBLE) * 0.5::DOUBLE AS cell_lon"

AIRLINE_SHARE_BY_CELL = f"""WITH {REPORT_CTES}
SELECT {CENTRES}, op, n / sum(n) OVER (PARTITION BY lat_idx, lon_idx) AS p FROM counts"""

TRAFFIC_DENSITY_BY_CELL = f"""WITH {REPORT_CTES},
cells AS (SELECT lat_idx, lon_idx, count(*) AS n FROM clean_op GROUP BY ALL)
SELECT {CENTRES}, n, n / (SELECT sum(n) FROM cells) AS p FROM cells"""

DOMINANT_AIRLINE_BY_CELL = f"""WITH {REPORT_CTES},
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY lat_idx, lon_idx) AS p,
                  row_number() OVER (PARTITION BY lat_idx, lon_idx ORDER BY n DESC, op) AS rk FROM counts)
SELECT {CENTRES}, op, p FROM shares WHERE rk = 1"""

CELL_GIVEN_AIRLINE = f"""WITH {REPORT_CTES}
SELECT {CENTRES}, op, n / sum(n) OVER (PARTITION BY op) AS p FROM counts"""

REPORT_TOTAL = f"""WITH {REPORT_CTES} SELECT count(*) AS n FROM clean_op"""

DEDUPE_REPORTS_PER_MINUTE = f"""SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Reg, floor(PosTime / 60000)
    ORDER BY PosTime NULLS FIRST, Id NULLS FIRST, Icao NULLS FIRST, Call NULLS FIRST, Op NULLS FIRST,
             OpIcao NULLS FIRST, Type NULLS FIRST, Lat NULLS FIRST, "Long" NULLS FIRST, GAlt NULLS FIRST,
             Alt NULLS FIRST, Spd NULLS FIRST, Trak NULLS FIRST, Gnd NULLS FIRST, Sqk NULLS FIRST,
             PosStale NULLS FIRST, CallSus NULLS FIRST, archive NULLS FIRST, member NULLS FIRST) AS rk
  FROM position_reports WHERE {CLEAN}) WHERE rk = 1"""

ADVISORY_VALIDITY = f"""WITH {VALIDITY_CTES}
SELECT file_name, feature_no, from_ms, to_ms FROM validity"""

ADVISORY_VALIDITY_REJECTS = f"""WITH {VALIDITY_CTES}
SELECT file_name, feature_no,
       CASE WHEN vpos = 0 THEN 'no_valid_clause' WHEN from_token IS NULL THEN 'malformed_clause'
            WHEN from_ms IS NULL THEN 'bad_start' ELSE 'bad_end' END AS reason,
       raw_text
FROM validity WHERE from_ms IS NULL OR to_ms IS NULL"""

VALIDITY_DATES = f"""WITH {VALIDITY_CTES}
SELECT file_name, feature_no, from_date, to_date FROM validity"""

ADVISORY_AREA_RINGS = f"""WITH {VALIDITY_CTES},{RING_CTES}
SELECT file_name, feature_no, ring FROM rings"""

ADVISORY_CELL_COVER = f"""WITH {VALIDITY_CTES},{RING_CTES}
SELECT file_name, feature_no, {CENTRES} FROM {_cover('bounds')}"""

ADVISORY_CELL_COVER_INCLUSIVE = f"""WITH {VALIDITY_CTES},{RING_CTES}
SELECT file_name, feature_no, {CENTRES} FROM {_cover('bounds', inclusive=True)}"""

WEATHER_FREQUENCY_BY_CELL = f"""WITH {ADVISORY_CTES}
SELECT {CENTRES}, p FROM weather"""

ENCOUNTERS = f"""WITH {ENCOUNTER_CTES}
SELECT Id, PosTime, Lat, "Long", GAlt, op, {CENTRES}, file_name, feature_no, hazard FROM pairs"""

ENCOUNTER_COUNTS = f"""WITH {ENCOUNTER_CTES}
SELECT {CENTRES}, op, n FROM enc_counts"""

AIRLINE_SHARE_UNDER_WEATHER = f"""WITH {ENCOUNTER_CTES}
SELECT {CENTRES}, op, share_wx AS p FROM wx_share"""

EXPOSURE_FACTORS = f"""WITH {ENCOUNTER_CTES}
SELECT {CENTRES}, op, share, weather, share_wx, cell_given FROM cell_exposure"""

EXPOSURE_BY_CELL_AIRLINE = f"""WITH {ENCOUNTER_CTES}
SELECT {CENTRES}, op, p FROM cell_exposure"""

EXPOSURE_BY_AIRLINE = f"""WITH {ENCOUNTER_CTES}
SELECT op, sum(p) AS p FROM cell_exposure GROUP BY op"""

CLEAN_REPORTS = f"""SELECT * FROM position_reports WHERE {CLEAN}"""

CLEAN_REPORTS_WITH_OPERATOR = f"""SELECT * FROM position_reports WHERE {CLEAN} AND Op IS NOT NULL"""

CLEAN_REPORTS_TIMED = f"""SELECT * FROM position_reports WHERE {CLEAN} AND Op IS NOT NULL AND PosTime > 0"""

REPORTS_IN_MONTH = """SELECT * FROM position_reports WHERE starts_with(archive, '2025-12-')"""

ASSIGN_CELLS = f"""SELECT Id, PosTime, Lat, "Long", lat_idx, lon_idx, {CENTRES} FROM (
  SELECT *, {CELL} FROM position_reports WHERE Lat IS NOT NULL AND "Long" IS NOT NULL)"""

CELL_REPORT_COUNTS = f"""WITH {REPORT_CTES}
SELECT {CENTRES}, count(*) AS n FROM clean_op GROUP BY lat_idx, lon_idx"""

CELL_AIRLINE_COUNTS = f"""WITH {REPORT_CTES}
SELECT {CENTRES}, op, n FROM counts"""

ADVISORIES_TIMED = f"""WITH {VALIDITY_CTES}
SELECT file_name, feature_no, from_ms, to_ms FROM validity WHERE from_ms IS NOT NULL AND to_ms IS NOT NULL"""

ADVISORIES_BANDED = f"""WITH {VALIDITY_CTES}
SELECT file_name, feature_no, from_ms, to_ms, properties.base AS base, properties.top AS top FROM validity
WHERE from_ms IS NOT NULL AND to_ms IS NOT NULL AND properties.base IS NOT NULL AND properties.top IS NOT NULL"""

ADVISORY_CEILINGS = """SELECT file_name, feature_no, properties.base AS base, properties.top AS top,
  CASE WHEN properties.top IS NULL THEN NULL
       WHEN properties.top = 0 OR properties.top = properties.base THEN 100000
       ELSE properties.top END AS ceiling,
  coalesce(properties.hazard, '') AS hazard
FROM sigmet_features"""

CELL_ADVISORY_TIME = f"""WITH {ADVISORY_CTES}
SELECT {CENTRES}, sum(to_ms - from_ms) AS total_ms FROM weather_cover GROUP BY lat_idx, lon_idx"""

WEATHER_FREQUENCY_BY_HAZARD = f"""WITH {ADVISORY_CTES}
SELECT {CENTRES}, coalesce(properties.hazard, '') AS hazard, sum(to_ms - from_ms) / 31536000000.0 AS p
FROM weather_cover GROUP BY ALL"""

ENCOUNTER_COUNTS_BY_HAZARD = f"""WITH {ENCOUNTER_CTES}
SELECT {CENTRES}, op, hazard, count(*) AS n FROM pairs GROUP BY lat_idx, lon_idx, op, hazard"""

ENCOUNTER_COUNTS_BY_DAY = f"""WITH {ENCOUNTER_CTES}
SELECT CAST(epoch_ms(PosTime) AS DATE) AS day, {CENTRES}, op, count(*) AS n
FROM pairs GROUP BY ALL"""

DOMINANT_AIRLINE_UNDER_WEATHER = f"""WITH {ENCOUNTER_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY lat_idx, lon_idx ORDER BY n DESC, op) AS rk
           FROM (SELECT lat_idx, lon_idx, op, n, n / sum(n) OVER (PARTITION BY lat_idx, lon_idx) AS p FROM enc_counts))
SELECT {CENTRES}, op, p FROM ranked WHERE rk = 1"""

EXPOSURE_SHARE_BY_CELL = f"""WITH {ENCOUNTER_CTES},
totals AS (SELECT *, sum(p) OVER (PARTITION BY lat_idx, lon_idx) AS total FROM cell_exposure)
SELECT {CENTRES}, op, CASE WHEN total = 0 THEN NULL ELSE p / total END AS share FROM totals"""

ENCOUNTERS_COARSE = f"""WITH {encounter_ctes('coarse')}
SELECT Id, PosTime, Lat, "Long", GAlt, op, {CENTRES}, file_name, feature_no, hazard FROM pairs"""

ENCOUNTERS_EXACT = f"""WITH {encounter_ctes('exact')}
SELECT Id, PosTime, Lat, "Long", GAlt, op, {CENTRES}, file_name, feature_no, hazard FROM pairs"""

EXPOSURE_COARSE_BY_AIRLINE = f"""WITH {encounter_ctes('coarse')}
SELECT op, sum(p) AS p FROM cell_exposure GROUP BY op"""

EXPOSURE_EXACT_BY_AIRLINE = f"""WITH {encounter_ctes('exact')}
SELECT op, sum(p) AS p FROM cell_exposure GROUP BY op"""

EXPOSURE_INCLUSIVE_COVER_BY_AIRLINE = f"""WITH {encounter_ctes(inclusive=True)}
SELECT op, sum(p) AS p FROM cell_exposure GROUP BY op"""

# One airline's surface; the default airline of the map jobs.
SURFACE_OP = "Skyvora Air"

AIRLINE_EXPOSURE_SURFACE = f"""WITH {ENCOUNTER_CTES}
SELECT {CENTRES}, p FROM cell_exposure WHERE op = '{SURFACE_OP}'"""

LOG_SURFACE = f"""WITH {ENCOUNTER_CTES}
SELECT {CENTRES}, CASE WHEN p > 0 THEN ln(p) END AS value FROM cell_exposure WHERE op = '{SURFACE_OP}'"""

SURFACE_CROP = f"""SELECT * FROM ({AIRLINE_EXPOSURE_SURFACE})
WHERE cell_lat > 34 AND cell_lat < 71 AND cell_lon > -26 AND cell_lon < 56"""

SURFACE_EXTENT = f"""SELECT min(cell_lat) AS min_lat, max(cell_lat) AS max_lat, min(cell_lon) AS min_lon,
       max(cell_lon) AS max_lon, min(p) AS min_value, max(p) AS max_value
FROM ({AIRLINE_EXPOSURE_SURFACE})"""

CELL_CANDIDATE_PAIRS = f"""WITH {ENCOUNTER_CTES},
nr AS (SELECT lat_idx, lon_idx, count(*) AS nr FROM clean_timed GROUP BY ALL),
nc AS (SELECT lat_idx, lon_idx, count(*) AS nc FROM enc_cover GROUP BY ALL)
SELECT {CENTRES}, nr * nc AS pairs FROM nr JOIN nc USING (lat_idx, lon_idx)"""

REPORTS_IN_ADVISORY_POLYGONS = f"""WITH {REPORT_CTES},{VALIDITY_CTES},{RING_CTES},
ring_rows AS (SELECT row_number() OVER () AS rid, * FROM bounds),
hits AS (SELECT a.rid, count(*) AS n FROM ring_rows a JOIN clean_timed r
           ON r.Lat BETWEEN list_min(list_transform(a.closed, lambda v: v[2]))
                        AND list_max(list_transform(a.closed, lambda v: v[2]))
          AND r."Long" BETWEEN list_min(list_transform(a.closed, lambda v: v[1]))
                           AND list_max(list_transform(a.closed, lambda v: v[1]))
         WHERE {inside('r.Lat', 'r."Long"', 'a.closed')} GROUP BY a.rid)
SELECT file_name, feature_no, coalesce(n, 0) AS reports FROM ring_rows LEFT JOIN hits USING (rid)"""

VALIDITY_TOKENS = f"""WITH {VALIDITY_CTES}
SELECT file_name, feature_no, from_token, to_token FROM validity"""


def _nearest(tok: str) -> str:
    return (f"""CASE WHEN regexp_full_match(substr({tok}, 1, 2), '[0-9]{{2}}') AND d IS NOT NULL THEN
      (SELECT d + CAST(k AS INT) FROM range(-31, 32) t(k)
       WHERE day(d + CAST(k AS INT)) = CAST(substr({tok}, 1, 2) AS INT) ORDER BY abs(k), k LIMIT 1) END""")


VALIDITY_DATES_NEAREST = f"""WITH {VALIDITY_CTES}
SELECT file_name, feature_no, {_nearest('from_token')} AS from_date, {_nearest('to_token')} AS to_date
FROM validity"""

FLATTEN_ADVISORIES = """SELECT file_name, feature_no,
  CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS file_date,
  properties.rawSigmet AS raw_text, properties.hazard AS hazard, properties.base AS base,
  properties.top AS top, geometry.type AS geometry_type, geometry.coordinates AS coordinates
FROM sigmet_features"""

ASSIGN_CELLS_ONE_DEGREE = """SELECT Id, PosTime, Lat, "Long", floor(Lat) + 0.5 AS cell_lat, floor("Long") + 0.5 AS cell_lon
FROM position_reports WHERE Lat IS NOT NULL AND "Long" IS NOT NULL"""

MONTHLY_EXPOSURE_BY_AIRLINE = f"""WITH {encounter_ctes(month='2025-12')}
SELECT op, sum(p) AS p FROM cell_exposure GROUP BY op"""

EXPOSURE_BY_AIRLINE_HAZARD = f"""WITH {ENCOUNTER_CTES},
wh AS (SELECT lat_idx, lon_idx, coalesce(properties.hazard, '') AS hazard,
              sum(to_ms - from_ms) / 31536000000.0 AS w FROM weather_cover GROUP BY ALL),
eh AS (SELECT lat_idx, lon_idx, op, hazard, count(*) AS n FROM pairs GROUP BY ALL),
esh AS (SELECT *, n / sum(n) OVER (PARTITION BY lat_idx, lon_idx, hazard) AS e FROM eh),
x AS (SELECT f.op, e.hazard, f.cell_given * (e.e * w.w / f.share) AS p
      FROM factors f JOIN esh e USING (lat_idx, lon_idx, op) JOIN wh w USING (lat_idx, lon_idx, hazard))
SELECT op, hazard, sum(p) AS p FROM x GROUP BY op, hazard"""

DENSITY_CELLS = f"""{REPORT_CTES},
cells AS (SELECT lat_idx, lon_idx, count(*) AS n FROM clean_op GROUP BY ALL),
density AS (SELECT lat_idx, lon_idx, n, n / (SELECT sum(n) FROM cells) AS p FROM cells)"""

DENSE_RASTER = f"""WITH {DENSITY_CELLS},
box AS (SELECT min(lat_idx) AS lat0, max(lat_idx) AS lat1, min(lon_idx) AS lon0, max(lon_idx) AS lon1,
               min(p) AS fill FROM density),
grid AS (SELECT CAST(r AS INT) AS row_idx, CAST(c AS INT) AS col_idx, lat0 + r AS lat_idx, lon0 + c AS lon_idx, fill
         FROM (SELECT *, unnest(range(0, lon1 - lon0 + 1)) AS c
               FROM (SELECT *, unnest(range(0, lat1 - lat0 + 1)) AS r FROM box)))
SELECT row_idx, col_idx, {CENTRES}, coalesce(d.p, g.fill) AS value
FROM grid g LEFT JOIN density d USING (lat_idx, lon_idx)"""

MERCATOR_RASTER_COORDINATES = f"""SELECT row_idx, col_idx, cell_lat, cell_lon,
  (6370997.0 * cos(radians(1.0))) * (radians(cell_lon) - radians(-180.0)) AS x,
  (6370997.0 * cos(radians(1.0))) * (ln(tan(pi() / 4 + radians(cell_lat) / 2))
                                     - ln(tan(pi() / 4 + radians(-89.0) / 2))) AS y
FROM ({DENSE_RASTER})"""

GNOMONIC_DENSITY_PROJECTION = f"""WITH {DENSITY_CELLS},
c AS (SELECT {CENTRES}, n, p, cos(radians((lat_idx + 0.5) * 0.5)) * cos(radians((lon_idx + 0.5) * 0.5)) AS cos_c
      FROM density)
SELECT cell_lat, cell_lon, n, p,
       CASE WHEN cos_c > 0 THEN 6371.0 * cos(radians(cell_lat)) * sin(radians(cell_lon)) / cos_c END AS x,
       CASE WHEN cos_c > 0 THEN 6371.0 * sin(radians(cell_lat)) / cos_c END AS y
FROM c"""

EXPOSURE_BY_AIRLINE_PER_MONTH = f"""WITH
pm_clean AS (SELECT *, {CELL}, strftime(CAST(epoch_ms(PosTime) AS DATE), '%Y-%m') AS month
             FROM position_reports WHERE {CLEAN} AND Op IS NOT NULL AND PosTime > 0),
pm_counts AS (SELECT month, lat_idx, lon_idx, Op AS op, count(*) AS n FROM pm_clean GROUP BY ALL),
{advisory_ctes()},
pm_weather AS (SELECT strftime(d, '%Y-%m') AS month, lat_idx, lon_idx,
                      sum(to_ms - from_ms) / (day(last_day(d)) * 86400000.0) AS p
               FROM weather_cover GROUP BY strftime(d, '%Y-%m'), lat_idx, lon_idx, day(last_day(d))),
pm_pairs AS (SELECT r.month, r.lat_idx, r.lon_idx, r.Op AS op
             FROM pm_clean r JOIN enc_cover a
               ON r.lat_idx = a.lat_idx AND r.lon_idx = a.lon_idx AND strftime(a.d, '%Y-%m') = r.month
              AND {BOUNDS_TEST}
             WHERE {inside('r.Lat', 'r."Long"', 'a.closed')}),
pm_enc AS (SELECT month, lat_idx, lon_idx, op, count(*) AS n FROM pm_pairs GROUP BY ALL),
pm_factors AS (SELECT month, lat_idx, lon_idx, op,
                      n / sum(n) OVER (PARTITION BY month, lat_idx, lon_idx) AS share,
                      n / sum(n) OVER (PARTITION BY month, op) AS cell_given FROM pm_counts),
pm_wx AS (SELECT month, lat_idx, lon_idx, op, n / sum(n) OVER (PARTITION BY month, lat_idx, lon_idx) AS share_wx
          FROM pm_enc)
SELECT month, op, sum(f.cell_given * (e.share_wx * w.p / f.share)) AS p
FROM pm_factors f JOIN pm_wx e USING (month, lat_idx, lon_idx, op) JOIN pm_weather w USING (month, lat_idx, lon_idx)
GROUP BY month, op"""

CELL_ADVISORY_LISTS = f"""WITH {ADVISORY_CTES}
SELECT {CENTRES}, count(*) AS n,
       list(struct_pack(file_name := file_name, feature_no := feature_no)
            ORDER BY file_name NULLS FIRST, feature_no NULLS FIRST) AS advisories
FROM weather_cover GROUP BY lat_idx, lon_idx"""

ADVISORY_POLYGON_BOUNDS = f"""WITH {VALIDITY_CTES},{RING_CTES},
b AS (SELECT file_name, feature_no, CAST(len(closed) AS INT) AS n_vertices,
             list_min(list_transform(closed, lambda v: v[2])) AS min_lat,
             list_max(list_transform(closed, lambda v: v[2])) AS max_lat,
             list_min(list_transform(closed, lambda v: v[1])) AS min_lon,
             list_max(list_transform(closed, lambda v: v[1])) AS max_lon FROM rings)
SELECT *, (floor(min_lat / 0.5) + 0.5) * 0.5 AS min_cell_lat, (floor(min_lon / 0.5) + 0.5) * 0.5 AS min_cell_lon,
          (floor(max_lat / 0.5) + 0.5) * 0.5 AS max_cell_lat, (floor(max_lon / 0.5) + 0.5) * 0.5 AS max_cell_lon
FROM b"""

GNOMONIC_DENSITY_PROJECTION_LITERAL = f"""WITH {DENSITY_CELLS},
c AS (SELECT {CENTRES}, n, p FROM density),
t AS (SELECT *, radians(cell_lat) AS lam, radians(cell_lon) AS phi,
             cos(radians(cell_lon)) * cos(radians(cell_lat)) AS d FROM c)
SELECT cell_lat, cell_lon, n, p,
       CASE WHEN d <> 0 THEN 6371.0 * atan2(cos(phi) * sin(lam) / d, 6371.0) END AS x,
       CASE WHEN d <> 0 THEN 6371.0 * atan2(sin(phi) / d, 6371.0) END AS y
FROM t"""

EXPOSURE_LOG_RASTER = f"""WITH {ENCOUNTER_CTES},
surface AS (SELECT lat_idx, lon_idx, CASE WHEN p > 0 THEN ln(p) END AS value
            FROM cell_exposure WHERE op = '{SURFACE_OP}'),
box AS (SELECT min(lat_idx) AS lat0, max(lat_idx) AS lat1, min(lon_idx) AS lon0, max(lon_idx) AS lon1,
               min(value) AS fill FROM surface HAVING count(*) > 0),
grid AS (SELECT CAST(r AS INT) AS row_idx, CAST(c AS INT) AS col_idx, lat0 + r AS lat_idx, lon0 + c AS lon_idx, fill
         FROM (SELECT *, unnest(range(0, lon1 - lon0 + 1)) AS c
               FROM (SELECT *, unnest(range(0, lat1 - lat0 + 1)) AS r FROM box))),
raster AS (SELECT row_idx, col_idx, {CENTRES}, coalesce(s.value, g.fill) AS value
           FROM grid g LEFT JOIN surface s USING (lat_idx, lon_idx))
SELECT row_idx, col_idx, cell_lat, cell_lon, value,
  (6370997.0 * cos(radians(1.0))) * (radians(cell_lon) - radians(-180.0)) AS x,
  (6370997.0 * cos(radians(1.0))) * (ln(tan(pi() / 4 + radians(cell_lat) / 2))
                                     - ln(tan(pi() / 4 + radians(-89.0) / 2))) AS y
FROM raster"""

PLAN_ARCHIVE_BACKFILL = """WITH
days AS (SELECT CAST(t.day AS DATE) AS day
         FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(day)),
names AS (SELECT store, regexp_extract(path, '[^/]*$') AS name FROM archive_listing),
named_days AS (SELECT CASE WHEN store IN ('hdfs', 'local') AND ends_with(name, '.tar.gz') THEN name[:-8]
                           WHEN store = 'local' AND ends_with(name, '.zip') THEN name[:-5] END AS stem
               FROM names),
present AS (SELECT d.day FROM days d JOIN named_days n ON n.stem = strftime(d.day, '%Y-%m-%d'))
SELECT day FROM days WHERE day NOT IN (SELECT day FROM present)"""

INGEST_POSITION_REPORTS = """SELECT CAST(try_strptime(substr(archive, 1, 10), '%Y-%m-%d') AS DATE) AS archive_day,
       count(*) AS reports
FROM position_reports GROUP BY 1"""

DAILY_TRAFFIC_BY_CELL = f"""WITH {REPORT_CTES}
SELECT CAST(epoch_ms(PosTime) AS DATE) AS day, {CENTRES}, count(*) AS n
FROM clean_timed GROUP BY ALL"""

# Report fields of a raw line by JSON kind; the rest are strings.
LINE_INTEGERS = ("GAlt", "Alt", "PosTime")
LINE_NUMBERS = ("Lat", "Long", "Spd", "Trak")
LINE_BOOLEANS = ("Gnd", "PosStale", "CallSus")
LINE_STRINGS = ("Icao", "Reg", "Call", "Op", "OpIcao", "Type", "Sqk")


def _is_integer(field: str) -> str:
    kind = f"json_type(line, '$.{field}')"
    return (f"({kind} = 'BIGINT' OR ({kind} = 'UBIGINT'"
            f" AND TRY_CAST(json_extract_string(line, '$.{field}') AS BIGINT) IS NOT NULL))")


def _field_ok(field: str, kinds: str) -> str:
    return f"coalesce(json_type(line, '$.{field}') IN ('NULL', {kinds}), true)"


LINE_CHECKS = " AND ".join(
    ["json_type(line) = 'OBJECT'", _is_integer("Id")]
    + [f"(coalesce(json_type(line, '$.{f}') = 'NULL', true) OR {_is_integer(f)})" for f in LINE_INTEGERS]
    + [_field_ok(f, "'BIGINT', 'UBIGINT', 'DOUBLE'") for f in LINE_NUMBERS]
    + [_field_ok(f, "'BOOLEAN'") for f in LINE_BOOLEANS]
    + [_field_ok(f, "'VARCHAR'") for f in LINE_STRINGS])
# Only well-formed text is inspected further (a CASE, since AND does not stop early).
LINE_VALID = f"CASE WHEN json_valid(line) THEN {LINE_CHECKS} ELSE false END"

LINE_CTES = f"""
positions AS (SELECT archive, member, line_no, any_value(line) AS line FROM report_lines
              WHERE line IS NOT NULL AND trim(line, ' \t\n\r') <> '' GROUP BY ALL),
checked AS (SELECT *, coalesce({LINE_VALID}, false) AS ok FROM positions),
line_reports AS (
  SELECT CAST(json_extract(line, '$.Id') AS BIGINT) AS Id,
         json_extract_string(line, '$.Icao') AS Icao, json_extract_string(line, '$.Reg') AS Reg,
         json_extract_string(line, '$.Call') AS Call, json_extract_string(line, '$.Op') AS Op,
         json_extract_string(line, '$.OpIcao') AS OpIcao, json_extract_string(line, '$.Type') AS Type,
         CAST(json_extract(line, '$.Lat') AS DOUBLE) AS Lat, CAST(json_extract(line, '$.Long') AS DOUBLE) AS "Long",
         CAST(json_extract(line, '$.GAlt') AS BIGINT) AS GAlt, CAST(json_extract(line, '$.Alt') AS BIGINT) AS Alt,
         CAST(json_extract(line, '$.Spd') AS DOUBLE) AS Spd, CAST(json_extract(line, '$.Trak') AS DOUBLE) AS Trak,
         CAST(json_extract(line, '$.Gnd') AS BOOLEAN) AS Gnd, json_extract_string(line, '$.Sqk') AS Sqk,
         CAST(json_extract(line, '$.PosTime') AS BIGINT) AS PosTime,
         CAST(json_extract(line, '$.PosStale') AS BOOLEAN) AS PosStale,
         CAST(json_extract(line, '$.CallSus') AS BOOLEAN) AS CallSus, archive, member
  FROM checked WHERE ok),
all_reports AS (SELECT * FROM position_reports UNION ALL SELECT * FROM line_reports)"""

INGEST_REPORT_LINES = f"""WITH {LINE_CTES},
per_archive AS (SELECT archive, count(*) AS lines FROM report_lines GROUP BY archive),
outcome AS (SELECT archive, count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS quarantined
            FROM checked GROUP BY archive)
SELECT archive, lines, coalesce(loaded, 0) AS loaded, coalesce(quarantined, 0) AS quarantined
FROM per_archive LEFT JOIN outcome USING (archive)"""

UPSERT_DAILY_CELL_AIRLINE_COUNTS = f"""WITH {LINE_CTES},{report_ctes('all_reports')}
SELECT CAST(try_strptime(substr(archive, 1, 10), '%Y-%m-%d') AS DATE) AS archive_day, {CENTRES}, Op AS op,
       count(*) AS n
FROM clean_op GROUP BY ALL"""

REFRESH_EXPOSURE_AFTER_NEW_DAYS = f"""WITH {LINE_CTES},{encounter_ctes(source='all_reports')}
SELECT op, sum(p) AS p FROM cell_exposure GROUP BY op"""

# Job name -> reference SQL, for the tests.  Streams end equal to the batch jobs.
REPORT_CLEANING_LOSSES = """SELECT archive, CASE
    WHEN GAlt IS NULL OR GAlt <= 0 THEN 'altitude' WHEN Lat IS NULL OR "Long" IS NULL THEN 'position'
    WHEN Reg IS NULL OR Reg = '' THEN 'registration' WHEN Call IS NULL OR Call = Reg THEN 'call_sign'
    WHEN PosStale IS NOT NULL THEN 'stale' WHEN CallSus IS NULL OR CallSus THEN 'suspect'
    WHEN Op IS NULL THEN 'no_airline' ELSE 'kept' END AS reason, count(*) AS n
FROM position_reports GROUP BY ALL"""

AIRLINE_SPELLINGS = """WITH
spellings AS (SELECT Op AS op, lower(trim(nfc_normalize(Op), E' \\t\\n\\r')) AS name, count(*) AS reports
              FROM position_reports WHERE Op IS NOT NULL GROUP BY ALL)
SELECT op, first_value(op) OVER (PARTITION BY name ORDER BY reports DESC, op) AS airline, reports FROM spellings"""

RECOVER_MISSING_AIRLINES = f"""WITH
named AS (SELECT OpIcao AS code, Op AS name, count(*) AS n FROM position_reports
          WHERE OpIcao <> '' AND regexp_matches(Op, '\\S') GROUP BY ALL),
names AS (SELECT code, name FROM named QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, name) = 1)
SELECT Id, PosTime, archive, member, OpIcao, CASE WHEN regexp_matches(Op, '\\S') THEN Op ELSE name END AS op,
  name IS NOT NULL AND NOT coalesce(regexp_matches(Op, '\\S'), false) AS recovered
FROM position_reports LEFT JOIN names ON OpIcao = code WHERE {CLEAN}"""

EXPOSURE_RANK_BY_CELL = f"""WITH {ENCOUNTER_CTES},
flown AS (SELECT op, sum(n) AS reports FROM counts GROUP BY op)
SELECT {CENTRES}, op, row_number() OVER (PARTITION BY lat_idx, lon_idx
         ORDER BY sign(weather) * e.n::DOUBLE / f.reports::DOUBLE DESC, op) AS rank, p
FROM cell_exposure JOIN enc_counts e USING (lat_idx, lon_idx, op) JOIN flown f USING (op)"""

ENCOUNTER_COUNTS_BY_AIRLINE_MONTH = f"""WITH {ENCOUNTER_CTES}
SELECT strftime(DATE '1970-01-01' + CAST(PosTime // 86400000 AS INT), '%Y-%m') AS month, op, count(*) AS n
FROM pairs GROUP BY ALL"""

ADVISORY_HOURS_BY_HAZARD = f"""WITH {ADVISORY_CTES}
SELECT strftime(d, '%Y-%m') AS month, coalesce(properties.hazard, '') AS hazard, count(*) AS advisories,
       sum(to_ms - from_ms) / 3600000.0 AS hours
FROM weather_adv GROUP BY ALL"""

# An episode starts where no other advisory of the cell is still valid, and ends where none goes on.
EPISODE_CTES = f"""{ADVISORY_CTES},
spans AS (SELECT DISTINCT lat_idx, lon_idx, from_ms, to_ms, raw_text FROM weather_cover WHERE to_ms > from_ms),
starts AS (SELECT DISTINCT lat_idx, lon_idx, from_ms AS start_ms FROM spans s WHERE NOT EXISTS (
  SELECT 1 FROM spans o WHERE o.lat_idx = s.lat_idx AND o.lon_idx = s.lon_idx
                          AND o.from_ms < s.from_ms AND o.to_ms >= s.from_ms)),
owned AS (SELECT s.*, b.start_ms FROM spans s ASOF JOIN starts b
          ON s.lat_idx = b.lat_idx AND s.lon_idx = b.lon_idx AND s.from_ms >= b.start_ms),
episodes AS (SELECT lat_idx, lon_idx, start_ms, max(to_ms) AS end_ms, count(DISTINCT raw_text) AS bulletins
             FROM owned GROUP BY ALL)"""

WEATHER_EPISODES_BY_CELL = f"""WITH {EPISODE_CTES}
SELECT {CENTRES}, start_ms, end_ms, bulletins FROM episodes"""

TRAFFIC_UNDER_WEATHER_BY_CELL = f"""WITH {REPORT_CTES},{EPISODE_CTES},
flown AS (SELECT * FROM clean_timed WHERE PosTime >= 1735689600000 AND PosTime < 1767225600000),
total AS (SELECT lat_idx, lon_idx, count(*) AS total FROM flown GROUP BY ALL),
met AS (SELECT lat_idx, lon_idx, count(*) AS met FROM flown JOIN episodes USING (lat_idx, lon_idx)
        WHERE start_ms < PosTime AND PosTime < end_ms GROUP BY ALL),
hours AS (SELECT lat_idx, lon_idx,
                 sum(least(end_ms, 1767225600000) - greatest(start_ms, 1735689600000)) / 3600000.0 AS weather_hours
          FROM episodes WHERE end_ms > 1735689600000 AND start_ms < 1767225600000 GROUP BY ALL),
both_sides AS (SELECT lat_idx, lon_idx, weather_hours, 8760 - weather_hours AS calm_hours,
                      coalesce(met, 0) AS weather_reports, total - coalesce(met, 0) AS calm_reports
               FROM total JOIN hours USING (lat_idx, lon_idx) LEFT JOIN met USING (lat_idx, lon_idx))
SELECT {CENTRES}, weather_hours, calm_hours, weather_reports, calm_reports,
       (weather_reports / weather_hours) / nullif(calm_reports / nullif(calm_hours, 0), 0) AS ratio FROM both_sides"""

MET_CTES = f"""{ENCOUNTER_CTES},
flown AS (SELECT *, DATE '1970-01-01' + CAST(PosTime // 86400000 AS INT) AS day, row_number() OVER () AS row_no
          FROM clean_timed),
met AS (SELECT r.*, a.raw_text, a.hazard FROM flown r
        JOIN enc_cover a ON r.lat_idx = a.lat_idx AND r.lon_idx = a.lon_idx AND {BOUNDS_TEST}
        WHERE {inside('r.Lat', 'r."Long"', 'a.closed')})"""

FLIGHTS_THROUGH_WEATHER = f"""WITH {MET_CTES},
flights AS (SELECT day, Reg, Call, count(DISTINCT PosTime) AS positions FROM flown GROUP BY ALL)
SELECT CAST(day AS DATE) AS day, Reg AS reg, Call AS callsign, any_value(positions) AS positions,
       count(DISTINCT PosTime) AS weather_positions, count(DISTINCT raw_text) AS bulletins,
       list_sort(list(DISTINCT hazard)) AS hazards, min(PosTime) AS first_ms, max(PosTime) AS last_ms
FROM met JOIN flights USING (day, Reg, Call) GROUP BY day, Reg, Call"""

EXPOSURE_CHECK_BY_AIRLINE = f"""WITH {MET_CTES},
total AS (SELECT Op AS op, count(*) AS reports FROM flown GROUP BY ALL),
hit AS (SELECT Op AS op, count(DISTINCT row_no) AS n FROM met GROUP BY ALL),
estimate AS (SELECT op, sum(p) AS estimate FROM cell_exposure GROUP BY op)
SELECT op, reports, coalesce(n, 0) AS weather_reports, coalesce(n, 0) / reports AS direct, estimate
FROM total LEFT JOIN hit USING (op) LEFT JOIN estimate USING (op)"""

AIRLINE_WEATHER_AVOIDANCE = f"""WITH {MET_CTES},
hit AS (SELECT DISTINCT row_no FROM met),
flagged AS (SELECT Op AS op, lat_idx, lon_idx, date_trunc('month', day) AS month, hit.row_no IS NOT NULL AS met
            FROM flown LEFT JOIN hit USING (row_no)),
shares AS (SELECT op, met, avg(CAST(met AS DOUBLE)) OVER (PARTITION BY lat_idx, lon_idx, month) AS share FROM flagged)
SELECT op, count(*) AS reports, count(*) FILTER (met) AS observed, sum(share) AS expected,
       count(*) FILTER (met) / nullif(sum(share), 0) AS ratio FROM shares GROUP BY op"""

EXPOSURE_CONFIDENCE_BY_AIRLINE = f"""WITH {MET_CTES},
hit AS (SELECT DISTINCT row_no FROM met),
days AS (SELECT Op AS op, day, count(*) AS n, count(hit.row_no) AS m FROM flown LEFT JOIN hit USING (row_no) GROUP BY ALL),
total AS (SELECT op, count(*) AS days, sum(n) AS n, sum(m) AS m FROM days GROUP BY op),
left_out AS (SELECT op, (t.m - d.m) / nullif(t.n - d.n, 0) AS s FROM days d JOIN total t USING (op)),
means AS (SELECT op, avg(s) AS mean FROM left_out GROUP BY op),
errors AS (SELECT op, sum((s - mean) * (s - mean)) AS squares FROM left_out JOIN means USING (op) GROUP BY op),
result AS (SELECT op, days, m / n AS share, CASE WHEN days > 1 THEN sqrt((days - 1) / days * squares) END AS std_error
           FROM total JOIN errors USING (op))
SELECT op, days, share, std_error, CASE WHEN days > 1 THEN greatest(share - 1.96 * std_error, 0) END AS low,
       CASE WHEN days > 1 THEN least(share + 1.96 * std_error, 1) END AS high FROM result"""

WEATHER_ALERTS = f"""WITH {MET_CTES}
SELECT CAST(day AS DATE) AS day, Reg AS reg, Call AS callsign, raw_text AS bulletin, min(PosTime) AS entered_ms
FROM met GROUP BY ALL"""

ADVISORY_DAY_FILES = f"""WITH {VALIDITY_CTES},{RING_CTES}
SELECT file_name, properties.hazard AS hazard, properties.base AS base, properties.top AS top, from_ms, to_ms, raw_text,
       CASE WHEN len(ring0) > 0 AND list_bool_and(list_transform(ring0,
         lambda v: coalesce(len(v) = 2 AND v[1] IS NOT NULL AND v[2] IS NOT NULL, false))) THEN ring0 END AS ring
FROM r0"""

BY_JOB = {
    "airline_weather_avoidance": AIRLINE_WEATHER_AVOIDANCE,
    "exposure_confidence_by_airline": EXPOSURE_CONFIDENCE_BY_AIRLINE,
    "stream_weather_alerts": WEATHER_ALERTS,
    "report_cleaning_losses": REPORT_CLEANING_LOSSES,
    "airline_spellings": AIRLINE_SPELLINGS,
    "recover_missing_airlines": RECOVER_MISSING_AIRLINES,
    "exposure_rank_by_cell": EXPOSURE_RANK_BY_CELL,
    "exposure_check_by_airline": EXPOSURE_CHECK_BY_AIRLINE,
    "encounter_counts_by_airline_month": ENCOUNTER_COUNTS_BY_AIRLINE_MONTH,
    "flights_through_weather": FLIGHTS_THROUGH_WEATHER,
    "advisory_hours_by_hazard": ADVISORY_HOURS_BY_HAZARD,
    "weather_episodes_by_cell": WEATHER_EPISODES_BY_CELL,
    "traffic_under_weather_by_cell": TRAFFIC_UNDER_WEATHER_BY_CELL,
    "advisory_day_files": ADVISORY_DAY_FILES,
    "airline_share_by_cell": AIRLINE_SHARE_BY_CELL,
    "traffic_density_by_cell": TRAFFIC_DENSITY_BY_CELL,
    "dominant_airline_by_cell": DOMINANT_AIRLINE_BY_CELL,
    "cell_given_airline": CELL_GIVEN_AIRLINE,
    "report_total": REPORT_TOTAL,
    "dedupe_reports_per_minute": DEDUPE_REPORTS_PER_MINUTE,
    "enrich_advisory_validity": ADVISORY_VALIDITY,
    "advisory_validity_rejects": ADVISORY_VALIDITY_REJECTS,
    "validity_dates": VALIDITY_DATES,
    "advisory_area_rings": ADVISORY_AREA_RINGS,
    "advisory_cell_cover": ADVISORY_CELL_COVER,
    "advisory_cell_cover_inclusive": ADVISORY_CELL_COVER_INCLUSIVE,
    "weather_frequency_by_cell": WEATHER_FREQUENCY_BY_CELL,
    "encounters": ENCOUNTERS,
    "encounter_counts": ENCOUNTER_COUNTS,
    "airline_share_under_weather": AIRLINE_SHARE_UNDER_WEATHER,
    "exposure_factors": EXPOSURE_FACTORS,
    "exposure_by_cell_airline": EXPOSURE_BY_CELL_AIRLINE,
    "exposure_by_airline": EXPOSURE_BY_AIRLINE,
    "clean_reports": CLEAN_REPORTS,
    "clean_reports_with_operator": CLEAN_REPORTS_WITH_OPERATOR,
    "clean_reports_timed": CLEAN_REPORTS_TIMED,
    "reports_in_month": REPORTS_IN_MONTH,
    "assign_cells": ASSIGN_CELLS,
    "cell_report_counts": CELL_REPORT_COUNTS,
    "cell_airline_counts": CELL_AIRLINE_COUNTS,
    "advisories_timed": ADVISORIES_TIMED,
    "advisories_banded": ADVISORIES_BANDED,
    "advisory_ceilings": ADVISORY_CEILINGS,
    "cell_advisory_time": CELL_ADVISORY_TIME,
    "weather_frequency_by_hazard": WEATHER_FREQUENCY_BY_HAZARD,
    "encounter_counts_by_hazard": ENCOUNTER_COUNTS_BY_HAZARD,
    "encounter_counts_by_day": ENCOUNTER_COUNTS_BY_DAY,
    "dominant_airline_under_weather": DOMINANT_AIRLINE_UNDER_WEATHER,
    "exposure_share_by_cell": EXPOSURE_SHARE_BY_CELL,
    "encounters_coarse": ENCOUNTERS_COARSE,
    "encounters_exact": ENCOUNTERS_EXACT,
    "exposure_coarse_by_airline": EXPOSURE_COARSE_BY_AIRLINE,
    "exposure_exact_by_airline": EXPOSURE_EXACT_BY_AIRLINE,
    "exposure_inclusive_cover_by_airline": EXPOSURE_INCLUSIVE_COVER_BY_AIRLINE,
    "airline_exposure_surface": AIRLINE_EXPOSURE_SURFACE,
    "log_surface": LOG_SURFACE,
    "surface_crop": SURFACE_CROP,
    "surface_extent": SURFACE_EXTENT,
    "cell_candidate_pairs": CELL_CANDIDATE_PAIRS,
    "reports_in_advisory_polygons": REPORTS_IN_ADVISORY_POLYGONS,
    "validity_tokens": VALIDITY_TOKENS,
    "validity_dates_nearest": VALIDITY_DATES_NEAREST,
    "flatten_advisories": FLATTEN_ADVISORIES,
    "assign_cells_one_degree": ASSIGN_CELLS_ONE_DEGREE,
    "monthly_exposure_by_airline": MONTHLY_EXPOSURE_BY_AIRLINE,
    "exposure_by_airline_hazard": EXPOSURE_BY_AIRLINE_HAZARD,
    "dense_raster": DENSE_RASTER,
    "mercator_raster_coordinates": MERCATOR_RASTER_COORDINATES,
    "gnomonic_density_projection": GNOMONIC_DENSITY_PROJECTION,
    "exposure_by_airline_per_month": EXPOSURE_BY_AIRLINE_PER_MONTH,
    "cell_advisory_lists": CELL_ADVISORY_LISTS,
    "advisory_polygon_bounds": ADVISORY_POLYGON_BOUNDS,
    "gnomonic_density_projection_literal": GNOMONIC_DENSITY_PROJECTION_LITERAL,
    "exposure_log_raster": EXPOSURE_LOG_RASTER,
    "plan_archive_backfill": PLAN_ARCHIVE_BACKFILL,
    "ingest_position_reports": INGEST_POSITION_REPORTS,
    "stream_airline_share_by_cell": AIRLINE_SHARE_BY_CELL,
    "stream_encounter_counts": ENCOUNTER_COUNTS,
    "stream_dedupe_reports_per_minute": DEDUPE_REPORTS_PER_MINUTE,
    "stream_daily_traffic_by_cell": DAILY_TRAFFIC_BY_CELL,
    "stream_weather_frequency_by_cell": WEATHER_FREQUENCY_BY_CELL,
    "stream_exposure_by_airline": EXPOSURE_BY_AIRLINE,
    "ingest_report_lines": INGEST_REPORT_LINES,
    "stream_report_lines_ingest": INGEST_REPORT_LINES,
    "upsert_daily_cell_airline_counts": UPSERT_DAILY_CELL_AIRLINE_COUNTS,
    "refresh_exposure_after_new_days": REFRESH_EXPOSURE_AFTER_NEW_DAYS,
    "read_saved_results": AIRLINE_SHARE_BY_CELL,
    "map_surface_file": AIRLINE_EXPOSURE_SURFACE,
}
