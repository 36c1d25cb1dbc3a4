"""Declared schemas of the inputs, so no read has to infer one."""

from pyspark.sql import types as T

POSITION_REPORT_SCHEMA = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("Icao", T.StringType()),
    T.StructField("Reg", T.StringType()),
    T.StructField("Call", T.StringType()),
    T.StructField("Op", T.StringType()),
    T.StructField("OpIcao", T.StringType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Long", T.DoubleType()),
    T.StructField("GAlt", T.LongType()),
    T.StructField("Alt", T.LongType()),
    T.StructField("Spd", T.DoubleType()),
    T.StructField("Trak", T.DoubleType()),
    T.StructField("Gnd", T.BooleanType()),
    T.StructField("Sqk", T.StringType()),
    T.StructField("PosTime", T.LongType()),
    T.StructField("PosStale", T.BooleanType()),
    T.StructField("CallSus", T.BooleanType()),
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
])

REPORT_COLUMNS = [f.name for f in POSITION_REPORT_SCHEMA.fields]

# The fields a raw report line may carry: every report column but the two
# that name the file it came from.
REPORT_FIELDS = [f for f in POSITION_REPORT_SCHEMA.fields if f.name not in ("archive", "member")]

ARCHIVE_BUNDLE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

ADVISORY_PROPERTIES = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("icaoId", T.StringType()),
    T.StructField("firId", T.StringType()),
    T.StructField("seriesId", T.StringType()),
    T.StructField("hazard", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("base", T.LongType()),
    T.StructField("top", T.LongType()),
    T.StructField("dir", T.StringType()),
    T.StructField("spd", T.LongType()),
    T.StructField("chng", T.StringType()),
    T.StructField("rawSigmet", T.StringType()),
])

# Coordinates stay raw JSON text: their nesting depth depends on the
# geometry type, so no single array type fits every feature.
ADVISORY_GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])

SIGMET_FEATURE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("feature_no", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", ADVISORY_PROPERTIES),
    T.StructField("geometry", ADVISORY_GEOMETRY),
])

# One GeoJSON document per day file, as fetched or with validity added.
ADVISORY_FILE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType(ADVISORY_PROPERTIES.fields + [
            T.StructField("v_from", T.LongType()), T.StructField("v_to", T.LongType())])),
        T.StructField("geometry", ADVISORY_GEOMETRY),
    ]))),
])

REPORT_LINE_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ARCHIVE_LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified", T.TimestampType()),
])

RING_TYPE = T.ArrayType(T.ArrayType(T.DoubleType()))
