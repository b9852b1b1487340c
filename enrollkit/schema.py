"""Column names, Spark types and table rules of the enrollment data model.

Three shapes of an enrollment row are used throughout:

* ``raw``    -- one row per landed extract line: ``extract_id``, ``line_no``,
  ``loaded_at`` plus the 17 extract fields, all nullable and uncleaned.
* ``clean``  -- the 17 fields of rows with a valid age and sex label, with the
  two compact dates parsed to ``DATE`` and moved to the end of the row.
* ``stored`` -- the constrained table: surrogate ``id``, typed dates, two-place
  decimal prices and audit timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of an extract line, in file order (fields bind by position).
EXTRACT_FIELDS: tuple[str, ...] = (
    "cutoff_date", "student_id", "birth_date", "age", "sex", "workshop", "venue",
    "weekdays", "time_slot", "period", "resident_price", "public_price", "total_price",
    "department", "province", "district", "geo_code",
)

# Header line of a delimited extract file: the field names joined by ';'.
EXTRACT_HEADER = ";".join(EXTRACT_FIELDS)

PRICE_FIELDS: tuple[str, ...] = ("resident_price", "public_price", "total_price")
DATE_FIELDS: tuple[str, ...] = ("cutoff_date", "birth_date")

_FIELD_TYPES: dict[str, T.DataType] = {
    **{name: T.StringType() for name in EXTRACT_FIELDS},
    "age": T.IntegerType(),
    **{name: T.DoubleType() for name in PRICE_FIELDS},
}

EXTRACT_SCHEMA = T.StructType([T.StructField(n, _FIELD_TYPES[n], True) for n in EXTRACT_FIELDS])

LINE_KEY: tuple[str, ...] = ("extract_id", "line_no")
RAW_COLUMNS: tuple[str, ...] = ("extract_id", "line_no", "loaded_at", *EXTRACT_FIELDS)
RAW_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
        *EXTRACT_SCHEMA.fields,
    ]
)

# Cleaned rows: dates parsed and moved last.
CLEAN_COLUMNS: tuple[str, ...] = tuple(
    [n for n in EXTRACT_FIELDS if n not in DATE_FIELDS] + list(DATE_FIELDS)
)

PRICE_TYPE = T.DecimalType(10, 2)
AGE_MEAN_TYPE = T.DecimalType(5, 2)

STORED_COLUMNS: tuple[str, ...] = ("id", *EXTRACT_FIELDS, "created_at", "updated_at")
STORED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("cutoff_date", T.DateType(), True),
        T.StructField("student_id", T.StringType(), True),
        T.StructField("birth_date", T.DateType(), True),
        T.StructField("age", T.IntegerType(), True),
        *[T.StructField(n, T.StringType(), True) for n in EXTRACT_FIELDS[4:10]],
        *[T.StructField(n, PRICE_TYPE, True) for n in PRICE_FIELDS],
        *[T.StructField(n, T.StringType(), True) for n in EXTRACT_FIELDS[13:]],
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

EXTRACT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("cutoff_date", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

VENUE_CAPACITY_SCHEMA = T.StructType(
    [
        T.StructField("slot_id", T.LongType(), True),
        *[T.StructField(n, T.StringType(), True) for n in ("venue", "weekdays", "time_slot", "period")],
        T.StructField("capacity", T.IntegerType(), True),
    ]
)

# Maximum text lengths the stored table accepts, in characters.
LENGTH_LIMITS: dict[str, int] = {
    "student_id": 50,
    "sex": 20,
    "workshop": 200,
    "venue": 200,
    "weekdays": 100,
    "time_slot": 100,
    "period": 50,
    "department": 100,
    "province": 100,
    "district": 100,
    "geo_code": 10,
}

# Columns the stored table declares NOT NULL (besides its surrogate key).
NOT_NULL_FIELDS: tuple[str, ...] = ("cutoff_date", "student_id", "workshop")

# Stored ages must lie in this inclusive range.
AGE_MIN, AGE_MAX = 0, 120

# A DECIMAL(10,2) price must be below this magnitude once rounded.
PRICE_LIMIT = 10**8
