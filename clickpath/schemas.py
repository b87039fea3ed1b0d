"""Declared schemas of the exports, the daily JSON records and the prediction log.

Readers always apply these; nothing is inferred, so ids stay text and dates stay dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickpath.config import CATEGORICALS

SESSION_FIELDS = [
    T.StructField("session_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("visit_date", T.DateType()),
    T.StructField("visit_time", T.StringType()),
    T.StructField("visit_number", T.LongType()),
] + [T.StructField(c, T.StringType()) for c in CATEGORICALS]

HIT_FIELDS = [
    T.StructField("session_id", T.StringType()),
    T.StructField("hit_date", T.DateType()),
    T.StructField("hit_time", T.DoubleType()),
    T.StructField("hit_number", T.LongType()),
    T.StructField("hit_type", T.StringType()),
    T.StructField("hit_referer", T.StringType()),
    T.StructField("hit_page_path", T.StringType()),
    T.StructField("event_category", T.StringType()),
    T.StructField("event_action", T.StringType()),
    T.StructField("event_label", T.StringType()),
    T.StructField("event_value", T.DoubleType()),
]

# Export records as they appear in CSV files and daily JSON deliveries.
SESSIONS = T.StructType(SESSION_FIELDS)
HITS = T.StructType(HIT_FIELDS)

# CSV exports carry an unnamed integer row id as their first column.
SESSIONS_CSV = T.StructType([T.StructField("_row", T.LongType())] + SESSION_FIELDS)
HITS_CSV = T.StructType([T.StructField("_row", T.LongType())] + HIT_FIELDS)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("date_time", T.TimestampType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)

FEATURE_LIST = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("raw_key", T.StringType()),
    ]
)

BATCH_FIELDS = [T.StructField("row_id", T.LongType()), T.StructField("batch_date", T.DateType())]
SESSION_TABLE = T.StructType(SESSION_FIELDS + BATCH_FIELDS)
HIT_TABLE = T.StructType(HIT_FIELDS + BATCH_FIELDS)


class SchemaError(ValueError):
    pass


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """``df`` itself, if it has every expected column in its type; further columns are allowed.

    The error names each column that is missing or of another type.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    faults = [f"{table}.{f.name} is missing" if f.name not in found else
              f"{table}.{f.name} is {found[f.name].simpleString()}, not {f.dataType.simpleString()}"
              for f in expected.fields if found.get(f.name) != f.dataType]
    if faults:
        raise SchemaError("; ".join(faults))
    return df
