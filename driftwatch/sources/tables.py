"""Declared schemas and readers for the monitor's input tables.

Every table is read with a declared schema, never an inferred one, so a
changed upstream file fails loudly at the scan instead of silently changing
column types downstream. Parquet is the storage format; column pruning and
filter pushdown reach the scan because every job selects its columns
explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Attribute columns of a customer row, in their stored order (after customerID).
CUSTOMER_ATTRIBUTES = [
    ("gender", T.StringType()),
    ("SeniorCitizen", T.LongType()),
    ("Partner", T.StringType()),
    ("Dependents", T.StringType()),
    ("tenure", T.LongType()),
    ("PhoneService", T.StringType()),
    ("MultipleLines", T.StringType()),
    ("InternetService", T.StringType()),
    ("OnlineSecurity", T.StringType()),
    ("OnlineBackup", T.StringType()),
    ("DeviceProtection", T.StringType()),
    ("TechSupport", T.StringType()),
    ("StreamingTV", T.StringType()),
    ("StreamingMovies", T.StringType()),
    ("Contract", T.StringType()),
    ("PaperlessBilling", T.StringType()),
    ("PaymentMethod", T.StringType()),
    ("MonthlyCharges", T.DoubleType()),
    ("TotalCharges", T.StringType()),
    ("Churn", T.StringType()),
    ("notes", T.StringType()),
]

# The categorical attributes that become indicator columns (gender to PaymentMethod).
CATEGORICAL_COLUMNS = [name for name, dtype in CUSTOMER_ATTRIBUTES
                       if isinstance(dtype, T.StringType)
                       and name not in ("TotalCharges", "Churn", "notes")]

# The numeric features of a prepared customer row, in order.
NUMERIC_FEATURES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]


def _fields(pairs):
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


SCHEMAS: dict[str, T.StructType] = {
    "churn_records": T.StructType(
        _fields([("customerID", T.StringType())] + CUSTOMER_ATTRIBUTES)),
    "batch_rows": T.StructType(_fields(
        [("row_id", T.LongType()), ("batch_id", T.StringType()),
         ("arrived_at", T.TimestampType()), ("customerID", T.StringType())]
        + CUSTOMER_ATTRIBUTES)),
    "batch_meta": T.StructType(_fields([
        ("batch_id", T.StringType()), ("created_at", T.TimestampType()),
        ("drift_type", T.StringType()), ("drift_intensity", T.DoubleType()),
        ("shifted_cols", T.ArrayType(T.StringType())), ("source", T.StringType())])),
    "model_scores": T.StructType(_fields([
        ("row_id", T.LongType()), ("model_version", T.StringType()),
        ("scored_at", T.TimestampType()), ("churn_score", T.DoubleType()),
        ("predicted", T.IntegerType())])),
    "failure_weights": T.StructType(_fields([
        ("feature", T.StringType()), ("coefficient", T.DoubleType()),
        ("model_version", T.StringType())])),
    "events": T.StructType(_fields([
        ("event_id", T.LongType()), ("ts", T.TimestampNTZType()), ("user_id", T.LongType()),
        ("event_type", T.StringType()), ("value", T.DoubleType()), ("props", T.StringType())])),
    "lineitem": T.StructType(_fields([
        ("l_orderkey", T.LongType()), ("l_partkey", T.LongType()), ("l_suppkey", T.LongType()),
        ("l_linenumber", T.IntegerType()), ("l_quantity", T.DoubleType()),
        ("l_extendedprice", T.DoubleType()), ("l_discount", T.DoubleType()),
        ("l_tax", T.DoubleType()), ("l_returnflag", T.StringType()),
        ("l_linestatus", T.StringType()), ("l_shipdate", T.TimestampNTZType())])),
    "customer": T.StructType(_fields([
        ("c_custkey", T.LongType()), ("c_name", T.StringType()), ("c_nationkey", T.IntegerType()),
        ("c_acctbal", T.DoubleType()), ("c_mktsegment", T.StringType())])),
    "orders": T.StructType(_fields([
        ("o_orderkey", T.LongType()), ("o_custkey", T.LongType()),
        ("o_orderstatus", T.StringType()), ("o_totalprice", T.DoubleType()),
        ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", T.StringType())])),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder at ``path`` with the declared schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def require_stored_columns(spark: SparkSession, path: str, name: str) -> None:
    """Raise when the files at ``path`` lack a column of table ``name``.

    Reading with a declared schema fills an absent column with nulls, so the stored files
    themselves are asked.
    """
    require_columns(spark.read.parquet(path), SCHEMAS[name].names, f"table {name} at {path}")


def require_columns(df: DataFrame, columns, what: str = "table") -> None:
    """Raise when ``df`` lacks any of ``columns``; extra columns are fine."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream can watch for table ``name``.

    A streaming file source lists a folder or a pattern, not a single file, so the
    table's location is given as a pattern that matches exactly its own name.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
