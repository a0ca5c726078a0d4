"""Explicit schemas of the raw inputs and a reader for a folder of them.

The raw layer is what the collectors land: the app log topic, the database
change topic, the routing rules, the dimension tables as they stood before the
feed started, and the word list for Chinese search phrases.  Schemas are
declared, never inferred, so a malformed file fails loudly instead of
silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, TS = T.StringType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APP_LOG = _schema(("seq", L), ("line", S), ("recv_time", TS))
DB_CHANGES = _schema(("seq", L), ("value", S), ("recv_time", TS))
TABLE_PROCESS = _schema(("source_table", S), ("operate_type", S), ("sink_type", S), ("sink_table", S),
                        ("sink_columns", S), ("sink_pk", S), ("sink_extend", S))
TABLE_PROCESS_CHANGES = _schema(("change_time", TS), ("action", S), *((f.name, S) for f in TABLE_PROCESS))
SEGMENT_DICT = _schema(("word", S), ("freq", L))

# Dimension tables as stored: every column is text, the first one is the key.
DIM_COLUMNS = {
    "dim_sku_info": ["id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id", "category3_id",
                     "create_time"],
    "dim_spu_info": ["id", "spu_name", "description", "category3_id", "tm_id"],
    "dim_base_trademark": ["id", "tm_name", "logo_url"],
    "dim_base_category3": ["id", "name", "category2_id"],
    "dim_base_province": ["id", "name", "region_id", "area_code", "iso_code", "iso_3166_2"],
}

SCHEMAS = {
    "app_log": APP_LOG,
    "db_changes": DB_CHANGES,
    "table_process": TABLE_PROCESS,
    "table_process_changes": TABLE_PROCESS_CHANGES,
    "segment_dict": SEGMENT_DICT,
    **{name: _schema(*[(c, S) for c in cols]) for name, cols in DIM_COLUMNS.items()},
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """The raw tables of one landing folder, read on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def dims(self) -> dict[str, DataFrame]:
        """The five dimension tables by name."""
        return {name: read_table(self.spark, self.base_dir, name) for name in DIM_COLUMNS}
