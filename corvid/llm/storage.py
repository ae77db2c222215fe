"""Results of costly steps as tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from corvid.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    The table cuts the lineage: later steps read it instead of repeating the work,
    and a lost executor costs only the tasks that it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(schema: StructType, columns: str) -> StructType:
    """``schema`` with more columns, given as DDL, at its end."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])
