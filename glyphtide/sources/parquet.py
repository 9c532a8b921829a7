"""Read and write plain Parquet tables, always reading with an explicit schema.

An explicit schema avoids a schema inference job. It also makes the result independent of
file listing order: columns missing from older files are read as null.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glyphtide.schemas import TABLE_SCHEMAS, Schema, to_ddl
from glyphtide.sources import files


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an exported table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table from ``data_dir`` using its schema in ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def read_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table, or return an empty DataFrame if ``path`` doesn't exist. Other errors propagate."""
    if not files.exists(spark, path):
        return from_rows(spark, schema, [])
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_files(
    spark: SparkSession, path: str, relative_paths: Collection[str], schema: Schema
) -> DataFrame:
    """Read specific files under ``path``, given in the format returned by ``files.list_input_files``."""
    if not relative_paths:
        return from_rows(spark, schema, [])
    paths = [
        path.rstrip("/") + relative_path for relative_path in sorted(relative_paths)
    ]
    escaped_paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", file_path) for file_path in paths
    ]
    return (
        spark.read.schema(to_ddl(schema))
        .option("basePath", path)
        .parquet(*escaped_paths)
    )


def stream_files(
    spark: SparkSession, path: str, schema: Schema, **options: int
) -> DataFrame:
    """Stream the single file at ``path``, or all existing and future files under that directory."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    else:
        files.make_folder(spark, path)
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fail if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_writer_options(df: DataFrame) -> dict[str, str]:
    """Return options that disable dictionary encoding for binary columns, whose values rarely repeat."""
    binary_columns = [name for name, data_type in df.dtypes if data_type == "binary"]
    return {f"parquet.enable.dictionary#{name}": "false" for name in binary_columns}


def from_rows(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as a run record. Missing fields are null.

    Converting through Arrow produces a relation that Spark reads without starting Python workers.
    """
    struct = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def from_tuples(
    spark: SparkSession, schema: Schema, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame as in ``from_rows``, from tuples with one value per column in schema order."""
    return from_rows(
        spark, schema, [dict(zip(schema, row, strict=True)) for row in rows]
    )
