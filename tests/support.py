"""Helpers for writing small test extracts and comparing Spark results with DuckDB."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routebook.operators.sizing import BROADCAST_MEMORY_LIMIT, SMALL_FILES_LIMIT
from routebook.sources.schemas import SCHEMAS

at = datetime.fromisoformat

# Set the size thresholds to zero so the library treats every input as large.
LARGE_INPUT_SETTINGS = {
    limit.setting: "0" for limit in (SMALL_FILES_LIMIT, BROADCAST_MEMORY_LIMIT)
}


def create_arrow_table(ddl, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))


def create_df(spark, ddl, *rows):
    columns = StructType.fromDDL(ddl).names
    return spark.createDataFrame(
        create_arrow_table(ddl, [dict(zip(columns, row)) for row in rows]), ddl
    )


def write_extract(path, name, rows):
    rows_with_instance = [{"instance": "National", **row} for row in rows]
    pq.write_table(create_arrow_table(SCHEMAS[name], rows_with_instance), path)


def write_extracts(data_dir, rows_by_name):
    for name in SCHEMAS:
        write_extract(
            Path(data_dir) / f"{name}.parquet", name, rows_by_name.get(name, [])
        )
    return str(data_dir)


def query_duckdb(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def bag(table):
    """Return the rows of an Arrow table or DataFrame as a multiset."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def query_duckdb_multiset(data_dir, query):
    return bag(query_duckdb(data_dir, query))


def collect_sorted(df, *columns):
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = bag(df.select(*columns) if columns else df).elements()
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
