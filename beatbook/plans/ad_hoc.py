"""Ad hoc Spark SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from beatbook import schemas
from beatbook.operators.statements import run_sql
from beatbook.sources.tables import Source, read_table


def query_tables(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a SQL statement that references input tables in braces, such as ``{incidents_old}``."""
    table_names = [name for name in schemas.TABLES if f"{{{name}}}" in statement]
    return run_sql(
        spark,
        statement,
        {name: read_table(spark, source, name) for name in table_names},
    )
