"""Relational serving tables: append loaded sales once, creating the table if absent."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopstream.schema import SALE_SCHEMA
from shopstream.sources.versions import TableSet

ORDERS = "orders"


def serving_table(spark: SparkSession, path: str, name: str) -> TableSet:
    """The sales that SQL users find in the view ``NAME_orders``; it takes each batch once."""
    return TableSet(spark, path, name, {ORDERS: SALE_SCHEMA}, {ORDERS: "order_id"})


def append_batch(sales: DataFrame, serving: TableSet, batch: str) -> bool:
    """Append a batch of sales, creating the table when absent; false if the batch is already in.

    A column the table does not have is an error, not a silent drop.
    """
    extra = [c for c in sales.columns if c not in SALE_SCHEMA.names]
    if extra:
        raise ValueError(f"columns not in {serving.view(ORDERS)}: {extra}")
    return serving.commit(batch, {ORDERS: sales.select(*SALE_SCHEMA.names)})


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Append rows to a relational table over JDBC, creating it when absent.

    ``num_partitions`` caps the number of concurrent connections the
    executors open against the database.
    """
    writer = df.write.mode("append")
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties or {})


def append_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append rows to a catalog table stored as Parquet, creating it when absent.

    Appending a column the table does not have is an error, not a silent
    drop. ``path`` places the table's files in a shared folder.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        known = [f.name for f in spark.table(table).schema.fields]
        extra = [c for c in df.columns if c not in known]
        if extra:
            raise ValueError(f"columns not in {table}: {extra}")
        df.select(*known).write.insertInto(table)
        return
    writer = df.write.format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def replace_table(df: DataFrame, table: str, base_path: str) -> str:
    """Replace a catalog table's rows with ``df``, safely even when ``df`` reads that table.

    The new rows are written to a fresh version folder under ``base_path``
    first; only after that write succeeds is the table pointed at it, so a
    failed job leaves the old version in place and readers always find a
    table. The columns have to stay as they are. Returns the new folder.
    """
    spark = df.sparkSession
    version = f"{base_path.rstrip('/')}/version={uuid.uuid4().hex}"
    exists = spark.catalog.tableExists(table)
    if exists and spark.table(table).dtypes != df.dtypes:
        raise ValueError(f"columns differ from those of {table}: {df.dtypes}")
    df.write.mode("errorifexists").parquet(version)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=version, source="parquet")
    return version
