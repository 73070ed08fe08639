"""JDBC writers for streaming micro-batches. The Spark session needs the JDBC driver jar."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from heatsieve.streaming.sinks import BatchWriter, NativeSink, with_batch_ids

DATABASE_CONNECTIONS = 32


@dataclass(frozen=True)
class Database:
    """A JDBC database, with extra Spark JDBC writer options such as `user` and `password`."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def appender(self, table: str) -> BatchWriter:
        """Return a writer that appends each batch at least once. See `with_batch_ids`."""
        return with_batch_ids(self._sink(table))

    def upserter(self, table: str, keys: Sequence[str]) -> BatchWriter:
        """Return a writer that idempotently upserts each batch on `keys`, which must not be null.

        Tasks load the batch into a staging table in parallel, and a single standard MERGE statement
        applies it atomically. The target table is created if missing, but without an index.
        """

        def upsert_batch(df: DataFrame, _batch_id: int) -> None:
            spark = df.sparkSession
            staging = f"{table}_{uuid4().hex[:12]}"
            quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
                self.url
            ).quoteIdentifier
            self._sink(table).write(df.limit(0))
            self._sink(staging).write(df)
            try:
                self.execute(
                    spark,
                    build_merge_statement(table, staging, df.columns, keys, quote),
                )
            finally:
                self.execute(spark, f"DROP TABLE {staging}")

        return upsert_batch

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute and commit a single SQL statement."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connect = spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, properties)) as connection:
            connection.createStatement().executeUpdate(statement)

    def _sink(self, table: str) -> NativeSink:
        defaults = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(DATABASE_CONNECTIONS),
        }
        return NativeSink("jdbc", defaults | dict(self.options))


def build_merge_statement(
    target: str,
    source: str,
    columns: Sequence[str],
    keys: Sequence[str],
    quote: Callable,
) -> str:
    """Build a MERGE statement that upserts `source` into `target` on `keys`."""
    merge_condition = " AND ".join(f"t.{name} = s.{name}" for name in map(quote, keys))
    update_cols = [quote(name) for name in columns if name not in keys]
    insert_cols = list(map(quote, columns))
    return (
        f"MERGE INTO {target} t USING {source} s ON ({merge_condition}) "
        f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = s.{name}' for name in update_cols)} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(insert_cols)}) "
        f"VALUES ({', '.join(f's.{name}' for name in insert_cols)})"
    )
