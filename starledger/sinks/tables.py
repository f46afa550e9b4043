"""Table sinks: Parquet folders and relational tables behind one small interface.

``ParquetTable`` is a folder of Parquet files, optionally partitioned.
``JdbcTable`` is a database table reached through a connection URL; the URL
and credentials are parameters and never part of the code.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starledger.session import ensure_checkpoint_dir


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table at ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ParquetTable:
    """A Parquet folder with a fixed schema; an absent folder reads as empty."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_cols: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_cols = list(partition_cols)

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.select(*self.schema.fieldNames())

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (a staging table)."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").partitionBy(*self.partition_cols).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows unconditionally; equal rows are kept."""
        df.select(*self.schema.fieldNames()).write.mode("append").partitionBy(*self.partition_cols).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; others stay.
        Re-running the same write leaves the table unchanged, which makes a
        retried or resumed step idempotent."""
        (
            df.select(*self.schema.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_cols)
            .parquet(self.path)
        )


    def replace_whole(self, df: DataFrame, value: int) -> None:
        """Replace everything under one value of the first partition column by
        ``df``, which lacks that column; what ``df`` has no rows for goes."""
        first, *rest = self.partition_cols
        columns = [c for c in self.schema.fieldNames() if c != first]
        df.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*rest).parquet(f"{self.path}/{first}={value}")

    def read_whole(self, value: int) -> DataFrame:
        """What ``replace_whole`` wrote for ``value``; no other folder is listed."""
        first = self.partition_cols[0]
        schema = StructType([f for f in self.schema.fields if f.name != first])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{first}={value}")


class BatchTable:
    """A table that every batch replaces as a whole: it holds the rows of the
    last batch written, none if that one was empty.

    Many batches can be written at once, in their order, at the price of one
    write. Replaced batches stay on disk, unseen by readers."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, batch_col: str):
        self.batch_col = batch_col
        self.rows = ParquetTable(spark, f"{path}/rows", schema)
        self.batches = ParquetTable(spark, f"{path}/batches", StructType([schema[batch_col]]))

    def replace_in_turn(self, batches: DataFrame, rows: DataFrame) -> None:
        """Write ``rows`` batch after batch, by rising ``batch_col``. ``batches``
        names all of them, also those without rows. Readers see nothing new until
        all are written."""
        self.rows.append(rows.repartitionByRange(self.batch_col).sortWithinPartitions(self.batch_col))
        self.batches.append(batches.select(self.batch_col).distinct().coalesce(1))

    def read(self) -> DataFrame:
        last = self.batches.read().agg(F.max(self.batch_col)).first()[0]
        return self.rows.read().filter(F.col(self.batch_col) == F.lit(last)).drop(self.batch_col)


class JdbcTable:
    """A relational table reached through JDBC.

    ``properties`` carries ``user``, ``password`` and ``driver`` as the caller
    supplies them (for example from a secret store); nothing is stored here.
    ``partition_col``, a numeric or date column, lets Spark read the table in
    ``num_partitions`` ranges over as many connections.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, schema: StructType, properties: dict | None = None,
                 batch_size: int = 10_000, num_partitions: int = 8, partition_col: str | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.schema = schema
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.num_partitions = num_partitions
        self.partition_col = partition_col

    def _options(self):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcOptionsInWrite(
            self.url, self.table, jvm.org.apache.spark.api.python.PythonUtils.toScalaMap(self.properties)
        )

    def connect(self):
        """A JDBC connection from the driver, to be closed by the caller. A
        database that does not exist or cannot be reached raises an error."""
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(self._options()).apply(-1)

    def exists(self) -> bool:
        """Whether the database has the table, by the database's own rules for
        upper and lower case."""
        jvm = self.spark.sparkContext._jvm
        connection = self.connect()
        try:
            return jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.tableExists(connection, self._options())
        finally:
            connection.close()

    def read(self) -> DataFrame:
        """The table's rows; a table that the database does not have is empty."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.format("jdbc").options(url=self.url, dbtable=self.table, **self.properties)
        if self.partition_col:
            low, high = reader.load().agg(F.min(self.partition_col), F.max(self.partition_col)).first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=self.partition_col, lowerBound=str(low), upperBound=str(high), numPartitions=str(self.num_partitions)
                )
        df = reader.load()
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _write(self, df: DataFrame, mode: str) -> None:
        # The exchange bounds the connections without squeezing what comes before.
        out = df.select(*self.schema.fieldNames()).repartition(self.num_partitions)
        out.write.jdbc(self.url, self.table, mode=mode, properties={**self.properties, "batchsize": str(self.batch_size)})

    def named(self, table: str) -> JdbcTable:
        """Another table of the same database and columns."""
        return JdbcTable(self.spark, self.url, table, self.schema, self.properties, self.batch_size, self.num_partitions, self.partition_col)

    def overwrite(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")


def append_together(additions: Sequence[tuple[JdbcTable, DataFrame]]) -> None:
    """Append to several tables of one database in one transaction: either all
    rows of all tables arrive or none.

    Spark writes the rows from many tasks into staging tables next to the
    targets. The database then copies them with one statement for each table,
    in the given order, and commits once. Staging tables are dropped at the
    end, also after a failure. Missing targets are created empty first, as many
    databases end a transaction when they create a table.
    """
    run = uuid.uuid4().hex[:8]
    staged = [(target, target.named(f"{target.table}_{run}")) for target, _ in additions]
    try:
        for (target, stage), (_, rows) in zip(staged, additions):
            stage.overwrite(rows)
            if not target.exists():
                target.append(rows.limit(0))
        connection = staged[0][0].connect()
        try:
            connection.setAutoCommit(False)
            quote = additions[0][0].spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(staged[0][0].url).quoteIdentifier
            try:
                for target, stage in staged:
                    columns = ", ".join(quote(name) for name in target.schema.fieldNames())
                    statement = connection.createStatement()
                    statement.executeUpdate(f"INSERT INTO {target.table} ({columns}) SELECT {columns} FROM {stage.table}")
                    statement.close()
                connection.commit()
            except Exception:
                connection.rollback()
                raise
        finally:
            connection.close()
    finally:
        for _, stage in staged:
            if stage.exists():
                connection = stage.connect()
                try:
                    connection.createStatement().executeUpdate(f"DROP TABLE {stage.table}")
                finally:
                    connection.close()


def insert_missing(target, staged: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Insert the staged rows whose natural key is not yet in ``target``; never
    update or delete stored rows. Keys compare exactly and null-safely.

    The new rows are materialised before the append: otherwise the anti-join
    would be re-evaluated against the table it is appending to. Returns the
    inserted rows (as materialised).
    """
    ensure_checkpoint_dir(staged.sparkSession)
    stored = target.read().select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key_cols)]).distinct()
    cond = None
    for i, k in enumerate(key_cols):
        term = staged[k].eqNullSafe(stored[f"_k{i}"])
        cond = term if cond is None else cond & term
    new_rows = staged.join(stored, cond, "left_anti").checkpoint(eager=True)
    target.append(new_rows)
    return new_rows
