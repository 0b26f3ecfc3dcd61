"""Read and write relational database tables over JDBC.

Executors cannot share a transaction, so they write to a staging table in parallel and a single SQL statement
then inserts the rows into the target table. No rows pass through the Spark driver.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlsplit
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType, StructType

from tallyard.errors import ConfigurationError, WriteRefused
from tallyard.session import is_local_mode, create_literal_df
from tallyard.sources.scratch import scratch_path
from tallyard.sources.stored_table import StagedRows

SETTINGS_PREFIX = "spark.tallyard.jdbc."

# The standard SQLSTATE classes "data exception" and "integrity constraint violation".
_DATA_ERROR_SQLSTATE_CLASSES = ("22", "23")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _fetch_first_row(statement, query: str) -> list[int]:
    result_set = statement.executeQuery(query)
    result_set.next()
    row = [
        result_set.getLong(index + 1)
        for index in range(result_set.getMetaData().getColumnCount())
    ]
    result_set.close()
    return row


@contextmanager
def _translate_data_errors() -> Iterator[None]:
    """Re-raise SQL data and constraint errors as ``WriteRefused``. Other errors propagate unchanged."""
    try:
        yield
    except Py4JJavaError as error:
        cause = error.java_exception
        while cause is not None:
            if "getSQLState" in dir(cause) and (cause.getSQLState() or "").startswith(
                _DATA_ERROR_SQLSTATE_CLASSES
            ):
                raise WriteRefused(
                    f"the database rejected the rows: {cause.getMessage()}"
                ) from error
            cause = cause.getCause()
        raise


@dataclass(frozen=True)
class Database:
    """A database that supports double-quoted identifiers and ``LOCK TABLE``, such as PostgreSQL or Derby."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def table(self, name: str) -> "DatabaseTable":
        """Return a handle to the table with this exact name, whether or not it exists yet."""
        return DatabaseTable(self, name)

    def options(self, table_name: str) -> dict[str, str]:
        """Return the Spark JDBC options for reading or writing a table."""
        return {
            **self.properties,
            "url": self.url,
            "dbtable": _quote_identifier(table_name),
            "numPartitions": str(self.max_connections),
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
        }

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class DatabaseTable:
    """A target table for loads into a ``Database``."""

    def __init__(self, database: Database, name: str):
        self._database = database
        self._name = name
        self._sql_name = _quote_identifier(name)

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist, using the column types from Spark's JDBC dialect."""
        self._write(create_literal_df(self._database.spark, [], schema), "ignore")

    def exists(self) -> bool:
        """Return whether the table exists in the connection's current schema."""
        with self._database.transaction() as statement:
            return self._exists(statement)

    def schema(self) -> StructType | None:
        """Return the table's schema, or ``None`` if the table does not exist."""
        return self._reader().load().schema if self.exists() else None

    def count(self) -> int:
        """Return the row count, computed in the database, or 0 if the table does not exist."""
        with self._database.transaction() as statement:
            return self._count(statement) if self._exists(statement) else 0

    def read(self) -> DataFrame:
        """Read all rows, partitioning the JDBC read on the first integer column if there is one."""
        reader = self._reader()
        for column in reader.load().schema:
            if isinstance(column.dataType, IntegralType):
                partition_column = _quote_identifier(column.name)
                with self._database.transaction() as statement:
                    lower_bound, upper_bound = _fetch_first_row(
                        statement,
                        f"SELECT MIN({partition_column}), MAX({partition_column}) FROM {self._sql_name}",
                    )
                return reader.options(
                    partitionColumn=partition_column,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                ).load()
        return reader.load()

    @contextmanager
    def stage(self, df: DataFrame, rows_before: int) -> Iterator[StagedRows]:
        """Write ``df`` to a new staging table. The commit is atomic and fails if the target's row count changed."""
        staging_table = self._database.table(f"staging_{uuid4().hex}")
        try:
            with _translate_data_errors():
                staging_table._write(df, "errorifexists")
                yield StagedRows(
                    staging_table.count(),
                    partial(self._move_rows, staging_table, rows_before),
                )
        finally:
            if staging_table.exists():
                with self._database.transaction() as statement:
                    statement.execute(f"DROP TABLE {staging_table._sql_name}")

    def _move_rows(self, staging_table: "DatabaseTable", rows_before: int) -> None:
        with self._database.transaction() as statement:
            statement.execute(f"LOCK TABLE {self._sql_name} IN EXCLUSIVE MODE")
            if self._count(statement) != rows_before:
                raise WriteRefused(f"{self._name} changed during the load")
            statement.execute(
                f"INSERT INTO {self._sql_name} SELECT * FROM {staging_table._sql_name}"
            )

    def _exists(self, statement) -> bool:
        connection = statement.getConnection()
        candidate_tables = connection.getMetaData().getTables(
            None, connection.getSchema(), self._name, None
        )
        while candidate_tables.next():
            if candidate_tables.getString("TABLE_NAME") == self._name:
                return True
        return False

    def _count(self, statement) -> int:
        return _fetch_first_row(statement, f"SELECT COUNT(*) FROM {self._sql_name}")[0]

    def _reader(self) -> DataFrameReader:
        return self._database.spark.read.format("jdbc").options(
            **self._database.options(self._name)
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(**self._database.options(self._name)).mode(
            mode
        ).save()


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by the ``spark.tallyard.jdbc.*`` settings (``url``, ``user``, etc.).

    If no URL is set, a local session falls back to an empty embedded Derby database in scratch storage for
    experimentation. It is only visible to the driver process, so it cannot be used on a cluster.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" in settings:
        yield Database(spark, settings.pop("url"), settings)
        return
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    database_dir = urlsplit(scratch_path(spark, "database")).path
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{database_dir}.log"
    )
    url = f"jdbc:derby:{database_dir}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby signals a successful shutdown by raising an exception on the connection that requested it.
        with suppress(Py4JJavaError), Database(
            spark, f"{url};shutdown=true"
        ).transaction():
            pass
