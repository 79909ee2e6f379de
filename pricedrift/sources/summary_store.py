"""The summary table: snapshots stored as Parquet partitioned by ``ingest_date``.

The folder is the source of truth and the catalog is optional. Writes go by
path; a catalog table, when wanted, is declared over the folder afterwards and
its partitions recovered, so a fresh session with an empty catalog still sees
every stored date.

Replacing a date uses dynamic partition overwrite: the new files are staged and
swapped in at commit, so a failed job keeps the old partition and other dates
are never touched. Only an empty snapshot, which has no partition to write,
goes through ``INSERT OVERWRITE ... PARTITION`` on a catalog table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedrift.functions.columns import as_date

SUMMARY_SCHEMA = "make string, country string, avg_price double, ingest_date date"
DEFAULT_DATABASE = "pricedrift"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the session's warehouse
    location is used instead and registered as the checkpoint folder, so
    checkpoints and work tables land on the same shared storage as tables.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_pricedrift_work"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


# The work tables to delete when the innermost ``temporary_tables`` block ends.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the work tables made inside this block when it ends, but for lasting ones.

    What the block returns may not read them, unless it was stored before.
    """
    made: list[str] = []
    outer = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(outer)
        for location in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def work_table(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs no earlier stage, and tells
    Spark the true size of the result, so that it broadcasts it only if small.
    The folder is deleted when the application ends, or with the innermost
    ``temporary_tables`` block around the call unless it is ``lasting``.
    """
    spark = df.sparkSession
    location = fresh_location(spark, name)
    df.write.parquet(location)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    made = _passing.get()
    if made is not None and not lasting:
        made.append(location)
    return spark.read.schema(df.schema).parquet(location)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored as a work table."""
    return work_table(df, "result")


GLOB_CHARACTERS = set("\\*?[]{}")


def check_location(location: str) -> str:
    """Refuse folder names that Hadoop would read as glob patterns.

    A missing folder reads as an empty summary; a glob character would make an
    existing folder look missing, so it is an error instead.
    """
    bad = sorted(GLOB_CHARACTERS & set(location))
    if bad:
        raise ValueError(f"summary location {location!r} contains glob characters {bad}")
    return location


def read_stored(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """A Parquet folder as a DataFrame; empty if it does not exist yet. Any other fault in reading it is raised."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """The summary folder as a DataFrame; empty (with schema) if nothing is stored yet."""
    return read_stored(spark, check_location(location), SUMMARY_SCHEMA)


def has_data(spark: SparkSession, location: str) -> bool:
    return not read_location(spark, location).isEmpty()


def _conformed(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        F.col("make").cast("string"),
        F.col("country").cast("string"),
        F.col("avg_price").cast("double"),
        F.col("ingest_date").cast("date"),
    )


def quote_name(name: str) -> str:
    """A possibly qualified name as quoted SQL identifiers."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _literal(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def check_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Raise if the catalog table ``name`` does not lie at ``location``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where("col_name = 'Location'").collect()
    found = described[-1]["data_type"] if described else None
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(location).getFileSystem(spark._jsc.hadoopConfiguration())
    if found is None or not files.makeQualified(path(location)).equals(files.makeQualified(path(found))):
        raise ValueError(f"table {name} exists at {found}, not at {location}")


def summary_register(
    spark: SparkSession, location: str, table: str, database: str | None = None
) -> DataFrame:
    """Declare ``table`` over the summary folder and make every stored date visible.

    Creates the database if absent, declares the table if the catalog does not
    know it, recovers all partitions and refreshes cached file lists. Nothing in
    the folder is written or deleted. A table of that name at another place is an
    error. Returns the table.
    """
    name = f"{database}.{table}" if database else table
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({SUMMARY_SCHEMA}) USING parquet "
        f"PARTITIONED BY (ingest_date) LOCATION {_literal(location)}"
    )
    check_table_location(spark, name, location)
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def summary_create(
    snapshot: DataFrame, location: str, table: str | None = None, database: str | None = None
) -> bool:
    """Create the summary from a first snapshot; do nothing if the folder holds data.

    Returns True when it wrote. Existing data is never deleted or rewritten.
    """
    spark = snapshot.sparkSession
    created = False
    if not has_data(spark, location):
        _conformed(snapshot).write.mode("append").partitionBy("ingest_date").parquet(location)
        created = True
    if table:
        summary_register(spark, location, table, database)
    return created


def snapshot_append(snapshot: DataFrame, location: str, table: str | None = None) -> None:
    """Append a snapshot's rows to its date; not idempotent by itself."""
    _conformed(snapshot).write.mode("append").partitionBy("ingest_date").parquet(location)
    if table:
        snapshot.sparkSession.catalog.recoverPartitions(table)
        snapshot.sparkSession.catalog.refreshTable(table)


def replace_dates(snapshots: DataFrame, location: str) -> None:
    """Replace every date present in ``snapshots`` with its rows, in one job.

    Dynamic partition overwrite, set on the writer: only the dates present in
    the data are swapped, at commit time.
    """
    (
        _conformed(snapshots)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .parquet(location)
    )


def clear_partitions(
    spark: SparkSession, location: str, data_schema: str, partition_col: str, days
) -> None:
    """Leave each of ``days`` with no rows in a Parquet folder partitioned by ``partition_col``.

    ``data_schema`` lists the non-partition columns. A temporary external
    catalog table is declared over the folder and each date is overwritten with
    no rows (``INSERT OVERWRITE ... PARTITION``); dropping the table afterwards
    removes only its catalog entry. Other dates are untouched.
    """
    days = sorted(set(days))
    if not days:
        return
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(DEFAULT_DATABASE)}")
    name = f"{DEFAULT_DATABASE}.clear_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({data_schema}, {partition_col} date) USING parquet "
        f"PARTITIONED BY ({partition_col}) LOCATION {_literal(location)}"
    )
    view = f"empty_{uuid.uuid4().hex}"
    try:
        spark.catalog.recoverPartitions(name)
        spark.createDataFrame([], data_schema).createOrReplaceTempView(view)
        columns = ", ".join(f"`{f.name}`" for f in spark.table(view).schema.fields)
        for day in days:
            spark.sql(
                f"INSERT OVERWRITE TABLE {quote_name(name)} PARTITION ({partition_col} = DATE'{day.isoformat()}') "
                f"SELECT {columns} FROM {view}"
            )
    finally:
        spark.catalog.dropTempView(view)
        # The table is external: dropping it removes the catalog entry only.
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")


def clear_date(spark: SparkSession, location: str, day: dt.date) -> None:
    """Leave ``day`` with no rows (the result of replacing it with an empty snapshot)."""
    clear_partitions(spark, location, "make string, country string, avg_price double", "ingest_date", [day])


def snapshot_replace(
    snapshot: DataFrame,
    location: str,
    run_date: dt.date | str,
    table: str | None = None,
    database: str | None = None,
) -> int:
    """Make ``run_date`` hold exactly ``snapshot``; other dates untouched. Idempotent.

    The snapshot is checkpointed first, so it is computed once and the emptiness
    test does not rescan the landing data. Returns the number of rows written.
    An empty snapshot leaves the date with no rows.
    """
    spark = snapshot.sparkSession
    day = as_date(run_date)
    snap = checkpointed(_conformed(snapshot).where(F.col("ingest_date") == F.lit(day)))
    n = snap.count()
    if n:
        replace_dates(snap, location)
    elif has_data(spark, location):
        clear_date(spark, location, day)
    if table:
        name = f"{database}.{table}" if database else table
        if spark.catalog.tableExists(name):
            _sync_partition(spark, name, day, present=n > 0)
        else:
            summary_register(spark, location, table, database)
    return n


def _sync_partition(spark: SparkSession, name: str, day: dt.date, present: bool) -> None:
    """Tell an existing catalog table about one date, without listing the others."""
    spec = f"PARTITION (ingest_date = DATE'{day.isoformat()}')"
    if present:
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD IF NOT EXISTS {spec}")
    else:
        spark.sql(f"ALTER TABLE {quote_name(name)} DROP IF EXISTS {spec}")
    spark.catalog.refreshTable(name)
