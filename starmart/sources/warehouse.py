"""Warehouse table store: Parquet tables under one root folder, plus database delivery.

Every change to a table is written to a folder of its own. Which folders make up each
table is listed in a small file per version of the warehouse; readers follow the newest.
That file is written last, so a load that fails midway leaves all tables as they were, and a
later session goes on where the last finished run stopped. Hand-off tables are
partitioned by run date as ``root/handoff/<name>/ds=YYYY-MM-DD``; a rerun replaces its
date's folder only.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import WAREHOUSE_TABLES, table_schema
from starmart.session import file_system


class TableStore:
    """Parquet tables under one root folder, changed in all-or-nothing runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: dict[str, list[str]] | None = None
        self._base = 0
        self._lock = threading.Lock()

    # ------------------------------------------------------------ versions

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        """Number and content (table -> folders) of the newest version; 0 and none for a new warehouse."""
        fs, path = file_system(self.spark, f"{self.root}/_versions")
        if not fs.exists(path):
            return 0, {}
        names = [f.getPath().getName() for f in fs.listStatus(path)]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {}
        fs, path = file_system(self.spark, f"{self.root}/_versions/{number:010d}")
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return number, json.loads(text)

    def _publish(self, number: int, tables: dict[str, list[str]]) -> None:
        fs, draft = file_system(self.spark, f"{self.root}/_versions/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(tables).encode()))
        stream.close()
        _, final = file_system(self.spark, f"{self.root}/_versions/{number:010d}")
        if fs.exists(final) or not fs.rename(draft, final):
            fs.delete(draft, False)
            raise RuntimeError(f"another run changed the warehouse {self.root} meanwhile; run again")

    @contextmanager
    def run(self) -> Iterator[None]:
        """Changes made inside become visible to other readers together, at the end.

        Inside, this store already reads them. After an error nothing has changed. A run
        inside another belongs to the outer one.
        """
        if self._pending is not None:
            yield
            return
        self._base, self._pending = self._newest()
        before = dict(self._pending)
        try:
            yield
            if self._pending != before:
                self._publish(self._base + 1, self._pending)
        finally:
            self._pending = None

    def version(self) -> int:
        """Number of finished changes; inside a run, the number it will get."""
        return self._newest()[0] if self._pending is None else self._base + 1

    def _folders(self, name: str) -> list[str]:
        tables = self._newest()[1] if self._pending is None else self._pending
        return tables.get(name, [])

    def _add(self, name: str, df: DataFrame, keep_rest: bool, extra: Sequence[str] = ()) -> DataFrame:
        with self.run():
            folder = f"{name}/{uuid.uuid4().hex}"
            rows = self._conform(name, df, extra)
            rows.write.option("compression", "zstd").parquet(f"{self.root}/{folder}")
            with self._lock:
                self._pending[name] = [*(self._pending.get(name, []) if keep_rest else []), folder]
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}")

    # -------------------------------------------------------------- tables

    def handoff_path(self, name: str, ds=None) -> str:
        base = f"{self.root}/handoff/{name}"
        return base if ds is None else f"{base}/ds={ds}"

    def _schema(self, name: str):
        return table_schema(name) if name in WAREHOUSE_TABLES else None

    def exists(self, name: str) -> bool:
        return bool(self._folders(name))

    def read(self, name: str, extra: str | None = None) -> DataFrame:
        """Read a table; a table never written reads as empty with its declared schema.

        ``extra`` declares columns that were appended beside those of the schema.
        """
        schema, folders = self._schema(name), self._folders(name)
        if extra:
            schema = T.StructType([*schema.fields, *T.StructType.fromDDL(extra).fields])
        if folders:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(*[f"{self.root}/{f}" for f in folders])
        if schema is None:
            raise ValueError(f"table {name} does not exist under {self.root}")
        return self.spark.createDataFrame([], schema)

    def _conform(self, name: str, df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        schema = self._schema(name)
        if schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *extra)

    def append(self, name: str, df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        """Append rows (columns matched by name to the declared schema) and return them as written.

        The ``extra`` columns are kept beside the declared ones, for readers that name them.
        ``df`` may read the same table.
        """
        return self._add(name, df, keep_rest=True, extra=extra)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's whole content or, if writing fails, nothing. ``df`` may read the same table."""
        self._add(name, df, keep_rest=False)

    def write_handoff(self, name: str, df: DataFrame, ds) -> None:
        """Write one run date's hand-off table; a rerun overwrites only that date.

        The date's folder is written directly, so an empty rerun also replaces
        an earlier non-empty result.
        """
        df.write.mode("overwrite").parquet(self.handoff_path(name, ds))

    def write_handoffs(self, name: str, df: DataFrame, days: Sequence[dt.date]) -> None:
        """Write several run dates of a hand-off table (column ``ds``) at once.

        Dynamic partition overwrite replaces the dates present in ``df``; those of
        ``days`` without rows are replaced by an empty table.
        """
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ds")
            .parquet(self.handoff_path(name))
        )
        present = {r.ds for r in df.select("ds").distinct().collect()}
        for day in sorted(set(days) - present):
            self.write_handoff(name, df.where("false").drop("ds"), day)

    def read_handoff(self, name: str, ds=None, schema: str | None = None) -> DataFrame:
        """Read a hand-off table (all dates, or one).

        With a declared ``schema`` (which names ``ds``), a hand-off that no
        run has written rows to reads as empty instead of failing.
        """
        path = self.handoff_path(name)
        try:
            df = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)
        except AnalysisException:
            if schema is None:
                raise
            df = self.spark.createDataFrame([], schema)
        return df if ds is None else df.where(F.col("ds") == F.lit(_as_date(ds)))

    def count(self, name: str) -> int:
        return self.read(name).count()

    def max_value(self, name: str, col: str) -> int:
        """Largest value of an integer column; 0 for an empty table."""
        value = self.read(name).agg(F.max(col)).first()[0]
        return int(value) if value is not None else 0


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# SQLSTATE codes with which databases say that a table does not exist.
ABSENT_TABLE_STATES = ("42P01", "42S02", "42X05")


def deliver_to_database(
    store: TableStore,
    url: str,
    properties: Mapping[str, str],
    dimensions: Mapping[str, str],
    fact: str = "fct_outcomes",
) -> None:
    """Deliver warehouse tables to a relational database named by a JDBC URL.

    ``dimensions`` maps a table name to its key column. For each, only rows whose
    key the database table does not hold yet are appended (existing rows are
    untouched); the fact table is replaced. Connection details, credentials
    included, come from the caller through ``properties``.
    """
    spark = store.spark
    for name, key in dimensions.items():
        ours = store.read(name)
        try:
            theirs = spark.read.jdbc(url, name, properties=dict(properties)).select(key)
            new = ours.join(theirs, key, "left_anti")
        except Py4JJavaError as error:
            if getattr(error.java_exception, "getSQLState", lambda: None)() not in ABSENT_TABLE_STATES:
                raise
            new = ours
        new.write.jdbc(url, name, mode="append", properties=dict(properties))
    store.read(fact).write.jdbc(url, fact, mode="overwrite", properties=dict(properties))


def create_warehouse_tables(
    spark: SparkSession, database: str, location: str, recreate: Sequence[str] = ()
) -> list[str]:
    """Declare the warehouse tables of both stars as Parquet tables in ``database``.

    Tables are created if absent; those named in ``recreate`` are dropped and
    declared again (their data folders are left as they are). Key and required
    columns are recorded as table properties; the checks in
    ``starmart.operators.checks`` enforce them, since Parquet tables do not.
    Returns the table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for name, cols in WAREHOUSE_TABLES.items():
        if name in recreate:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        body = ", ".join(
            f"`{c}` {t}{' NOT NULL' if required else ''}" for c, t, _, required in cols
        )
        keys = ",".join(c for c, _, key, _ in cols if key)
        required = ",".join(c for c, _, _, req in cols if req)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({body}) USING parquet "
            f"LOCATION '{location}/{name}' "
            f"TBLPROPERTIES ('primary_key'='{keys}', 'required'='{required}')"
        )
        names.append(name)
    return names
