"""Writing readings to a database table.

``append_rows`` goes over JDBC.  Spark binds columns by name there, so
``column_map`` renames the DataFrame's columns to the table's, and a task that
fails halfway and runs again inserts its rows twice.

``append_once`` is for runs that may be repeated, as micro-batches are after a
stop.  Rows are dealt into slices by their position in the source, and each slice
is written in one transaction together with an entry in a ledger table.  A slice
that the ledger names is not written again.  Equal rows of different records are
all stored.

No database ships with this package; pass a JDBC URL and driver, or a function
that opens a Python database connection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def _mapped(df: DataFrame, column_map: dict[str, str] | None) -> DataFrame:
    if not column_map:
        return df
    return df.select(*[F.col(src).alias(dst) for src, dst in column_map.items()])


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_map: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    _mapped(df, column_map).write.jdbc(url, table, mode="append", properties=props)


def read_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


LEDGER = """CREATE TABLE IF NOT EXISTS {ledger} (
  run VARCHAR(200) NOT NULL, slice INTEGER NOT NULL, row_count BIGINT NOT NULL, PRIMARY KEY (run, slice))"""


def _chunks(rows: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    while chunk := list(islice(rows, size)):
        yield chunk


def append_once(df: DataFrame, run: str, columns: Sequence[str], position: Sequence[str], connect: Callable[[], object],
                table: str, ledger: str = "written_slices", slices: int = 32, mark: str = "?", batch_size: int = 1000) -> None:
    """Append ``columns`` of ``df`` to ``table``, once however often ``run`` is repeated.

    ``run`` names the job and, in a stream, the micro-batch; a repeated run must bring
    the same records and as many ``slices``.  ``position`` identifies a source record.
    ``connect()`` is called in Spark's tasks and must give a DB-API connection that
    starts transactions by itself; ``mark`` is its parameter mark.
    """
    insert = f"INSERT INTO {table} VALUES ({', '.join([mark] * len(columns))})"
    enter = f"INSERT INTO {ledger} VALUES ({mark}, {mark}, {mark})"
    find = f"SELECT 1 FROM {ledger} WHERE run = {mark} AND slice = {mark}"

    def write(rows: Iterable[Row]) -> None:
        connection = None
        try:
            for number, members in groupby(rows, key=lambda row: row["_slice"]):
                connection = connection or connect()
                cursor, written = connection.cursor(), 0
                cursor.execute(find, (run, number))
                if cursor.fetchone():
                    continue
                # The ledger's key makes a second attempt at the same slice wait, then fail.
                cursor.execute(enter, (run, number, 0))
                for chunk in _chunks((tuple(row[c] for c in columns) for row in members), batch_size):
                    cursor.executemany(insert, chunk)
                    written += len(chunk)
                cursor.execute(f"UPDATE {ledger} SET row_count = {mark} WHERE run = {mark} AND slice = {mark}", (written, run, number))
                connection.commit()
        finally:
            if connection:
                connection.close()  # rolls back what isn't committed

    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*position), F.lit(slices)).cast("int"))
    dealt.select("_slice", *columns).repartition(slices, "_slice").sortWithinPartitions("_slice").foreachPartition(write)
