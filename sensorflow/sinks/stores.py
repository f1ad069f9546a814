"""Key-value hash and search-index writers.

Both run ``foreachPartition``: each task opens one client from the factory,
sends its rows in batches (pipelined hash sets, bulk index requests) and
closes it.  Setting a hash field is idempotent, so replaying a micro-batch
is harmless.  Indexing without a document id appends, so a replay indexes a
document again; pass ``id_col`` to make it idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.numbers import java_double_text


def hash_payload(df: DataFrame, hash_name: str, field_col: str = "id", value_col: str = "temperature") -> DataFrame:
    """Rows ``hash, field, value`` with the value as JVM text."""
    value = F.col(value_col)
    text = java_double_text(value) if dict(df.dtypes)[value_col] in ("double", "float") else value.cast("string")
    return df.select(F.lit(hash_name).alias("hash"), F.col(field_col).alias("field"), text.alias("value"))


def write_hash(payload: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Set every ``(hash, field) = value`` of the payload.

    The client needs ``hset_many(hash, mapping)`` and ``close()``.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: dict[str, dict[str, str]] = {}
            n = 0
            for r in rows:
                batch.setdefault(r["hash"], {})[r["field"]] = r["value"]
                n += 1
                if n >= batch_size:
                    for h, m in batch.items():
                        client.hset_many(h, m)
                    batch, n = {}, 0
            for h, m in batch.items():
                client.hset_many(h, m)
        finally:
            client.close()

    payload.foreachPartition(send)


def document_payload(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Rows with one ``document`` column: a JSON object of string fields."""
    doc = F.to_json(F.struct(*[F.col(src).cast("string").alias(name) if dict(df.dtypes)[src] not in ("double", "float")
                               else java_double_text(F.col(src)).alias(name) for name, src in fields.items()]))
    return df.select(doc.alias("document"), *[c for c in df.columns if c in ("partition", "offset")])


def index_documents(payload: DataFrame, index: str, client_factory: Callable[[], object],
                    doc_type: str | None = None, id_col: str | None = None, batch_size: int = 500) -> None:
    """Bulk-index the payload's ``document`` JSON into ``index``.

    The client needs ``bulk(actions)`` and ``close()``; each action is a
    dict with ``_index``, optional ``_type`` and ``_id``, and ``_source``
    (the JSON text).  ``doc_type`` is for older servers; newer ones reject
    mapping types, so it is left out by default.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            actions = []
            for r in rows:
                action = {"_index": index, "_source": r["document"]}
                if doc_type:
                    action["_type"] = doc_type
                if id_col:
                    action["_id"] = str(r[id_col])
                actions.append(action)
                if len(actions) >= batch_size:
                    client.bulk(actions)
                    actions = []
            if actions:
                client.bulk(actions)
        finally:
            client.close()

    payload.foreachPartition(send)
