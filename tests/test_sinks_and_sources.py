"""Writers with file-backed test clients, text sources and the generator."""

from __future__ import annotations

import glob
import json
import os
import sqlite3
from contextlib import closing
from functools import partial

import pytest

from sensorflow.plans import store_jobs, text_jobs, topic_jobs
from sensorflow.sinks import database, stores, text
from sensorflow.sources.text import read_lines
from sensorflow.streaming import delivery
from tests.helpers import new_dir, topic_rows, write_topic


class FileHashClient:
    """Test double of a hash store: appends each batch to a JSON-lines file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"hset-{os.getpid()}-{id(self)}.jsonl")

    def hset_many(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"hash": name, "mapping": mapping}) + "\n")

    def close(self):
        pass


class FileIndexClient:
    """Test double of a search index: appends bulk actions to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"bulk-{os.getpid()}-{id(self)}.jsonl")

    def bulk(self, actions):
        with open(self.path, "a") as f:
            for a in actions:
                f.write(json.dumps(a) + "\n")

    def close(self):
        pass


def _read_jsonl(folder, pattern):
    out = []
    for path in glob.glob(os.path.join(folder, pattern)):
        with open(path) as f:
            out += [json.loads(line) for line in f]
    return out


def test_hash_writer_sets_latest_values_and_replay_is_harmless(spark):
    # Made-up readings: sensor a's last arrival is 1.0E7, b's is NaN.
    folder = new_dir()
    write_topic(folder, topic_rows(["a, 1, 5", "b, 2, 6", "a, 0, 1.0E7", "b, 9, NaN"]))
    latest = (topic_jobs.common.topic_readings(spark, folder)
              .groupBy("id").agg(__import__("pyspark.sql.functions", fromlist=["max_by"]).max_by(
                  "temperature", __import__("pyspark.sql.functions", fromlist=["struct"]).struct("arrived", "partition", "offset")).alias("temperature")))
    payload = stores.hash_payload(latest, "sensor_temp")
    out = new_dir("hash-")
    for _ in range(2):
        stores.write_hash(payload, lambda: FileHashClient(out))
    state = {}
    for rec in _read_jsonl(out, "hset-*.jsonl"):
        state.update({(rec["hash"], k): v for k, v in rec["mapping"].items()})
    assert state == {("sensor_temp", "a"): "1.0E7", ("sensor_temp", "b"): "NaN"}


def test_latest_temp_to_hash_keeps_other_rows(spark):
    import pandas as pd
    from tests.helpers import write_table

    folder = new_dir()
    write_topic(folder, topic_rows(["a, 1, 5", "a, 0, 10.0", "c, 1, -0.0"]))
    write_table(folder, "sensor_temp_hash", pd.DataFrame({
        "hash": ["sensor_temp", "sensor_temp", "sensor_temp_v0"], "field": ["a", "old", "a"], "value": ["1", "2", "3"]}))
    got = {(r["hash"], r["field"]): r["value"] for r in store_jobs.latest_temp_to_hash(spark, folder).collect()}
    assert got == {("sensor_temp", "a"): "10.0", ("sensor_temp", "old"): "2", ("sensor_temp_v0", "a"): "3",
                   ("sensor_temp", "c"): "-0.0"}


def test_search_documents(spark):
    folder = new_dir()
    write_topic(folder, topic_rows(["sensor_7, 1749000202, 10.0"]))
    row = topic_jobs.readings_to_search_index(spark, folder).collect()[0]
    assert (row["index"], row["doc_type"], row["sensor_id"], row["timestamp"], row["temperature"]) == (
        "sensor", "readingData", "sensor_7", "1749000202", "10.0")
    payload = stores.document_payload(topic_jobs.common.topic_readings(spark, folder),
                                      {"sensor_id": "id", "timestamp": "timestamp", "temperature": "temperature"})
    out = new_dir("bulk-")
    stores.index_documents(payload, "sensor", lambda: FileIndexClient(out), doc_type="readingData")
    actions = _read_jsonl(out, "bulk-*.jsonl")
    assert len(actions) == 1 and actions[0]["_type"] == "readingData"
    assert json.loads(actions[0]["_source"]) == {"sensor_id": "sensor_7", "timestamp": "1749000202",
                                                 "temperature": "10.0"}


def test_labelled_text_output(spark):
    folder = new_dir()
    import pandas as pd
    from tests.helpers import write_table
    write_table(folder, "sensor_files", pd.DataFrame({"path": ["p", "p"], "line_no": [1, 2],
                                                      "value": ["s, 1, 35.8", "s, 2, 10"]}))
    from sensorflow.plans import file_jobs
    out = os.path.join(new_dir(), "printed")
    text.write_labelled_lines(file_jobs.labelled_print_lines(spark, folder), out)
    high = spark.read.text(os.path.join(out, "label=high")).collect()
    low = spark.read.text(os.path.join(out, "label=low")).collect()
    assert [r.value for r in high] == ["high> SensorRecord(s,1,35.8)"]
    assert [r.value for r in low] == ["low> SensorRecord(s,2,10.0)"]


def test_text_folder_word_count_and_line_numbers(spark):
    src = new_dir("text-")
    # Made-up prose files; the second has a blank line and no final newline.
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("to be or\nnot to be\n")
    with open(os.path.join(src, "b.txt"), "w") as f:
        f.write("be\n\nWord word,")
    lines = sorted((os.path.basename(r["path"]), r["line_no"], r["value"]) for r in read_lines(spark, src).collect())
    assert lines == [("a.txt", 1, "to be or"), ("a.txt", 2, "not to be"), ("b.txt", 1, "be"), ("b.txt", 2, ""),
                     ("b.txt", 3, "Word word,")]
    out = os.path.join(new_dir(), "counts")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5")  # a file is then read by several tasks
    try:
        text_jobs.word_count_folder(spark, src, out)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    counts = sorted(r.value for r in spark.read.text(out).collect())
    assert counts == sorted(["(to,2)", "(be,3)", "(or,1)", "(not,1)", "(,1)", "(Word,1)", "(word,,1)"])


def test_ingest_and_route_outputs(spark):
    import pandas as pd
    from sensorflow.plans import outputs
    from tests.helpers import write_table

    folder = new_dir()
    # Made-up topic records and file lines, some malformed.
    write_topic(folder, topic_rows(["s, 1, 35", "bad", "s, 2, 20", None]))
    write_table(folder, "sensor_files", pd.DataFrame({"path": ["p"] * 3, "line_no": [1, 2, 3],
                                                      "value": ["s, 1, 35", "x, y", "s, 3, 30"]}))
    out = new_dir("outputs-")
    outputs.ingest_topic(spark, folder, out)
    assert spark.read.parquet(os.path.join(out, "readings")).count() == 2
    assert sorted(r["reason"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()) == [
        "null_value", "too_few_fields"]
    with pytest.raises(Exception):
        outputs.ingest_topic(spark, folder, new_dir(), reject_malformed=True)
    outputs.write_routes(spark, folder, os.path.join(out, "routes"))
    assert spark.read.parquet(os.path.join(out, "routes", "readings", "route=high")).count() == 1
    assert spark.read.parquet(os.path.join(out, "routes", "readings", "route=low")).count() == 1
    assert spark.read.parquet(os.path.join(out, "routes", "quarantine")).count() == 1
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 2
    outputs.write_labelled_outputs(spark, folder, os.path.join(out, "printed"))
    co = [r.value for r in spark.read.text(os.path.join(out, "printed", "label=coMapStream")).collect()]
    assert sorted(co) == ["coMapStream> (s,30.0,healthy)", "coMapStream> (s,35.0,warming)"]
    assert spark.read.text(os.path.join(out, "printed", "label=all")).count() == 2


def test_lines_of_split_files_keep_their_numbers(spark):
    folder, texts = new_dir(), {"long.txt": [f"line {i}" * (i % 4) for i in range(1, 700)], "short.txt": ["one", "", "three\r"], "empty.txt": []}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("".join(f"{line}\n" for line in lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_lines(spark, folder)
        rows = found.collect()
        assert found.select("value").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((os.path.basename(r.path), r.line_no, r.value) for r in rows) == sorted(
        (name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


def _rows(path, query):
    with closing(sqlite3.connect(path)) as db:
        return db.execute(query).fetchall()


def test_database_stores_each_record_once(spark):
    """Equal readings of different records are all stored, and a repeated run adds none."""
    path = os.path.join(new_dir(), "readings.db")  # a file of this test's own
    with closing(sqlite3.connect(path)) as db:
        db.execute("CREATE TABLE sensorReading (id TEXT, timestamp BIGINT, temperature DOUBLE)")
        db.execute(database.LEDGER.format(ledger="written_slices"))
    connect = partial(sqlite3.connect, path, timeout=60)
    rows = topic_rows(["s, 1, 5.5", "s, 1, 5.5", "junk", "t, 2, 7"] + [f"u, {i}, 1" for i in range(50)])
    source, checkpoint = new_dir("db-"), os.path.join(new_dir(), "c")
    write_topic(source, rows[:30], name="one.parquet")

    def stream():
        return spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)

    delivery.readings_to_database(stream(), connect, checkpoint)
    assert _rows(path, "SELECT count(*) FROM sensorReading WHERE id = 's'") == [(2,)]
    write_topic(source, rows[20:], name="two.parquet")  # ten records come again
    delivery.readings_to_database(stream(), connect, checkpoint)
    assert _rows(path, "SELECT count(*) FROM sensorReading") == [(53,)]
    # The same micro-batches again, as after a stop before the checkpoint was written.
    write_topic(source + "-again", rows[:30])
    again = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source + "-again")
    delivery.readings_to_database(again, connect, os.path.join(new_dir(), "c"))
    assert _rows(path, "SELECT count(*) FROM sensorReading") == [(53,)]


def test_an_older_record_does_not_replace_a_newer_one(spark):
    source, sent = new_dir("latest-"), new_dir("sent-")
    newer = topic_rows(["a, 1, 20", "b, 1, 7"], partition=0, start_second=100)
    older = topic_rows(["a, 9, 10", "c, 1, 3"], partition=1, start_second=0)
    for i, part in enumerate((newer, older)):
        write_topic(source, part, name=f"part-{i}.parquet")
        os.utime(os.path.join(source, f"part-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    stream = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", "1").parquet(source)
    delivery.latest_to_hash(stream, lambda: FileHashClient(sent), os.path.join(new_dir(), "c"))
    fields = [pair for r in _read_jsonl(sent, "hset-*") for pair in r["mapping"].items()]
    assert sorted(fields) == [("a", "20.0"), ("b", "7.0"), ("c", "3.0")]
