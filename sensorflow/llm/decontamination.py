"""Benchmark decontamination with one Aho-Corasick automaton.

Test questions and answers are cut into windows of consecutive normalised
words; all windows form one automaton, which reads each document once.  A
match marks every word it covers, and the marked words are mapped back to code
point offsets in the original text.

The benchmark is the small side by nature, but its size is checked: above
``block_bytes`` of text it is cut into blocks, each with its own automaton and
pass, and the marks add up.  Null texts have no words.  Items without words
match nothing; items that repeat an id count once; items without an id mark
words but are not listed.  Repeated documents are each reported.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import map_columns, staged, table

WINDOW_WORDS = 10

#: Words are runs of digits, letters and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: The same rule on UTF-8 bytes: capitals are lowered and separators blanked.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def windows(text: str | None, size: int = WINDOW_WORDS) -> set[str]:
    """The item's windows, each a run of words between single spaces."""
    words = normal_words(text)
    runs = [words[i:i + size] for i in range(max(len(words) - size, 0) + 1)] if words else []
    return {f" {b' '.join(run).decode('latin-1')} " for run in runs}


def _lower(text: str) -> str:
    return text.encode("utf-8", "replace").translate(_LOWER).decode("utf-8")


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _spans(text: str, hits: np.ndarray) -> list[dict[str, int]]:
    """Code point ranges in ``text`` of runs of marked words."""
    places = [m.span() for m in WORD.finditer(_lower(text))]
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
    return [{"start": places[run[0]][0], "end": places[run[-1]][1]} for run in runs]


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
               block_bytes: int = 64_000_000) -> DataFrame:
    """Per document: n_words, the positions of marked words, their ranges in
    the text and the ids of the items whose windows occur."""
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = docs.select(F.col("doc_id").cast("bigint"), "text", F.lit(None).cast("array<bigint>").alias("hits"),
                        F.lit(None).cast("array<string>").alias("items"))
    schema = pa.schema([
        ("doc_id", pa.int64()), ("text", pa.string()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string())),
        ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        patterns: dict[str, set[str]] = defaultdict(set)
        for row in rows:
            for run in windows(row["text"], window):
                patterns[run].update([row["item_id"]] if row["item_id"] is not None else [])
        shared, last = spark.sparkContext.broadcast(dict(patterns)), block == blocks - 1

        def start(shared=shared, last=last):
            automaton = ahocorasick.Automaton()
            for run, ids in shared.value.items():
                automaton.add_word(run, (run.count(" ") - 1, ids))
            automaton.make_automaton()

            def scan(ids, texts, earlier_hits, earlier_items):
                out = defaultdict(list)
                for doc_id, text, hits, names in zip(ids, texts, earlier_hits, earlier_items):
                    words = normal_words(text)
                    line, marked, names = f" {b' '.join(words).decode('latin-1')} ", set(hits or ()), set(names or ())
                    ends = []
                    for end, (length, its) in automaton.iter(line) if len(automaton) and words else ():
                        ends.append((end, length))
                        names |= its
                    if ends:
                        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                        for after, (_, length) in zip(np.searchsorted(spaces, [e for e, _ in ends]), ends):
                            marked.update(range(int(after) - length, int(after)))
                    hits = sorted(marked)
                    out["doc_id"].append(doc_id)
                    out["text"].append(None if last else text)
                    out["hits"].append(hits)
                    out["items"].append(sorted(names))
                    out["n_words"].append(len(words))
                    out["spans"].append(_spans(text, np.array(hits)) if hits and last else [])
                return {name: out[name] for name in schema.names}

            return scan

        found = map_columns(found.select("doc_id", "text", "hits", "items"), schema, start)
        if not last:
            found = staged(found, "benchmark-hits")
    return found.drop("text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold windows of benchmark items, and how much of them."""
    found = find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), "spans")


def keep_clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark windows, with the columns they came with."""
    found = find_items(docs, table(spark, data_dir, "benchmark"))
    return docs.join(found.where(F.size("hits") > 0).select("doc_id").distinct(), "doc_id", "left_anti")
