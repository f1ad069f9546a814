"""Removal of passages that earlier documents already hold.

A window is a run of 13 words.  Every word inside a window that also occurs in a
document with a smaller id is removed, so the first document keeps its text.

1. **Find.**  The least of a window's 5-word hashes is its anchor.  Neighbouring
   windows mostly share one, so their hashes travel as one short record.  Records
   are dealt into parts by anchor, and only windows of one part are compared.
2. **Confirm.**  Windows count as equal if their 64-bit hashes agree within a part.
   Parts grow in number with the texts, so chance matches stay rare: about 4
   windows in 100 TB.
3. **Locate.**  Each batch of documents compiles an Aho-Corasick automaton of the
   confirmed passages that its own documents hold, and streams all its documents
   through it to find every occurrence.  An automaton is never larger than its
   batch, however much the corpus repeats.

Copies cost little: within a batch only the first document with a passage is
compared with other batches, the rest are settled at once.  The number of parts
follows the size of the texts.

Null and empty texts have no words; texts of fewer than 13 words lose none.  Rows
that repeat an id count as one document and don't remove each other's words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import map_columns, table
from sensorflow.llm.near_duplicates import mixed

WINDOW, ANCHOR = 13, 5
#: Places in a window at which its anchor can start.
PLACES = WINDOW - ANCHOR + 1
#: Texts whose records share a part.
PART_BYTES = 12_000_000
#: Documents read at once.
BATCH_ROWS = 256

_STEP = np.uint64(0x9E3779B97F4A7C15)

def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and the number of words per text."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    letters = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    blank = (letters == 32) | (letters >= 9) & (letters <= 13)
    starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    ends = np.cumsum([len(t) + 1 for t in raw])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    lengths = np.diff(starts, append=len(letters))
    letters, blank = letters[starts[0]:], blank[starts[0]:]
    place = np.arange(len(letters)) - np.repeat(starts - starts[0], lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    values = powers[place]
    values *= letters
    values[blank] = 0
    return mixed(np.add.reduceat(values, starts - starts[0])), counts


def hashed_windows(texts: list[str | None]) -> dict[str, np.ndarray]:
    """All windows of the texts: hash, anchor (its hash), row of the text, at (where
    the anchor starts) and back (how many words before it the window starts)."""
    words, sizes = hashed_words(texts)
    n = len(words)
    if n < WINDOW:
        return {name: np.empty(0, np.uint64 if name in ("hash", "anchor") else np.int64)
                for name in ("hash", "anchor", "row", "at", "back")}
    grams = np.full(n - ANCHOR + 1, ANCHOR, np.uint64)
    for i in range(ANCHOR):
        grams = mixed(grams * _STEP + words[i:i + len(grams)])
    owner = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(owner[:n - WINDOW + 1] == owner[WINDOW - 1:])  # windows within one text
    back = sliding_window_view(grams, PLACES).argmin(axis=1)[starts]
    # Three runs of five words cover the thirteen.
    whole = mixed(mixed(grams[starts] * _STEP + grams[starts + 4]) * _STEP + grams[starts + 8])
    row = owner[starts]
    return {"hash": whole, "anchor": grams[starts + back], "row": row, "at": starts + back - (np.cumsum(sizes) - sizes)[row], "back": back}


def after_the_first(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the windows that a document with a smaller id also holds, and of
    all other windows."""
    order = np.argsort(hashes, kind="stable")
    begins = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0][:len(order)])
    docs = docs[order]
    least = np.repeat(np.minimum.reduceat(docs, begins) if len(begins) else docs, np.diff(np.r_[begins, len(order)]))
    late = docs > least
    return order[late], order[~late]


def _records(row: np.ndarray, at: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows in text order joined by anchor: where each record begins, and a bit for
    each of its windows."""
    begins = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(at) != 0)][:len(row)])
    return begins, np.add.reduceat(1 << back, begins) if len(begins) else begins


def _find(parts: int):
    """Task function: marks settled within the batch, and records for other batches."""
    def start():
        def work(ids, keys, texts):
            ids = np.array([np.iinfo(np.int64).min if i is None else i for i in ids], np.int64)
            keys = np.array(keys, np.int64)
            found = hashed_windows(texts)
            late, first = map(np.sort, after_the_first(found["hash"], ids[found["row"]]))
            row, at, back = (found[name][late] for name in ("row", "at", "back"))
            begins, bits = _records(row, at, back)
            # Settled marks have nothing to compare and go along with any part.
            out = [{"part": len(texts[0] or "") % parts, "hashes": b"", "doc": ids[row[begins]], "text": keys[row[begins]], "at": at[begins], "windows": bits}]
            part = (found["anchor"][first] % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            part, first = part[order], first[order]
            for one in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1) if len(part) else ():
                row, at, back = (found[name][first[one]] for name in ("row", "at", "back"))
                begins, bits = _records(row, at, back)
                out.append({"part": int(part[one[0]]), "hashes": found["hash"][first[one]].tobytes(),
                            "doc": ids[row[begins]], "text": keys[row[begins]], "at": at[begins], "windows": bits})
            return {name: [o[name] for o in out] for name in out[0]}
        return work
    return start


def repeated_windows(rows: pa.Table) -> pa.Table:
    """The records of one part, reduced to windows that an earlier document holds."""
    done = pc.equal(pc.binary_length(rows["hashes"]), 0)
    settled, rows = rows.filter(done), rows.filter(pc.invert(done))
    record = {name: rows[name].combine_chunks().flatten().to_numpy() for name in ("doc", "text", "at", "windows")}
    hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64)
    # A record's windows come in text order: the one that starts farthest back first.
    held = record["windows"][:, None] >> np.arange(PLACES)[::-1] & 1
    owner, place = np.nonzero(held)
    late, _ = after_the_first(hashes, record["doc"][owner])
    bits = np.zeros(len(record["doc"]), np.int64)
    np.bitwise_or.at(bits, owner[late], 1 << (PLACES - 1 - place[late]))
    kept = np.flatnonzero(bits)
    record["windows"] = bits
    return pa.table({name: np.concatenate([settled[name].combine_chunks().flatten().to_numpy(), values[kept]])
                     for name, values in record.items()})


def repeats(docs: DataFrame) -> DataFrame:
    """(doc, text, at, windows): windows that occur in a document with a smaller id."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lists = {name: pa.list_(pa.int64()) for name in ("doc", "text", "at", "windows")}
    schema = pa.schema([("part", pa.int64()), ("hashes", pa.binary()), *lists.items()])
    found = map_columns(docs.select("doc_id", "key", "text"), schema, _find(size // PART_BYTES + 1), BATCH_ROWS)
    return found.groupBy("part").applyInArrow(repeated_windows, "doc bigint, text bigint, at bigint, windows bigint")


def _passages(words: list[int], marks: list[dict]) -> Iterator[tuple[int, ...]]:
    """The word runs that a document's marks confirm."""
    for mark in marks:
        windows, t = mark["windows"], 0
        while windows >> t:
            if not windows >> t & 1:
                t += 1
                continue
            end = t
            while windows >> end & 1:
                end += 1
            yield tuple(words[mark["at"] - end + 1:mark["at"] - t + WINDOW])
            t = end


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept (the remaining words, joined
    by one space) and removed (word ranges)."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("doc_id", "text").alias("key"))
    marks = repeats(docs).groupBy(F.col("doc").alias("_doc"), F.col("text").alias("_key")).agg(
        F.collect_list(F.struct("at", "windows")).alias("marks"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()),
                        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def start():
        def work(ids, texts, marks):
            words = [split_words(t) for t in texts]
            number: dict[bytes, int] = {}
            coded = {row: [number.setdefault(w, len(number)) for w in words[row]] for row, m in enumerate(marks) if m}
            # A passage holds for the smallest id that has it confirmed, and all larger ones.
            passages: dict[tuple[int, ...], int] = {}
            for row, codes in coded.items():
                for passage in _passages(codes, marks[row]):
                    passages[passage] = min(passages.get(passage, ids[row]), ids[row])
            automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            for passage, since in passages.items():
                automaton.add_word(passage, (len(passage), since))
            automaton.make_automaton()
            out = {name: [] for name in schema.names}
            for row, (doc_id, own) in enumerate(zip(ids, words)):
                gone = np.zeros(len(own) + 1, np.int64)
                for end, (length, since) in automaton.iter(tuple(coded[row])) if row in coded else ():
                    if doc_id >= since:
                        gone[end + 1 - length] += 1
                        gone[end + 1] -= 1
                gone = np.cumsum(gone) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False))
                kept = [w for w, g in zip(own, gone) if not g] if len(edges) else own
                out["doc_id"].append(doc_id)
                out["n_words"].append(len(own))
                out["n_removed"].append(len(own) - len(kept))
                out["kept"].append(b" ".join(kept).decode())
                out["removed"].append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            return out
        return work

    joined = docs.join(marks, (docs.doc_id == F.col("_doc")) & (docs.key == F.col("_key")), "left")
    return map_columns(joined.select("doc_id", "text", "marks"), schema, start, BATCH_ROWS)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and digest of every document without its repeated passages."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
