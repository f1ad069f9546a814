"""Byte-pair encoding and decoding of whole texts by a walk over a word trie.

The distinct words of a batch form a trie; here it is their sorted list, in
which each word adds only the branch below the prefix it shares with the word
before it.  The walk goes depth first and keeps, for each prefix on the current
path, the last token of that prefix's encoding.  A prefix's last token is the
one suffix in the vocabulary that byte-pair merging leaves standing next to the
last token of what comes before it, so a shared prefix is encoded once and a
word's ids are read off the path backwards.

The vocabulary file is that of a byte-level BPE tokenizer (``tokenizers``
JSON); ids equal those of that library without special tokens added.  Null
texts count as empty; an empty text has no ids.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import map_columns, table

#: How byte-level BPE cuts a text into words before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Encoded words kept by a task; beyond that it starts afresh.
CACHED_WORDS = 700_000


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others as the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes words with the vocabulary and merges of one tokenizer file."""

    def __init__(self, definition: str):
        data, letter = json.loads(definition), byte_letters()
        as_bytes = lambda token: bytes(letter[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in data["model"]["vocab"].items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.specials = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.specials.items()}
        self.special = regex.compile("|".join(map(regex.escape, self.specials))) if self.specials else None
        # Lengths of the tokens of three bytes or more that share an ending.
        lengths: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) > 2:
                lengths.setdefault(token[-3:], set()).add(len(token))
        self.lengths = {end: (*sorted(found, reverse=True), 2) for end, found in lengths.items()}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """Plain byte-pair merging, for settling which tokens may be neighbours."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stand_together(self, left: bytes, right: bytes) -> bool:
        fits = self.neighbours[left, right] = self.merged(left + right) == [left, right]
        return fits

    def learn(self, words: set[str]) -> None:
        """Encode new words by one depth-first walk over their trie."""
        ids, lengths, known = self.ids, self.lengths, self.neighbours.get
        before, last = b"", [b""]
        for raw, word in sorted((w.encode("utf-8", "replace"), w) for w in words):
            shared = 0
            for a, b in zip(before, raw):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for depth in range(shared + 1, len(raw) + 1):
                for length in lengths.get(raw[depth - 3:depth], (2,)) if depth > 2 else (2,):
                    if length > depth:
                        continue
                    token = raw[depth - length:depth]
                    if token in ids:
                        if length == depth:
                            break
                        left = last[depth - length]
                        fits = known((left, token))
                        if fits or fits is None and self.stand_together(left, token):
                            break
                else:
                    token = raw[depth - 1:depth]
                last.append(token)
            before, depth, found = raw, len(raw), []
            while depth:
                found.append(ids[last[depth]])
                depth -= len(last[depth])
            self.words[word] = struct.pack(f"<{len(found)}I", *reversed(found))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        pieces = [self._pieces(text or "") for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = set().union(*(set(p) for p in pieces)).difference(self.words)
        self.learn({w for w in new if w not in self.specials})
        for content, i in self.specials.items():
            self.words[content] = struct.pack("<I", i)
        return [b"".join(map(self.words.__getitem__, p)) for p in pieces]

    def _pieces(self, text: str) -> list[str]:
        if not self.special or not any(s in text for s in self.specials):
            return SPLIT.findall(text)
        out, at = [], 0
        for m in self.special.finditer(text):
            out += [*SPLIT.findall(text[at:m.start()]), m.group()]
            at = m.end()
        return out + SPLIT.findall(text[at:])

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids))).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TrieEncoder:
    return TrieEncoder(definition)


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document its token ids and the text they decode to."""
    with open(path or tokenizer_file(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    def start():
        encoder = _encoder(definition.value)

        def work(doc_ids, texts):
            ids = encoder.encode(texts)
            return {"doc_id": doc_ids, "n_tokens": [len(i) // 4 for i in ids], "ids": ids,
                    "decoded": [encoder.decode(i) for i in ids]}

        return work

    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), schema, start)


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of ids and decoded text."""
    return encode_documents(docs, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_digests(table(spark, data_dir, "documents"))


def encode_kept_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token digests of the documents that earlier stages kept."""
    return token_digests(docs)
