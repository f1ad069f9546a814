"""Text likelihood under a small causal self-attention model on subword ids.

All training documents are counted: words for a unigram base line, and subword
pairs for the model.  The most frequent subwords have codes of their own, the
others share one.  The next code is predicted in two steps, a group of codes and
then a member of it, so that a token costs two short rows of logits and not one
for every code.  Logits are the log odds after the code before, as counted, plus
what one head of masked self-attention makes of the wider context.

The weights are trained in numpy on consecutive windows that cover every training
document whole, each once.  The documents are dealt into rounds: in a round, each
Spark task improves the shared weights on its own windows, and the results are
averaged before the next one.

Scoring cuts a text into overlapping windows, and each token is scored once, in
the window in which it has the most context.  A subword without a code is also
charged its share of all such subwords.  The score is the model's alone; the base
line has no part in it.

Words are lower-cased (A-Z only) and split at ASCII white space; an end token
follows the last one.  Null and empty texts are an end token alone.  Each input
row gives one output row, also where rows repeat an id.  Without training texts,
all probabilities come from the smoothing alone.
"""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.llm.common import LOWER_ASCII, id_remainder, map_columns, staged, table
from sensorflow.llm.tokens import tokenizer_file

#: Codes: the end, all subwords without a code, then the most frequent subwords.
GROUPS, MEMBERS = 32, 32
CODES, END, OTHER = GROUPS * MEMBERS, 0, 1
START = CODES  # only ever a context
#: More than the tokenizer has ids.
SUBWORDS = 60_000
WINDOW, CONTEXT, WIDTH, GATES = 32, 8, 16, 32
#: Words at least this frequent are looked up in memory: so many at most, whatever the corpus.
FREQUENT_WORDS = 500_000
#: Tenths of the training documents at which the rounds end; a short one first, for weights worth sharing.
ROUND_ENDS = (1, 4, 10)
CACHED_WORDS = 1_000_000
#: Texts that a task handles together.
TEXTS = 256
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: log10 share of a word that isn't looked up in memory.
NEVER = -400.0


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LOWER_ASCII).split()


class Subwords:
    """Subword ids of words, each with the space before it."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True

        self.opens_word = np.zeros(SUBWORDS, bool)
        self.opens_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True

    def ids(self, words: list[bytes], together: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each word has."""
        groups = [words[at:at + together] for at in range(0, len(words), together)]
        ids, sizes = [np.empty(0, np.intp)], [np.empty(0, np.intp)]
        for group, encoded in zip(groups, self._encode([b" ".join(g) for g in groups])):
            starts = np.flatnonzero(self.opens_word[encoded])
            if len(starts) == len(group):
                ids.append(encoded)
                sizes.append(np.diff(starts, append=len(encoded)))
            else:  # white space beyond ASCII can join the space before the next word
                single = self._encode(group)
                ids += single
                sizes.append(np.array([len(x) for x in single]))
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        texts = [" " + t.decode("utf-8", "replace") for t in texts]
        return [np.array(e.ids, np.intp) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs; the empty word is the end of a text."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def start():
        def work(texts):
            counts = Counter({b"": len(texts)} if texts else {})
            for text in texts:
                counts.update(words_of(text))
            return {"word": list(counts), "n": list(counts.values())}

        return work

    return map_columns(docs.select("text"), schema, start).groupBy("word").agg(F.sum("n").alias("n"))


def subword_pairs(counts: DataFrame, definition) -> DataFrame:
    """How often subword b follows a inside words; -1 stands for a word's border."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def start():
        subwords = Subwords(definition.value)

        def work(words, numbers):
            ids, sizes = subwords.ids(words)
            ends, times = np.cumsum(sizes), np.repeat(np.array(numbers, np.int64), sizes)
            before = np.r_[-1, ids[:-1]]
            before[ends[:-1]] = -1
            pairs = np.r_[before * SUBWORDS + ids, ids[ends - 1] * SUBWORDS + SUBWORDS - 1]
            pairs, place = np.unique(pairs, return_inverse=True)
            n = np.zeros(len(pairs), np.int64)
            np.add.at(n, place, np.r_[times, np.array(numbers, np.int64)])
            a, b = np.divmod(pairs, SUBWORDS)
            return {"a": a, "b": np.where(b == SUBWORDS - 1, -1, b), "n": n}

        return work

    words = counts.where(F.length("word") > 0).select("word", "n")
    return map_columns(words, schema, start).groupBy("a", "b").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Prior:
    """Counted log probabilities of the next code, after each code."""

    #: One row per code before.
    group: np.ndarray
    #: One row per code before and group.
    member: np.ndarray


def two_steps(follows: np.ndarray) -> Prior:
    """Split rows of next-code probabilities into groups and members."""
    parts = follows.reshape(-1, GROUPS, MEMBERS)
    sums = parts.sum(axis=2)
    return Prior(np.log(sums).astype(np.float32), np.log(parts / sums[..., None]).astype(np.float32).reshape(-1, MEMBERS))


@dataclass(frozen=True)
class Vocabulary:
    """Codes of frequent subwords, and what the counted pairs say of each code's successor."""

    codes: dict[int, int]
    prior: Prior
    #: log10 shares of the subwords without a code.
    rare: dict[int, float]
    unseen: float

    def by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Code of each subword id, and log10 share of those without one."""
        codes, shares = np.full(SUBWORDS, OTHER, np.uint16), np.full(SUBWORDS, self.unseen)
        shares[list(self.rare)] = list(self.rare.values())
        codes[list(self.codes)] = list(self.codes.values())
        shares[list(self.codes)] = 0.0
        return codes, shares


def vocabulary(pairs: DataFrame, texts: int) -> Vocabulary:
    """Cut the counted pairs down to codes; at most CODES squared counts reach the driver."""
    sizes = {r["b"]: r["n"] for r in pairs.where("b >= 0").groupBy("b").agg(F.sum("n").alias("n")).collect()}
    common = sorted(sizes, key=lambda i: (-sizes[i], i))[:CODES - 2]
    codes = {i: 2 + rank for rank, i in enumerate(common)}
    rest = {i: n for i, n in sizes.items() if i not in codes}
    total = sum(rest.values()) + SUBWORDS  # each of them could come
    rare = {i: float(np.log10((n + 1) / total)) for i, n in rest.items()}

    def code_of(name):
        known = F.create_map(*[F.lit(x) for pair in {-1: CODES, **codes}.items() for x in pair])
        return F.coalesce(known[F.col(name).cast("int")], F.lit(OTHER)).alias(name)

    counted = np.zeros((CODES + 1, CODES + 1))
    counts = pairs.select(code_of("a"), code_of("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("n")).toPandas()
    counted[counts["a"], counts["b"]] = counts["n"]
    inner, first, last = counted[:CODES, :CODES], counted[CODES, :CODES].copy(), counted[:CODES, CODES]
    first[END] = texts
    first = (first + 0.01) / (first + 0.01).sum()
    # A word's first subword is taken to be independent of the word before it.
    follows = np.vstack([inner + last[:, None] * first, first])
    overall = follows[:CODES].sum(axis=0) + 0.01
    follows += 2.0 * overall / overall.sum()
    follows /= follows.sum(axis=1, keepdims=True)
    return Vocabulary(codes, two_steps(follows), rare, float(-np.log10(total)))


SHAPES = {"token": (CODES + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
          "value": (WIDTH, WIDTH), "group": (WIDTH, GROUPS), "lift": (WIDTH, GATES), "gate": (GROUPS, GATES), "member": (GATES, MEMBERS)}
_VISIBLE = np.tri(WINDOW, dtype=np.float32)
_ONE_GROUP = np.eye(GROUPS, dtype=np.float32)


def fresh_weights() -> dict[str, np.ndarray]:
    random = np.random.default_rng(7)
    scale = {"group": 0.02, "member": 0.02}
    return {k: (random.standard_normal(s) * scale.get(k, 0.25)).astype(np.float32) for k, s in SHAPES.items()}


def _row_sums(x: np.ndarray) -> np.ndarray:
    return x @ np.ones(x.shape[-1], x.dtype)


def attend(weights: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Masked self-attention over a batch of windows of codes."""
    x = np.take(weights["token"], inputs, axis=0)
    x += weights["place"]
    heads = np.hstack([weights["query"] * np.float32(WIDTH ** -0.5), weights["key"], weights["value"]])
    query, key, value = np.split((x.reshape(-1, WIDTH) @ heads).reshape(*inputs.shape, -1), 3, axis=-1)
    focus = query @ key.transpose(0, 2, 1)
    np.exp(np.clip(focus, -40, 40, out=focus), out=focus)  # within these bounds it needs no shift
    focus *= _VISIBLE
    focus /= _row_sums(focus)[..., None]
    return x, query, key, value, focus, x + focus @ value


def odds(weights: dict[str, np.ndarray], prior: Prior, hidden: np.ndarray, before: np.ndarray,
         group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Logits of all groups, logits of the given group's members, and what the latter are made of."""
    groups = hidden @ weights["group"]
    groups += np.take(prior.group, before, axis=0)
    lifted, gate = hidden @ weights["lift"], np.take(weights["gate"], group, axis=0)
    members = (lifted * gate) @ weights["member"]
    members += np.take(prior.member, before.astype(np.intp) * GROUPS + group, axis=0)
    return groups, members, lifted, gate


def log_likelihoods(weights: dict[str, np.ndarray], prior: Prior, inputs: np.ndarray, targets: np.ndarray,
                    counted: np.ndarray) -> np.ndarray:
    """Natural log probability of each counted target, in order."""
    hidden, before = attend(weights, inputs)[-1][counted], inputs[counted]
    group, member = np.divmod(targets[counted], MEMBERS)
    groups, members, *_ = odds(weights, prior, hidden, before, group)
    row = np.arange(len(group))
    chosen = groups[row, group] + members[row, member]
    # Logits stay near log probabilities, so exp() is safe without a shift.
    return chosen - np.log(_row_sums(np.exp(groups, out=groups))) - np.log(_row_sums(np.exp(members, out=members)))


def _errors(logits: np.ndarray, target: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Gradient of the summed negative log likelihood by the logits, in their place."""
    np.exp(logits, out=logits)
    logits *= (shares / _row_sums(logits))[:, None]
    logits[np.arange(len(target)), target] -= shares
    return logits


def gradients(weights: dict[str, np.ndarray], prior: Prior, inputs: np.ndarray, targets: np.ndarray,
              counted: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log likelihood over the counted tokens."""
    x, query, key, value, focus, hidden = attend(weights, inputs)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    before, (group, member), shares = inputs.ravel(), np.divmod(targets.ravel(), MEMBERS), counted.ravel() / max(counted.sum(), 1)
    groups, members, lifted, gate = odds(weights, prior, flat(hidden), before, group)
    d_groups, d_members = _errors(groups, group, shares), _errors(members, member, shares)
    d_gated = d_members @ weights["member"].T
    d_lifted = d_gated * gate
    d_hidden = (d_groups @ weights["group"].T + d_lifted @ weights["lift"].T).reshape(hidden.shape)
    d_value = focus.transpose(0, 2, 1) @ d_hidden
    d_focus = d_hidden @ value.transpose(0, 2, 1)
    d_focus -= np.einsum("bij,bij->bi", d_focus, focus)[..., None]
    d_focus *= focus
    # The query already holds the scale of the scores.
    d_query, d_key = d_focus @ key * np.float32(WIDTH ** -0.5), d_focus.transpose(0, 2, 1) @ query
    d_x = flat(d_hidden + d_query @ weights["query"].T + d_key @ weights["key"].T + d_value @ weights["value"].T)
    order = np.argsort(before.astype(np.uint16), kind="stable")
    codes, first = np.unique(before[order], return_index=True)
    d_token = np.zeros_like(weights["token"])
    d_token[codes] = np.add.reduceat(d_x[order], first, axis=0)
    return {"token": d_token, "place": d_x.reshape(x.shape).sum(axis=0), "query": flat(x).T @ flat(d_query),
            "key": flat(x).T @ flat(d_key), "value": flat(x).T @ flat(d_value), "group": flat(hidden).T @ d_groups,
            "lift": flat(hidden).T @ d_lifted, "gate": np.take(_ONE_GROUP, group, axis=0).T @ (lifted * d_gated),
            "member": (lifted * gate).T @ d_members}


def improve(weights: dict[str, np.ndarray], prior: Prior, parts: Iterable[np.ndarray], rate: float = 0.01,
            batch: int = 64) -> tuple[dict[str, np.ndarray], int]:
    """One pass of Adam over rows of WINDOW + 1 tokens, and their number; -1 fills short rows."""
    weights = {k: v.copy() for k, v in weights.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    seen = 0
    batches = (tokens[at:at + batch] for tokens in parts for at in range(0, len(tokens), batch))
    for step, rows in enumerate(batches, 1):
        seen += len(rows)
        counted, filled = (rows[:, 1:] >= 0).astype(np.float32), np.maximum(rows, 0)
        for k, g in gradients(weights, prior, filled[:, :-1], filled[:, 1:], counted).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return weights, seen


def windows_of(codes: np.ndarray) -> np.ndarray:
    """Rows of WINDOW + 1 tokens that predict each code of a text once.

    A row begins with the last token of the row before it; -1 fills the last one.
    """
    tokens = np.full(-(-len(codes) // WINDOW) * WINDOW + 1, -1, np.int32)
    tokens[0], tokens[1:len(codes) + 1] = START, codes
    return np.lib.stride_tricks.sliding_window_view(tokens, WINDOW + 1)[::WINDOW]


def training_windows(table: WordTable, texts: list[str | None]) -> np.ndarray:
    """The windows that cover these texts."""
    lists = [[*words_of(t), b""] for t in texts]
    places = table.find(list(chain.from_iterable(lists)))
    ends = np.cumsum(table.sizes[places])[np.cumsum([len(x) for x in lists]) - 1]
    return np.concatenate([windows_of(codes) for codes in np.split(table.spell(places), ends[:-1])])


def train(docs: DataFrame, prior: Prior, make_table: Callable[[], WordTable]) -> dict[str, np.ndarray]:
    """Weights averaged over the tasks of each round; only sums reach the driver."""
    weights, begin = fresh_weights(), 0
    tenth = F.pmod(F.xxhash64("doc_id"), F.lit(ROUND_ENDS[-1]))
    for number, end in enumerate(ROUND_ENDS, 1):
        def run(batches, weights=weights, rate=0.03 / number):
            table, random = make_table(), np.random.default_rng(7)
            texts = (b.column(0).slice(at, TEXTS).to_pylist() for b in batches for at in range(0, b.num_rows, TEXTS))
            # Windows of neighbouring texts are mixed.
            improved, seen = improve(weights, prior, (random.permutation(training_windows(table, t)) for t in texts), rate)
            if seen:
                flat = np.concatenate([v.ravel() for v in improved.values()])
                yield pa.RecordBatch.from_pydict({"i": np.arange(len(flat)), "w": flat.astype(np.float64) * seen,
                                                  "n": np.full(len(flat), float(seen))})

        rows = docs.where((tenth >= begin) & (tenth < end)).select("text").mapInArrow(run, "i bigint, w double, n double").groupBy("i").agg(
            (F.sum("w") / F.sum("n")).alias("w")).toPandas()
        if len(rows):
            flat = rows.sort_values("i")["w"].to_numpy(np.float32)
            ends = np.cumsum([int(np.prod(shape)) for shape in SHAPES.values()])
            weights = {k: part.reshape(SHAPES[k]) for k, part in zip(SHAPES, np.split(flat, ends[:-1]))}
        begin = end
    return weights


def token_scores(weights: dict[str, np.ndarray], prior: Prior, texts: list[np.ndarray], together: int = 64) -> np.ndarray:
    """log10 probabilities of all tokens of all texts, in order.

    Each text is a sequence of codes that begins with START.
    """
    stride = WINDOW - CONTEXT
    inputs, targets, counted = [], [], []
    for tokens in texts:
        n = len(tokens) - 1
        begins = np.arange(0, max(n - CONTEXT, 1), stride)
        padded = np.concatenate([tokens, np.zeros(WINDOW, tokens.dtype)])
        rows = begins[:, None] + np.arange(WINDOW)
        inputs.append(padded[rows])
        targets.append(padded[rows + 1])
        # The first tokens of a window are context, except at the start of the text.
        counted.append((rows < n) & ((rows >= begins[:, None] + CONTEXT) | (begins[:, None] == 0)))
    inputs, targets, counted = map(np.concatenate, (inputs, targets, counted))
    parts = [slice(at, at + together) for at in range(0, len(inputs), together)]
    return np.concatenate([log_likelihoods(weights, prior, inputs[p], targets[p], counted[p]) for p in parts]) / np.log(10)


class WordTable:
    """Codes of the words that a worker has met, and what is known of each word.

    ``spelt`` is the log10 share of the subwords without a code, and ``share`` the
    log10 share of the training text for words that are looked up in memory.
    """

    def __init__(self, subwords: Subwords, known: Vocabulary, shares: dict[bytes, float]):
        self.subwords, self.shares = subwords, shares
        self.codes_of, self.shares_of = known.by_id()
        self.forget()

    def forget(self) -> None:
        """Keep the end of a text only."""
        self.places = {b"": 0}
        self.codes, self.starts, self.sizes = np.array([END], np.uint16), np.array([0]), np.array([1])
        self.spelt, self.share = np.zeros(1), np.array([self.shares.get(b"", NEVER)])

    def find(self, words: list[bytes]) -> np.ndarray:
        """Places of the words in this table."""
        if len(self.places) > CACHED_WORDS:
            self.forget()
        new = list(set(words).difference(self.places))
        if new:
            ids, sizes = self.subwords.ids(new)
            starts = np.cumsum(sizes) - sizes
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.starts = np.r_[self.starts, starts + len(self.codes)]
            self.codes = np.r_[self.codes, self.codes_of[ids]]
            self.sizes = np.r_[self.sizes, sizes]
            self.spelt = np.r_[self.spelt, np.add.reduceat(self.shares_of[ids], starts)]
            self.share = np.r_[self.share, [self.shares.get(w, NEVER) for w in new]]
        return np.fromiter(map(self.places.__getitem__, words), np.intp, len(words))

    def spell(self, places: np.ndarray) -> np.ndarray:
        """Codes of the words at these places, one after the other."""
        sizes = self.sizes[places]
        ends = np.cumsum(sizes)
        return self.codes[np.repeat(self.starts[places] - ends + sizes, sizes) + np.arange(ends[-1])]


_tables: dict[str, WordTable] = {}


def word_table(model: str, make: Callable[[], WordTable]) -> WordTable:
    """The model's table, kept by a Python worker for all its tasks."""
    if model not in _tables:
        _tables.clear()
        _tables[model] = make()
    return _tables[model]


def score(docs: DataFrame, training: DataFrame, path: str | None = None) -> DataFrame:
    """Base line and model score of ``docs``, learning from ``training``; both have doc_id and text."""
    spark = docs.sparkSession
    with open(path or tokenizer_file(), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    counts = staged(word_counts(training), "word-counts")
    n, v, texts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
                             F.coalesce(F.sum(F.when(F.length("word") == 0, F.col("n"))), F.lit(0))).first()
    known = spark.sparkContext.broadcast(vocabulary(subword_pairs(counts, definition), texts))

    # At most FREQUENT_WORDS words can each make up one part in FREQUENT_WORDS.
    is_frequent = (F.col("n") * FREQUENT_WORDS >= n) | (F.length("word") == 0)
    smallest, model_name = n + v + 1, uuid.uuid4().hex
    frequent = spark.sparkContext.broadcast({
        bytes(r["word"]): math.log10((r["n"] + 1) / smallest) for r in counts.where(is_frequent).toLocalIterator()})

    def make_table():
        return word_table(model_name, lambda: WordTable(Subwords(definition.value), known.value, frequent.value))

    weights = train(training, known.value.prior, make_table)
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64()), ("others", pa.list_(pa.binary()))])

    def start():
        table, prior = make_table(), known.value.prior

        def work(rows, ids, texts):
            lists = [[*words_of(t), b""] for t in texts]
            words = list(chain.from_iterable(lists))
            lengths = np.array([len(x) for x in lists])
            starts = np.cumsum(lengths) - lengths
            places = table.find(words)
            sizes, share = table.sizes[places], table.share[places]
            first = (np.cumsum(sizes) - sizes)[starts]
            codes = [np.r_[np.uint16(START), part] for part in np.split(table.spell(places), first[1:])]
            likely = np.add.reduceat(token_scores(weights, prior, codes), first) + np.add.reduceat(table.spelt[places], starts)
            found = share > NEVER
            others = np.flatnonzero(~found)
            return {"row": rows, "doc_id": ids, "n_tokens": lengths, "n_known": np.add.reduceat(found.astype(np.int64), starts),
                    "base_score": np.add.reduceat(np.where(found, share, 0.0), starts), "score": likely,
                    "others": pa.ListArray.from_arrays(np.searchsorted(others, np.r_[starts, len(words)]).astype(np.int32),
                                                       pa.array([words[i] for i in others], pa.binary()))}

        return work

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    scored = map_columns(numbered, schema, start, rows=TEXTS)
    # A document's own figures travel as one more row among its rarer words.
    figures = {"doc_id": "bigint", "n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}
    whole = F.struct(F.lit(None).cast("bigint").alias("word"), *figures)
    rarer = F.transform("others", lambda o: F.struct(F.xxhash64(o).alias("word"), *[F.lit(None).cast(k).alias(c) for c, k in figures.items()]))
    rows = scored.select("row", F.explode(F.concat(F.array(whole), rarer)).alias("part")).select("row", "part.*")
    rest = counts.where(~is_frequent).select(F.xxhash64("word").alias("word"), "n")
    share = F.when(F.col("word").isNotNull(), (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(smallest)))
    return rows.join(rest, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.count("n")).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"), F.sum(F.coalesce("base_score", F.log10(share))).alias("base_score"),
        F.sum("score").alias("score")).drop("row")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of those outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    return score(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                     "train_tokens", "base_score", "score")
