"""Operators that learn from or compare whole corpora."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from sensorflow.llm import language_model, near_duplicates, quality, site_lines, toxicity
from sensorflow.llm.tokens import tokenizer_file
from tests.llm.helpers import documents, sentence, write_tables


def plain_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    parent = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, one in enumerate(sets):
            for j, two in enumerate(sets):
                if one and 100 * len(one & two) >= 80 * len(one | two) and parent[i] != parent[j]:
                    parent[i] = parent[j] = min(parent[i], parent[j])
                    changed = True
    return [(len(s), p) for s, p in zip(sets, parent)]


def test_near_duplicates_equal_a_plain_comparison(spark):
    base, chain = sentence(1, 120), sentence(2, 120).split()
    texts = [base, base.upper(), None, "", "  ", "two words", "two\nwords", sentence(3, 90)]
    for i in range(12):  # each one close to the one before it only
        chain[9 * i:9 * i + 2] = ["new", str(i)]
        texts.append(" ".join(chain))
    rows = near_duplicates.groups(documents(spark, texts)).collect()
    assert [(r.n_shingles, r.component_id) for r in sorted(rows)] == plain_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates.groups(documents(spark, texts).where("false")).count() == 0


def test_one_row_stays_of_repeated_documents(spark):
    texts = [sentence(1, 40), sentence(2, 40), sentence(1, 40), None]
    docs = documents(spark, texts)
    kept = near_duplicates.keep_one_per_group(spark, docs.union(docs.where("doc_id in (1, 2)")), "")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.where("doc_id <> 2").collect()))


def test_sketches_agree_as_often_as_sets_do():
    random = np.random.default_rng(1)
    values = random.integers(0, 2**63, 1500).astype(np.uint64)
    one, two = near_duplicates.sketch(values[:1000], 2000), near_duplicates.sketch(values[500:], 2000)
    assert abs((one == two).mean() - 1 / 3) < 0.05
    for size in (1, 2, 30):
        assert near_duplicates.sketch(values[:size]).max() < np.iinfo(np.uint64).max


def test_site_lines(spark):
    rows = [(i, f"Menu \nown line {i}\n\nrare" if i else "Menu\nown line 0", "a") for i in range(40)]
    rows += [(100 + i, "copied\npage", "b") for i in range(30)] + [(200 + i, f"Menu\nb {i}", "b") for i in range(2)]
    rows += [(300, None, "a"), (301, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "'x' as host", "1 as lines")
    got = {r.doc_id: r for r in site_lines.drop_boilerplate(docs).collect()}
    assert len(got) == len(rows)
    assert got[0].text == "own line 0" and got[5].text == "own line 5\n" and got[5].n_dropped == 2
    assert got[100].text == "copied\npage" and got[200].text == "Menu\nb 0"
    assert got[300].text is None and got[301].text == ""


def labelled(spark, tmp_path, texts, **columns):
    docs = documents(spark, texts)
    names = list(columns)
    labels = spark.createDataFrame([(i, *x) for i, x in enumerate(zip(*columns.values()))],
                                   "doc_id bigint, " + ", ".join(f"{n} int" for n in names))
    return write_tables(tmp_path / "t", documents=docs, labels=labels)


def test_quality_on_held_out_texts(spark, tmp_path):
    good = [i % 3 > 0 for i in range(300)]
    texts = [sentence(i, 20 + i) if g else re.sub(r"(\w+)", r"\1***", sentence(i, 20 + i)) for i, g in enumerate(good)]
    folder = labelled(spark, tmp_path, [*texts, None, ""], quality=[*map(int, good), None, 1])
    rows = quality.score_documents(spark, folder).collect()
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id < 300]
    assert np.mean([r.predicted == good[r.doc_id] for r in held_out]) > 0.95


def test_toxicity_on_held_out_texts(spark, tmp_path):
    # The marker words are invented for this test.
    bad = [i % 4 == 0 for i in range(400)]
    texts = [re.sub(r"\b(ka|lo)\b", "grumblewort", sentence(i, 80)) + " snarkling" if b else sentence(i, 80) for i, b in enumerate(bad)]
    folder = labelled(spark, tmp_path, [*texts, None, ""], toxic=[*map(int, bad), None, 0])
    rows = toxicity.score_documents(spark, folder).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == bad[r.doc_id] for r in rows if r.held_out and r.doc_id < 400]) > 0.95


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_scores_without_labels(spark, tmp_path, module, label):
    folder = labelled(spark, tmp_path, ["a b", None], **{label: [1, 1]})
    assert {0 <= r.score <= 1 for r in module.score_documents(spark, folder).collect()} == {True}


def test_language_model(spark):
    texts = [sentence(i % 7, 40) for i in range(60)] + [None, "", "unseen Words here"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in language_model.score(docs, docs.where("doc_id < 61")).collect()}
    words = [[w.lower() for w in (t or "").split()] + [""] for t in texts]
    counts = Counter(w for x in words[:61] for w in x)
    total = sum(counts.values())
    for i, x in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in x)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(x), sum(counts[w] > 0 for w in x), total)


def test_language_model_keeps_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [sentence(1, 20), "", None])
    rows = language_model.score(docs.unionAll(docs), docs).collect()
    assert Counter(r.doc_id for r in rows) == {0: 2, 1: 2, 2: 2} and len({tuple(r) for r in rows}) == 3
    assert language_model.score(docs.limit(0), docs.limit(0)).collect() == []
    assert {r.train_tokens for r in language_model.score(docs, docs.limit(0)).collect()} == {0}


def test_attention_learns_from_whole_texts(spark):
    texts = [sentence(1, 500), sentence(2, 31), "", None]
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    pairs = language_model.subword_pairs(language_model.word_counts(documents(spark, texts)), definition)
    known = language_model.vocabulary(pairs, len(texts))
    table = language_model.WordTable(language_model.Subwords(definition.value), known, {})
    rows = language_model.training_windows(table, texts)
    expected = Counter()
    for text in texts:
        expected.update(table.spell(table.find([*language_model.words_of(text), b""])).tolist())
    assert Counter(t for row in rows.tolist() for t in row[1:] if t >= 0) == expected
    assert rows.shape[1] == language_model.WINDOW + 1


def random_model(seed):
    random = np.random.default_rng(seed)
    weights = {k: random.standard_normal(v.shape) * 0.4 for k, v in language_model.fresh_weights().items()}
    return random, weights, language_model.two_steps(random.dirichlet(np.ones(language_model.CODES), language_model.CODES + 1))


def test_attention_gradients():
    random, weights, prior = random_model(3)
    tokens = random.integers(0, language_model.CODES, (2, language_model.WINDOW + 1))
    inputs, targets, counted = tokens[:, :-1], tokens[:, 1:], np.ones((2, language_model.WINDOW), bool)
    found = language_model.gradients(weights, prior, inputs, targets, counted)
    loss = lambda: -language_model.log_likelihoods(weights, prior, inputs, targets, counted).mean()
    for name in weights:
        at = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        weights[name][at] += 1e-4
        above = loss()
        weights[name][at] -= 2e-4
        slope = (above - loss()) / 2e-4
        weights[name][at] += 1e-4
        assert slope == pytest.approx(found[name][at], rel=1e-3)


def test_token_scores_equal_a_plain_loop():
    random, weights, prior = random_model(5)
    texts = [np.r_[language_model.START, random.integers(0, language_model.CODES, n)] for n in (1, 31, 90)]
    softmax = lambda x: np.exp(x - x.max()) / np.exp(x - x.max()).sum()
    expected = []
    for text in texts:
        for at in range(len(text) - 1):
            stride = language_model.WINDOW - language_model.CONTEXT
            begin = max(at - language_model.CONTEXT, 0) // stride * stride  # the window in which this token is scored
            x = weights["token"][text[begin:at + 1]] + weights["place"][:at + 1 - begin]
            focus = softmax((x @ weights["key"]) @ (x[-1] @ weights["query"]) / math.sqrt(language_model.WIDTH))
            hidden, before = x[-1] + focus @ (x @ weights["value"]), text[at]
            group = softmax(hidden @ weights["group"] + prior.group[before])
            codes = np.concatenate([
                group[g] * softmax((hidden @ weights["lift"] * weights["gate"][g]) @ weights["member"] + prior.member[before * language_model.GROUPS + g])
                for g in range(language_model.GROUPS)])
            assert codes.sum() == pytest.approx(1)
            expected.append(math.log10(codes[text[at + 1]]))
    assert language_model.token_scores(weights, prior, texts) == pytest.approx(np.array(expected), rel=1e-4)


def test_pipeline(spark, tmp_path):
    texts = [sentence(i, 60 + i) for i in range(60)]
    texts += [texts[3], re.sub(r"(\w+)", r"\1###", texts[5]), sentence(99, 30) + " " + sentence(500, 12)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i != 61), 0) for i in range(63)] + [(-i, 0, 0) for i in range(1, 3)], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([(1, sentence(500, 12))], "item_id bigint, text string")
    folder = write_tables(tmp_path / "t", documents=docs, labels=labels, benchmark=items)
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    ids = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert ids == {r.doc_id for r in kept.collect()}
    assert 60 not in ids and 62 not in ids and len(ids) >= 55
