"""Approximate jobs against exact counts on the sf0.01 tables."""

from __future__ import annotations

from sensorflow.plans import text_jobs, topic_jobs
from tests.conftest import run_sql
from sensorflow.plans.reference_sql import TOPIC_READINGS_CTE


def test_frequent_words_within_bounds(spark, sf001):
    exact = {r["word"]: r["n"] for r in text_jobs.batch_word_count(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["n_est"] for r in text_jobs.approx_word_frequencies(spark, sf001).collect()}
    must = {w for w, n in exact.items() if n >= 0.001 * total}
    assert must <= set(got)
    for w, est in got.items():
        assert exact[w] >= 0.0005 * total
        assert exact[w] <= est <= exact[w] + 0.0001 * total


def test_frequent_words_bound_with_many_splits(spark, sf001):
    """More input splits mean more pruning; the bound must still hold."""
    from sensorflow.operators import sketches, words
    from sensorflow.sources.tables import read_table

    tokens = words.tokenize(read_table(spark, sf001, "prose_lines").repartition(37), ["path", "line_no"])
    exact = {r["token"]: r["count"] for r in tokens.groupBy("token").count().collect()}
    total = sum(exact.values())
    got = {r["word"]: r["n_est"] for r in sketches.frequent_items(tokens, support=0.001, error=0.0001).collect()}
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[w] <= est <= exact[w] + 0.0001 * total for w, est in got.items())


def test_distinct_words_within_two_percent(spark, sf001):
    exact = text_jobs.batch_word_count(spark, sf001).count()
    est = text_jobs.approx_distinct_words(spark, sf001).collect()[0]["distinct_words"]
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_sensors_per_window(spark, sf001):
    exact = run_sql(sf001, TOPIC_READINGS_CTE + """
        SELECT ("timestamp" // 15) * 15 AS window_start, count(DISTINCT id) AS sensors
        FROM topic_readings GROUP BY 1""")
    exact = dict(zip(exact["window_start"], exact["sensors"]))
    got = {r["window_start"]: r["sensors"] for r in topic_jobs.approx_distinct_sensors_per_window(spark, sf001).collect()}
    assert set(got) == set(exact)
    for w, n in exact.items():
        if n < 100:
            assert got[w] == n
        else:
            assert abs(got[w] - n) <= 0.05 * n
