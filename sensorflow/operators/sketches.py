"""Approximate counting in bounded memory.

* ``approx_distinct`` - a mergeable HLL sketch (exact while small).
* ``frequent_items``  - words whose share of all tokens is at least
  ``support``, with counts overestimated by at most ``error * N``.

Both sketches are built per input split and merged, so what is shuffled has
the sketches' size, however large the vocabulary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(values: Column, lg_k: int = 16) -> Column:
    """Estimated number of distinct strings (HLL, ~0.4% error at lg_k=16).

    A sketch passes over empty strings, so every value gets a first letter.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), values), lg_k))


def frequent_items(tokens: DataFrame, token: str = "token", support: float = 0.001,
                   error: float = 0.0001) -> DataFrame:
    """Words with estimated count at least ``support * N``.

    Returns ``word, n_est`` with ``n(w) <= n_est <= n(w) + error * N``; every
    word with ``n(w) >= support * N`` is reported and none with
    ``n(w) < (support - error) * N``.
    """
    # A sketch that tracks m items overestimates by at most 3.5 N / m.
    tracked = 2 ** math.ceil(math.log2(3.5 / error))
    # No more words than this can have an estimate that is large enough.
    reported = math.ceil(1 / (support - error))
    top = F.call_function("approx_top_k", F.concat(F.lit("#"), F.col(token)), F.lit(reported), F.lit(tracked))
    found = tokens.agg(top.alias("top"), F.count(token).alias("total")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.lit(support) * F.col("total")).select(
        F.substring("item", 2, 2**31 - 1).alias("word"), F.col("count").alias("n_est"))
