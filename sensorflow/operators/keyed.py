"""Per-key running folds in a fixed order, built on the sliced scan.

Every function takes rows from ``sensorflow.operators.scan.sliced``, their keys
and the order columns, and returns one output per input row (or per count
window).  The order must be total within a key - ties make results depend on the
physical plan - so callers pass unique tie-breakers (partition and offset, path
and line).

The folds:

* ``running_totals``     - running sums of whole numbers.
* ``positions``          - 1-based index of each row within its key.
* ``values_around``      - the values of each row and its neighbours.
* ``rolling_sum``        - running sum of a value; the key's first time kept.
* ``rolling_reduce``     - the pairwise fold ``(min(t_prev, t) + step,
  v_prev + v)``; it is not associative, but it unrolls to
  ``T(n) = step * (n + 1) + min over i <= n of (t_i - step * max(i, 2))``,
  one running count and one running minimum.
* ``count_sliding_min``  - minimum over each row and the ``size - 1`` rows
  before it.
* ``count_tumbling_min`` - minimum over complete groups of ``size`` rows.
* ``previous_value``     - the value of the key's previous row.
* ``late_flags``         - whether a row's time is behind the running
  maximum of earlier rows by more than a delay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.numbers import NAN, nan_min
from sensorflow.operators import scan

IDX = "_idx"
_POS = "_pos"

# Sums of a slice are kept scaled down by this power of two, so that they can't
# overflow where the key's sum doesn't.
_SCALE = 2.0 ** -64
_INF = float("inf")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Add running totals of whole numbers over each key's rows up to the current one."""
    window = scan.so_far(scan.in_slice(keys, order))
    local = df.withColumns({_POS: F.row_number().over(window), **{name: F.sum(value).over(window) for name, value in totals.items()}})
    summary = {f"_{name}_sum": F.max_by(name, _POS) for name in totals}
    out = scan.with_neighbours(local, keys, summary, lambda sums, slices: sums.withColumns(
        {f"_{name}_before": F.sum(f"_{name}_sum").over(scan.before(slices)) for name in totals}))
    return out.withColumns({name: F.coalesce(f"_{name}_before", F.lit(0)) + F.coalesce(name, F.lit(0)) for name in totals}).drop(
        _POS, scan.SLICE, *[f"_{name}_before" for name in totals])


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_idx``, the 1-based position of each row within its key."""
    return running_totals(df, keys, order, {IDX: F.lit(1)})


def _running_sum(df: DataFrame, window, value: str) -> DataFrame:
    """Running sums within the slice: ``_run`` as it is, ``_wide`` scaled down, and the
    highest and lowest ``_wide`` so far."""
    upto = scan.so_far(window)
    return df.withColumns({"_run": F.sum(value).over(upto), "_wide": F.sum(F.col(value) * _SCALE).over(upto)}).withColumns(
        {"_high": F.max("_wide").over(upto), "_low": F.min("_wide").over(upto)})


def _sum_summary() -> dict[str, Column]:
    return {"_sum": F.max_by("_wide", _POS), "_top": F.max("_high"), "_bottom": F.min("_low")}


def _overflow(carried: Column, high: str, low: str) -> Column:
    """The infinity that a sum reached on the way, if any; it can't come back from it."""
    return F.when((carried + F.col(high)) / _SCALE == _INF, _INF).when((carried + F.col(low)) / _SCALE == -_INF, -_INF)


def _hand_on_sum(sums: DataFrame, slices) -> DataFrame:
    before = scan.before(slices)
    plain = sums.withColumn("_plain", F.sum("_sum").over(before))
    stuck = plain.withColumn("_stuck", _overflow(F.coalesce("_plain", F.lit(0.0)), "_top", "_bottom"))
    return stuck.withColumn("_sum_before", F.col("_plain") + F.coalesce(
        F.first("_stuck", ignorenulls=True).over(before), F.lit(0.0))).drop("_plain", "_stuck")


def _total() -> Column:
    """The key's sum up to a row: the slice's own sum where the key begins in it."""
    carried = F.col("_sum_before")
    return (F.when(carried.isNull(), F.col("_run"))
            .otherwise(F.coalesce(_overflow(carried, "_high", "_low") + F.col("_wide"), (carried + F.col("_wide")) / _SCALE)))


_SUM_COLUMNS = [_POS, "_run", "_wide", "_high", "_low", "_sum_before", scan.SLICE]


def rolling_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str = "temperature",
                time: str = "timestamp", out_value: str = "sum_value", out_time: str = "first_time") -> DataFrame:
    """Running sum of ``value`` per key and the key's first ``time``.

    Values are added in order within a slice, and slices in their order; NaN,
    infinities and overflow stay in the sum as in IEEE arithmetic.
    """
    window = scan.in_slice(keys, order)
    local = _running_sum(df.withColumns({_POS: F.row_number().over(window), "_first": F.first(time).over(scan.so_far(window))}),
                         window, value)
    out = scan.with_neighbours(local, keys, {**_sum_summary(), "_begin": F.min_by("_first", _POS)}, lambda sums, slices: (
        _hand_on_sum(sums, slices).withColumn("_first_before", F.first("_begin").over(scan.before(slices)))))
    return out.withColumns({out_value: _total(), out_time: F.coalesce("_first_before", "_first")}).drop(
        "_first", "_first_before", *_SUM_COLUMNS)


def rolling_reduce(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str = "temperature",
                   time: str = "timestamp", step: int = 5, out_value: str = "reduced_value",
                   out_time: str = "reduced_time") -> DataFrame:
    """Fold each row into the key's previous result.

    ``R1 = r1``; ``Rk = (min(R(k-1).time, rk.time) + step, R(k-1).value + rk.value)``.
    The time uses the closed form above.  Within a slice its terms are worked out as
    if the key began there; a later slice lacks the ``max(i, 2)`` of the key's first
    row and shifts by ``step`` for each row before it.
    """
    window = scan.in_slice(keys, order)
    # The unrolled terms can leave the bigint range where the result doesn't.
    exact = F.col(time).cast("decimal(38,0)")
    local = _running_sum(df.withColumn(_POS, F.row_number().over(window)), window, value).withColumns({
        "_least": F.min(exact - step * F.col(_POS)).over(scan.so_far(window)),
        "_least_first": F.min(exact - step * F.greatest(F.col(_POS), F.lit(2))).over(scan.so_far(window))})

    def hand_on(sums: DataFrame, slices) -> DataFrame:
        before = scan.before(slices)
        counted = _hand_on_sum(sums, slices).withColumn("_n_before", F.sum("_n").over(before))
        term = F.when(F.col("_n_before").isNull(), F.col("_first_term")).otherwise(F.col("_term") - step * F.col("_n_before"))
        return counted.withColumn("_own", term).withColumn("_least_before", F.min("_own").over(before)).drop("_own")

    out = scan.with_neighbours(local, keys, {**_sum_summary(), "_n": F.count("*"), "_term": F.min("_least"),
                                          "_first_term": F.min("_least_first")}, hand_on)
    begins, shift = F.col("_n_before").isNull(), F.coalesce("_n_before", F.lit(0))
    least = F.when(begins, F.col("_least_first")).otherwise(F.least(F.col("_least") - step * shift, F.col("_least_before")))
    reduced = step * (shift + F.col(_POS) + 1) + least
    return out.withColumns({out_time: reduced.cast("bigint"), out_value: _total()}).drop(
        "_least", "_least_first", "_n_before", "_least_before", *_SUM_COLUMNS)


def _last(values: Column, n: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), F.lit(n))


def _min_or_nan(values: Column) -> Column:
    return F.when(F.exists(values, F.isnan), F.lit(NAN)).otherwise(F.array_min(values))


def _handed_list(name: str, values: Column, n: int, pick: Callable[[Column, Column], Column]) -> tuple[dict[str, Column], Column]:
    """Summary of a slice that picks one row's list of up to ``n`` values, and the list made of it.

    The values are summed up one by one: Spark sorts all rows of an input split to aggregate lists.
    """
    parts = {f"{name}{i}": pick(F.get(values, F.lit(i)), F.col(_POS)) for i in range(n)}
    return parts, F.filter(F.array(*parts), F.isnotnull)


def count_sliding_min(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str = "temperature",
                      size: int = 3, out_value: str = "min_temperature") -> DataFrame:
    """Minimum of each row's value and the ``size - 1`` rows of its key
    just before it (fewer at the start of a key); NaN if any is NaN."""
    window = scan.in_slice(keys, order)
    local = df.withColumns({_POS: F.row_number().over(window),
                            "_last": F.collect_list(value).over(window.rowsBetween(1 - size, 0))})

    summary, tail = _handed_list("_tail", F.col("_last"), size, F.max_by)

    def hand_on(sums: DataFrame, slices) -> DataFrame:
        # A slice may hold fewer than size - 1 of the key's rows, so look back over several.
        none = F.array().cast("array<double>")
        earlier = F.concat(*[F.coalesce(F.lag(tail, back).over(slices), none) for back in range(size - 1, 0, -1)], none)
        return sums.withColumn("_earlier", earlier)

    out = scan.with_neighbours(local, keys, summary, hand_on)
    joined = F.concat(F.coalesce("_earlier", F.array().cast("array<double>")), F.col("_last"))
    # The slice's own rows are all in _last, up to ``size`` of them.
    wanted = F.when(F.col(_POS) >= size, F.col("_last")).otherwise(
        _last(joined, size))
    return out.withColumn(out_value, _min_or_nan(wanted)).drop(_POS, "_last", "_earlier", scan.SLICE)


def values_around(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, reach: int, out: str,
                  where: Column | None = None) -> DataFrame:
    """Add the values of each row and up to ``reach`` rows of its key on either side.

    ``where`` keeps only rows that meet a condition on these values.  A row with all its
    neighbours in its own slice is tested before it is staged.  The key's first and last
    rows of a slice are staged in any case: other slices need them, and may complete them.
    """
    window, none = scan.in_slice(keys, order), F.array().cast("array<double>")
    local = df.withColumns({
        _POS: F.row_number().over(window), "_before": F.collect_list(value).over(window.rowsBetween(-reach, -1)),
        "_after": F.collect_list(value).over(window.rowsBetween(0, reach))})
    if where is not None:
        incomplete = (F.size("_before") < reach) | (F.size("_after") <= reach)
        local = local.withColumn(out, F.concat("_before", "_after")).where(incomplete | where).drop(out)
    heads, head = _handed_list("_head", F.col("_after"), reach, F.min_by)
    tails, tail = _handed_list("_tail", _last(F.concat("_before", F.slice("_after", 1, 1)), reach), reach, F.max_by)

    def hand_on(sums: DataFrame, slices) -> DataFrame:
        # A slice may hold fewer than ``reach`` of the key's rows, so look over several.
        beside = lambda move, values: [F.coalesce(move(values, i).over(slices), none) for i in range(1, reach + 1)]
        return sums.withColumns({"_earlier": F.concat(*beside(F.lag, tail)[::-1]), "_later": F.concat(*beside(F.lead, head))})

    joined = scan.with_neighbours(local, keys, {**heads, **tails}, hand_on)
    before, after = F.concat(F.coalesce("_earlier", none), "_before"), F.concat("_after", F.coalesce("_later", none))
    around = joined.withColumn(out, F.concat(_last(before, reach), F.slice(after, 1, reach + 1)))
    return (around if where is None else around.where(where)).drop(_POS, "_before", "_after", "_earlier", "_later", scan.SLICE)


def count_tumbling_min(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str = "temperature",
                       size: int = 3, out_value: str = "min_temperature", parts: int | None = None) -> DataFrame:
    """Minimum over consecutive groups of ``size`` rows per key.

    Output: ``keys, window_no, min`` for complete groups only (window_no 0
    is the first group); a trailing group with fewer rows emits nothing.
    The groups are re-aggregated on ``(key, window_no)``, which spreads a
    hot key over many tasks, or over ``parts`` if given.
    """
    numbered = positions(df.select(*keys, scan.SLICE, *[c for c in order if c != value], value), keys, order)
    numbered = numbered.withColumn("window_no", F.floor((F.col(IDX) - 1) / size).cast("bigint"))
    return (scan.dealt(numbered, parts, *keys, "window_no").groupBy(*keys, "window_no")
            .agg(F.count("*").alias("_n"), nan_min(F.col(value)).alias(out_value))
            .where(F.col("_n") == size).drop("_n"))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   out_value: str = "previous") -> DataFrame:
    """Add the value of the key's previous row (null for its first row)."""
    window = scan.in_slice(keys, order)
    local = df.withColumns({_POS: F.row_number().over(window), "_lag": F.lag(value).over(window)})
    out = scan.with_neighbours(local, keys, {"_last": F.max_by(value, _POS)}, lambda sums, slices: sums.withColumn(
        "_handed", F.lag("_last").over(slices)))
    return out.withColumn(out_value, F.when(F.col(_POS) == 1, F.col("_handed")).otherwise(F.col("_lag"))).drop(
        _POS, "_lag", "_handed", scan.SLICE)


def greatest_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add the greatest ``value`` among the key's earlier rows (null for its first row)."""
    local = df.withColumn("_greatest", F.max(value).over(scan.before(scan.in_slice(keys, order))))
    joined = scan.with_neighbours(local, keys, {"_top": F.max(value)}, lambda sums, slices: sums.withColumn(
        "_handed", F.max("_top").over(scan.before(slices))))
    return joined.withColumn(out, F.greatest("_greatest", "_handed")).drop("_greatest", "_handed", scan.SLICE)


def late_flags(df: DataFrame, keys: Sequence[str], order: Sequence[str], time: str = "timestamp", delay: int = 1,
               out: str = "late") -> DataFrame:
    """Flag rows whose time is below ``M - delay``, where ``M`` is the
    greatest time among the key's earlier rows; a key's first row is never
    late."""
    late = F.col(time) < F.try_subtract(F.col("_seen"), F.lit(delay))
    return greatest_before(df, keys, order, time, "_seen").withColumn(out, F.coalesce(late, F.lit(False))).drop("_seen")
