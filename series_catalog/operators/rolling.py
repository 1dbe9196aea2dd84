"""Trailing-frame analytics over keyed series.

A *series* is the set of rows sharing the key columns (NULL is a key value of its
own).  Rows of a series are taken in a total order, normally ``period`` (NULLs
first) and then a unique row id.

Row frames
    :func:`trailing_rows` adds aggregates over "the row and the ``n`` rows before
    it".  The plain plan is one window partitioned by the keys: one hash exchange,
    then a sort and a sliding frame per task.  That plan puts a whole series into
    one task, so a series holding a large share of all rows would make one task
    as large as that series.  Series with more rows than one task should sort are
    *hot*; they are found first (one aggregate; there are at most
    ``rows / min_rows`` of them, a size-checked broadcast) and computed differently:

    1. hot rows are range-partitioned by series and full order into even segments
       of about ``segment_rows`` rows, and frozen with their segment's number;
       NULL periods, busy days and text tie-breakers are cut like anything else;
    2. every segment computes its frames locally; all rows past the first ``n``
       of a segment are already exact;
    3. the last ``n`` rows of each segment (its *tail*) are the only context later
       segments need.  Each tail row is copied to the segments that start within
       the next ``n`` tail rows (its *halo* targets);
    4. the first ``n`` rows of each segment are recomputed together with their
       halo, which makes them exact as well.

    Steps 3-4 touch at most ``n`` rows per segment, so the extra work stays small
    and no task ever holds more than a segment plus its halo.

Calendar frames
    :func:`trailing_range` sums over a span of the period value instead of a count
    of rows.  Rows are pre-aggregated per (series, period) with map-side partial
    aggregation, the frame runs over those per-period totals (bounded by the
    calendar, not by the data volume), and the totals are joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from series_catalog.session import freeze

FrameAggs = Mapping[str, tuple[Column, int]]


@dataclass(frozen=True)
class HotSeriesPolicy:
    """When a series is split across tasks instead of being framed in one.

    A series is hot when it holds at least ``min_rows`` rows -- more than one task
    should sort.  There are at most ``total_rows / min_rows`` hot series; their
    keys are materialised in the checkpoint folder and broadcast when that list
    stays under ``broadcast_keys`` entries, otherwise joined without a hint (AQE
    then splits the skewed join partitions).  ``segment_rows`` is the average size
    of one segment of the hot series.
    """

    min_rows: int = 2_000_000
    segment_rows: int = 1 << 20
    broadcast_keys: int = 2_000_000


DEFAULT_POLICY = HotSeriesPolicy()

_HOT = "_hot_series"
_SEGMENT = "_segment"


def find_hot_series(
    df: DataFrame, keys: Sequence[str], policy: HotSeriesPolicy = DEFAULT_POLICY
) -> DataFrame | None:
    """Keys of the series with at least ``policy.min_rows`` rows, or None.

    A row count first (one scan, no shuffle) skips the search for inputs smaller
    than one hot series.  Otherwise one aggregate with map-side partial counts
    finds the keys, frozen in the checkpoint folder so they are computed once.
    """
    if df.count() < policy.min_rows:
        return None
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = freeze(counts.where(F.col("_n") >= policy.min_rows).select(*keys))
    n_hot = hot.count()
    if n_hot == 0:
        return None
    return F.broadcast(hot) if n_hot <= policy.broadcast_keys else hot


def mark_hot(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """``df`` with a boolean ``_hot_series`` column (NULL-safe key match)."""
    flagged = hot.select(*[F.col(k).alias(f"_h_{k}") for k in keys]).withColumn(_HOT, F.lit(True))
    cond = [F.col(k).eqNullSafe(F.col(f"_h_{k}")) for k in keys]
    joined = df.join(flagged, cond, "left")
    return joined.select(*df.columns, F.coalesce(F.col(_HOT), F.lit(False)).alias(_HOT))


def _with_frames(df: DataFrame, partition: Sequence[str], order: Sequence[str], aggs: FrameAggs) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumns({name: agg.over(w.rowsBetween(-p, 0)) for name, (agg, p) in aggs.items()})


def in_segments(df: DataFrame, keys: Sequence[str], order: Sequence[str], policy: HotSeriesPolicy) -> DataFrame:
    """``df`` with ``_segment``, which numbers even shares of its rows in the order of
    ``keys`` and ``order``.  Frozen, so that all later steps see the same cuts.
    """
    segments = max(1, -(-df.count() // policy.segment_rows))
    ranged = df.repartitionByRange(segments, *[F.col(c).asc_nulls_first() for c in [*keys, *order]])
    return freeze(ranged.withColumn(_SEGMENT, F.spark_partition_id()))


def _split_frames(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: FrameAggs, policy: HotSeriesPolicy
) -> DataFrame:
    """Frames of hot series computed per segment plus a halo (see module notes)."""
    base = list(df.columns)
    reach = max(p for _, p in aggs.values())
    part = [*keys, _SEGMENT]

    w_seg = Window.partitionBy(*part).orderBy(*order)
    x = (
        in_segments(df, keys, order, policy)
        .withColumn("_pos", F.row_number().over(w_seg))
        .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    )

    local = _with_frames(x, part, order, aggs)
    body = local.where(F.col("_pos") > reach).select(*base, *aggs)

    w_tail = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1, reach)
    tails = x.where(F.col("_pos") > F.col("_cnt") - reach).withColumn("_next", F.collect_set(_SEGMENT).over(w_tail))
    halo = tails.select(
        *base,
        F.explode(F.array_remove("_next", F.col(_SEGMENT))).alias(_SEGMENT),
        F.lit(False).alias("_real"),
    )
    heads = x.where(F.col("_pos") <= reach).select(*base, _SEGMENT, F.lit(True).alias("_real"))
    fixed = _with_frames(halo.unionByName(heads), part, order, aggs).where("_real").select(*base, *aggs)
    return body.unionByName(fixed)


def trailing_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: FrameAggs,
    policy: HotSeriesPolicy | None = DEFAULT_POLICY,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add one column per ``aggs`` entry ``name -> (aggregate, n)``: the aggregate over
    the row and the up to ``n`` rows before it in its series.

    ``order`` lists column names, ascending with NULLs first; it should be a total
    order within a series (end it with a unique id), otherwise ties are broken
    arbitrarily.  ``policy=None`` disables hot-series splitting; ``hot`` passes
    the keys of the series to split.
    """
    keys, order = list(keys), list(order)
    if hot is None and policy is not None:
        hot = find_hot_series(df, keys, policy)
    if hot is None:
        return _with_frames(df, keys, order, aggs)
    marked = mark_hot(df, keys, hot)
    normal = _with_frames(marked.where(~F.col(_HOT)).drop(_HOT), keys, order, aggs)
    split = _split_frames(marked.where(F.col(_HOT)).drop(_HOT), keys, order, aggs, policy or DEFAULT_POLICY)
    return normal.unionByName(split)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def trailing_sum_sql(
    spark: SparkSession,
    view: str,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    preceding: int = 4,
    policy: HotSeriesPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """The trailing sum written as SQL text over a table or view ``view``.

    Returns the view's columns plus ``out``.  Without hot series it is one
    windowed SELECT; with them the same segment-and-halo plan as
    :func:`trailing_rows` is stated in SQL, the segmented hot rows and the others
    passed to ``spark.sql`` as DataFrame parameters.
    """
    src = spark.table(view)
    cols = ", ".join(_ident(c) for c in src.columns)
    k = ", ".join(_ident(c) for c in keys)
    o = ", ".join(_ident(c) for c in order)
    n = int(preceding)
    frame = f"ROWS BETWEEN {n} PRECEDING AND CURRENT ROW"
    hot = find_hot_series(src, keys, policy) if policy is not None else None
    if hot is None:
        return spark.sql(
            f"SELECT {cols}, SUM({_ident(value)}) OVER (PARTITION BY {k} ORDER BY {o} {frame}) AS {_ident(out)} "
            f"FROM {view}"
        )
    marked = mark_hot(src, keys, hot)
    segments = in_segments(marked.where(F.col(_HOT)).drop(_HOT), keys, order, policy)
    text = f"""
WITH seg AS (
  SELECT {cols}, _segment,
         row_number() OVER (PARTITION BY {k}, _segment ORDER BY {o}) AS _pos,
         count(1) OVER (PARTITION BY {k}, _segment) AS _cnt,
         SUM({_ident(value)}) OVER (PARTITION BY {k}, _segment ORDER BY {o} {frame}) AS {_ident(out)}
  FROM {{segments}}),
tails AS (
  SELECT {cols}, _segment AS _own,
         collect_set(_segment) OVER (PARTITION BY {k} ORDER BY {o}
                                     ROWS BETWEEN 1 FOLLOWING AND {n} FOLLOWING) AS _next
  FROM seg WHERE _pos > _cnt - {n}),
halo AS (
  SELECT {cols}, t AS _segment, false AS _real
  FROM tails LATERAL VIEW explode(array_remove(_next, _own)) x AS t),
heads AS (
  SELECT {cols}, _segment, true AS _real FROM seg WHERE _pos <= {n}),
fixed AS (
  SELECT {cols}, _real,
         SUM({_ident(value)}) OVER (PARTITION BY {k}, _segment ORDER BY {o} {frame}) AS {_ident(out)}
  FROM (SELECT * FROM halo UNION ALL SELECT * FROM heads))
SELECT {cols}, SUM({_ident(value)}) OVER (PARTITION BY {k} ORDER BY {o} {frame}) AS {_ident(out)}
FROM {{other}}
UNION ALL SELECT {cols}, {_ident(out)} FROM seg WHERE _pos > {n}
UNION ALL SELECT {cols}, {_ident(out)} FROM fixed WHERE _real
"""
    return spark.sql(text, segments=segments, other=marked.where(~F.col(_HOT)).drop(_HOT))


_AGGS = {"sum": F.sum, "avg": F.avg, "count": F.count}


def rolling_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    preceding: int = 4,
    agg: str = "sum",
    policy: HotSeriesPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """``agg`` ('sum', 'avg' or 'count') of ``value`` over the row and the
    ``preceding`` rows before it in its series.  NULL values hold a row slot but
    are skipped by the aggregate; a frame without values gives NULL (0 for count).
    """
    return trailing_rows(df, keys, order, {out: (_AGGS[agg](value), preceding)}, policy)


def trailing_range(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: str,
    out: str,
    preceding: int = 4,
) -> DataFrame:
    """Sum of ``value`` over the rows of the series whose integer ``position`` lies in
    ``[p - preceding, p]``; tied positions share one total.  Rows with a NULL
    position see exactly the NULL-position rows of their series.
    """
    keys = list(keys)
    pos = "_range_pos"
    x = df.withColumn(pos, position)
    totals = x.groupBy(*keys, pos).agg(F.sum(value).alias("_pos_sum"))
    w = Window.partitionBy(*keys).orderBy(pos).rangeBetween(-preceding, 0)
    totals = totals.withColumn(out, F.sum("_pos_sum").over(w)).drop("_pos_sum")
    r, t = x.alias("r"), totals.alias("t")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"t.{k}")) for k in [*keys, pos]]
    return r.join(t, cond, "inner").select(*[F.col(f"r.{c}") for c in df.columns], F.col(f"t.{out}"))


def rolling_period_totals(
    df: DataFrame, keys: Sequence[str], period: str, value: str, preceding: int = 4
) -> DataFrame:
    """Totals per (series, period), then a row frame over those period groups.

    Columns: keys, period, n_rows, period_amt, rolling_amt.  The frame runs over
    aggregated groups, whose number per series is bounded by the calendar.
    """
    g = df.groupBy(*keys, period).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias("period_amt")
    )
    w = Window.partitionBy(*keys).orderBy(period).rowsBetween(-preceding, 0)
    return g.withColumn("rolling_amt", F.sum("period_amt").over(w))


def latest_trailing(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    preceding: int = 4,
    policy: HotSeriesPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """The trailing sum at each series' last row, without framing every row.

    Only the last ``preceding + 1`` rows of a series matter.  Per-(series, period)
    counts (partial aggregation; at most one row per period) give the latest
    period from which at least that many rows remain; only rows from there on are
    framed.  ``order[0]`` is a date.  Returns keys, ``order`` columns of the last
    row, ``out`` and ``n_rows``.
    """
    keys, order = list(keys), list(order)
    need = preceding + 1
    pkey = F.coalesce(F.unix_date(order[0]), F.lit(-(1 << 31)))
    counts = df.groupBy(*keys, pkey.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    latest_first = Window.partitionBy(*keys).orderBy(F.col("_p").desc()).rowsBetween(Window.unboundedPreceding, 0)
    floors = (
        counts.withColumn("_cum", F.sum("_c").over(latest_first))
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("_cum") >= need, F.col("_p"))).alias("_floor"),
            F.sum("_c").alias("n_rows"),
        )
    )
    f = floors.select(*[F.col(k).alias(f"_f_{k}") for k in keys], "_floor", "n_rows")
    cond = [F.col(k).eqNullSafe(F.col(f"_f_{k}")) for k in keys]
    recent = df.join(f, cond, "inner").where(pkey >= F.coalesce(F.col("_floor"), F.lit(-(1 << 31))))
    framed = trailing_rows(recent.select(*df.columns, "n_rows"), keys, order, {out: (F.sum(value), preceding)}, policy)
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(out), F.col("n_rows"))).alias("_last")
    g = framed.groupBy(*keys).agg(last)
    return g.select(*keys, *[F.col("_last")[c].alias(c) for c in (*order, out, "n_rows")])


def series_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """All rows in one global order: keys, then ``order``; NULLs first.

    A global sort range-partitions on the full key, so even a hot series is
    spread over many tasks.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in [*keys, *order]])


def series_head(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in series order (a top-k, not a full sort)."""
    return series_ordered(df, keys, order).limit(n)
