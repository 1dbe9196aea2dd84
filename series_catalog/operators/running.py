"""Values carried along a series from its first row on: running sums and last known values.

An unbounded window holds a whole series in one task.  Hot series (see
:mod:`series_catalog.operators.rolling`) are scanned in two passes instead:

1. their rows are cut into even segments in series order, and every segment computes its own running values;
2. each segment's final value is combined with those of the segments before it.  That leaves one small row
   for each segment, whose result is joined back and added to the segment's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_catalog.operators.rolling import _HOT, _SEGMENT, DEFAULT_POLICY, HotSeriesPolicy, find_hot_series, in_segments, mark_hot


class Running(NamedTuple):
    """The running ``kind`` ('sum', or 'last' for the last non-NULL value) of ``value``, begun anew for each value of ``within``."""

    kind: str
    value: Column
    within: Sequence[str] = ()

    def over(self, frame) -> Column:
        return F.sum(self.value).over(frame) if self.kind == "sum" else F.last(self.value, ignorenulls=True).over(frame)


def running_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, Running], policy: HotSeriesPolicy = DEFAULT_POLICY
) -> DataFrame:
    """``df`` with one column for each of ``values``, over the row and all rows before it in its series.

    ``order`` is ascending with NULLs first and should end with a unique column.  A value is NULL until the first
    non-NULL one occurs.
    """
    hot = find_hot_series(df, keys, policy)
    if hot is None:
        return _in_one_pass(df, keys, order, values)
    marked = mark_hot(df, keys, hot)
    rest = _in_one_pass(marked.where(~F.col(_HOT)).drop(_HOT), keys, order, values)
    return rest.unionByName(_by_segment(in_segments(marked.where(_HOT).drop(_HOT), keys, order, policy), keys, order, values))


def _in_one_pass(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, Running]) -> DataFrame:
    def frame(running: Running):
        return Window.partitionBy(*keys, *running.within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)

    return df.withColumns({name: running.over(frame(running)) for name, running in values.items()})


def _by_segment(segments: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, Running]) -> DataFrame:
    out = _in_one_pass(segments, [*keys, _SEGMENT], order, values)
    for name, running in values.items():
        part = [*keys, *running.within]
        if running.kind == "sum":
            final = F.sum(running.value)
        else:
            final = F.max_by(running.value, F.when(running.value.isNotNull(), F.struct(*order)))
        finals = segments.groupBy(*part, _SEGMENT).agg(final.alias("_final"))
        before = Window.partitionBy(*part).orderBy(_SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
        carried = Running(running.kind, F.col("_final")).over(before)
        offsets = finals.select(*[F.col(c).alias(f"_o_{c}") for c in [*part, _SEGMENT]], carried.alias("_carried"))
        offsets = offsets.where("_carried IS NOT NULL")
        same = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in [*part, _SEGMENT]]
        both = F.col(name) + F.col("_carried") if running.kind == "sum" else F.col(name)
        joined = out.join(offsets, same, "left")
        out = joined.select(*[F.coalesce(both, name, "_carried").alias(name) if c == name else F.col(c) for c in out.columns])
    return out.drop(_SEGMENT)
