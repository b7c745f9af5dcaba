"""Exact and approximate quantiles that scale past one task's memory.

``percentile`` (exact) buffers every value of a group in one aggregation
buffer, and a whole-table window moves every row to one partition. Neither
survives a table of billions of scores. The exact path here is a distributed
selection by histogram refinement:

1. One aggregate gives, per group, the count, minimum and maximum of the
   non-null values, and KLL sketch quantiles a little below and above every
   wanted level. The wanted order statistics follow from the
   count: quantile p sits at position p * (n - 1), interpolated linearly
   between ranks floor and floor + 1. The sketch's rank error is small, so the two
   sketch values nearly always bracket the wanted ranks in a window that
   holds a small share of the values.
2. The next pass counts the values between the bracket windows (so the
   values below each window are known) and fetches or bins the values inside
   them. A bracket that misses its rank falls back to the whole range of the
   group, so the result is exact whatever the sketch returned.
3. Each further pass scans the values once and counts the values of every
   open window in equal-width bins
   (partial aggregation, so each task ships at most ``bins`` rows per
   window). The bin that holds a wanted rank becomes a new window, bounded
   by the bin's actual minimum and maximum, so a window shrinks on every
   pass; ranks that fall in one bin share its window, and the windows of a
   group never overlap, so each row meets at most one.
4. Once a range holds few values, one pass fetches its distinct values with
   their counts and the rank is read off exactly. A range whose minimum equals
   its maximum is resolved at once, so heavy ties cost nothing.

Only histograms of bounded size reach the driver; no group is gathered in one
task. The driver keeps one small state record per group and rank, so this suits
groups that the caller names (scorecards, columns). For groups that come from
the data, ``quantiles_by_group`` keeps everything in DataFrames.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.operators.running import with_earlier

DEFAULT_BINS = 1024
DEFAULT_FETCH_LIMIT = 4096
DEFAULT_ACCURACY = 10000
# Bracket half-width, to be multiplied by accuracy ** -0.9. In 99 of 100 sketches
# the rank error is below 2.3 times that.
BRACKET_WIDTH = 5.0


@dataclass
class _Segment:
    """A value range of one group. A ``window`` holds wanted ranks; a
    ``gap`` lies between the bracket windows of a group and is only counted,
    so that the values below each window are known. ``below`` and ``cnt``
    are None until a pass has counted the segment; ``est`` bounds ``cnt``
    meanwhile."""
    wid: int
    group: tuple
    lo: float
    hi: float
    lo_open: bool
    hi_open: bool
    kind: str
    ranks: list
    below: int | None = None
    cnt: int | None = None
    est: int | None = None

    def mode(self, fetch_limit: int) -> int:
        """0: count only, 1: fetch distinct values, 2: equal-width bins."""
        if self.kind == "gap":
            return 0
        size = self.cnt if self.cnt is not None else self.est
        return 1 if size <= fetch_limit or self.lo == self.hi else 2


def _positions(n: int, p: float, whole: bool = False) -> tuple[int, float]:
    if whole:
        return max(math.ceil(Fraction(str(p)) * n) - 1, 0), 0.0
    pos = p * (n - 1)
    r0 = int(math.floor(pos))
    return r0, pos - r0


def _bracket_segments(g: tuple, n: int, lo: float, hi: float, wanted: dict[float, list[int]],
                      approx: dict[float, float], delta: float, accuracy: int, first_id: int) -> list[_Segment]:
    """Bracket windows around the wanted ranks of a group, from sketch
    quantiles at p - delta and p + delta, merged where they overlap, plus
    the gaps that cover the rest of [lo, hi] so that every value of the group
    lies in exactly one segment."""
    spans = []
    for p, ranks in wanted.items():
        a, b = approx[max(0.0, p - delta)], approx[min(1.0, p + delta)]
        spans.append([min(a, b), max(a, b), list(ranks)])
    spans.sort(key=lambda x: x[0])
    merged: list[list] = []
    for sp in spans:
        if merged and sp[0] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], sp[1])
            merged[-1][2].extend(sp[2])
        else:
            merged.append(sp)
    est = int(math.ceil((2 * delta + 4.0 / accuracy) * n)) + 2
    segs: list[_Segment] = []
    prev_hi, prev_open = lo, False
    for wlo, whi, ranks in merged:
        segs.append(_Segment(0, g, prev_hi, wlo, prev_open, True, "gap", []))
        segs.append(_Segment(0, g, wlo, whi, False, False, "window", sorted(set(ranks)), est=est))
        prev_hi, prev_open = whi, True
    segs.append(_Segment(0, g, prev_hi, hi, prev_open, False, "gap", []))
    for i, sg in enumerate(segs):
        sg.wid = first_id + i
    return segs


def same_group(rows: DataFrame, table: DataFrame, keys: list[str]) -> list[Column]:
    """Join condition for sending a small table to the rows of its groups, where
    NULL keys match each other.

    The groups are looked up by one number, their hash, which costs a fraction of
    a lookup by text or by several columns. The comparisons part groups with equal
    hashes; written as an equality they would become part of the lookup.
    """
    found = [F.xxhash64(*[rows[k] for k in keys]) == F.xxhash64(*[table[k] for k in keys])]
    return found + [((rows[k] >= table[k]) & (rows[k] <= table[k])) | (rows[k].isNull() & table[k].isNull()) for k in keys]


def exact_quantiles(df: DataFrame, value: str | Column, probs: list[float],
                    by: list[str] | None = None, bins: int = DEFAULT_BINS,
                    fetch_limit: int = DEFAULT_FETCH_LIMIT,
                    accuracy: int = DEFAULT_ACCURACY, whole: bool = False) -> dict[tuple, list[float | None]]:
    """Exact interpolated quantiles of ``value`` per group.

    Quantile p is the value at position p * (n - 1) of the ascending non-null
    values, interpolated linearly between its two neighbouring ranks. NULL and
    NaN values are ignored; a group without values is absent from the result.
    With ``whole`` nothing is interpolated: quantile p is the smallest value with
    at least p * n values at or below it.
    Returns ``{group_tuple: [q for p in probs]}`` (the key is ``()`` when
    ``by`` is empty).
    """
    by = list(by or [])
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*[F.col(b) for b in by], v.cast("double").alias("_v"))
    base = base.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    if not by:
        base = base.withColumn("_g", F.lit(0))
    keys = by or ["_g"]
    key_fields = [f for f in base.schema.fields if f.name in keys]

    delta = BRACKET_WIDTH * accuracy ** -0.9
    levels = sorted({min(1.0, max(0.0, x)) for p in probs for x in (p - delta, p + delta)})
    size = min(max(accuracy, 8), 65535)  # the sizes that the sketch can have
    stats = base.groupBy(*keys).agg(F.count("_v").alias("_n"), F.min("_v").alias("_lo"),
                                    F.max("_v").alias("_hi"),
                                    F.kll_sketch_agg_double("_v", F.lit(size)).alias("_sketch"))
    stats = stats.withColumn("_approx", F.kll_sketch_get_quantile_double("_sketch", F.array(*map(F.lit, levels)))).drop("_sketch").collect()

    values: dict[tuple, float] = {}
    plan: dict[tuple, list[tuple[int, float]]] = {}
    ranges: dict[tuple, tuple[int, float, float]] = {}
    segments: list[_Segment] = []
    for row in stats:
        g = tuple(row[k] for k in keys)
        n, lo, hi = row["_n"], row["_lo"], row["_hi"]
        ranges[g] = (n, lo, hi)
        plan[g] = []
        wanted: dict[float, list[int]] = {}
        for p in probs:
            r0, frac = _positions(n, p, whole)
            plan[g].append((r0, frac))
            for r in [r0] + ([r0 + 1] if frac > 0 and r0 + 1 < n else []):
                if r == 0 or lo == hi:
                    values[(g, r)] = lo
                elif r == n - 1:
                    values[(g, r)] = hi
                else:
                    wanted.setdefault(p, []).append(r)
        if wanted:
            approx = dict(zip(levels, row["_approx"]))
            segments.extend(_bracket_segments(g, n, lo, hi, wanted, approx, delta, accuracy, len(segments)))

    while segments:
        segments = _refine(base, keys, key_fields, segments, values, ranges, bins, fetch_limit)

    out: dict[tuple, list[float | None]] = {}
    for g, items in plan.items():
        qs = []
        for r0, frac in items:
            v0 = values[(g, r0)]
            if frac > 0 and (g, r0 + 1) in values:
                v1 = values[(g, r0 + 1)]
                qs.append(v0 + (v1 - v0) * frac)
            else:
                qs.append(v0)
        out[g if by else ()] = qs
    return out


def _refine(base: DataFrame, keys: list[str], key_fields: list[T.StructField], segments: list[_Segment],
            values: dict, ranges: dict, bins: int, fetch_limit: int) -> list[_Segment]:
    """One pass over the values. Gaps are counted; a window either fetches
    its distinct values with counts (small windows) or counts them in
    equal-width bins. The segments of a group are disjoint, so a row meets
    at most one of them; the join is a broadcast hash join on the group with
    a range condition. Returns the narrower windows still to resolve."""
    spark = base.sparkSession
    modes = {sg.wid: sg.mode(fetch_limit) for sg in segments}  # by the estimates, before the pass counts anything
    state_schema = T.StructType(list(key_fields) + [
        T.StructField("_wid", T.IntegerType()), T.StructField("_wlo", T.DoubleType()),
        T.StructField("_whi", T.DoubleType()), T.StructField("_lo_open", T.BooleanType()),
        T.StructField("_hi_open", T.BooleanType()), T.StructField("_mode", T.IntegerType())])
    state = spark.createDataFrame(
        [list(sg.group) + [sg.wid, float(sg.lo), float(sg.hi), sg.lo_open, sg.hi_open, modes[sg.wid]]
         for sg in segments], state_schema)
    vv = F.col("_v")
    above_lo = F.when(state["_lo_open"], vv > state["_wlo"]).otherwise(vv >= state["_wlo"])
    below_hi = F.when(state["_hi_open"], vv < state["_whi"]).otherwise(vv <= state["_whi"])
    cond = [above_lo, below_hi] + same_group(base, state, keys)
    joined = base.join(F.broadcast(state), cond, "inner").select(vv, "_wid", "_wlo", "_whi", "_mode")
    lo, hi, mode = F.col("_wlo"), F.col("_whi"), F.col("_mode")
    # Halving both ends keeps the width finite for values near the double range.
    scaled = (vv / 2 - lo / 2) / (hi / 2 - lo / 2) * F.lit(float(bins))
    bin_idx = F.least(F.greatest(F.floor(scaled), F.lit(0)), F.lit(bins - 1))
    cells = (joined.select("_wid",
                           F.when(mode == 2, bin_idx).when(mode == 1, F.lit(-1)).otherwise(F.lit(-2))
                           .cast("long").alias("bin"),
                           F.when(mode == 1, vv).alias("val"), vv)
             .groupBy("_wid", "bin", "val")
             .agg(F.count("*").alias("n"), F.min("_v").alias("mn"), F.max("_v").alias("mx"))
             .collect())

    by_wid: dict[int, list] = {}
    for c in cells:
        by_wid.setdefault(c["_wid"], []).append(c)
    per_group: dict[tuple, list[_Segment]] = {}
    for sg in segments:
        got = by_wid.get(sg.wid, [])
        counted = sum(c["n"] for c in got)
        if sg.cnt is not None and counted != sg.cnt:
            raise RuntimeError("quantile refinement lost values; the input changed between passes")
        sg.cnt = counted
        per_group.setdefault(sg.group, []).append(sg)
    for g, segs in per_group.items():
        if segs[0].below is None:  # a bracket pass: the segments tile the group in order
            run = 0
            for sg in segs:
                sg.below = run
                run += sg.cnt
            if run != ranges[g][0]:
                raise RuntimeError("quantile refinement lost values; the input changed between passes")

    narrower: list[_Segment] = []
    missed: dict[tuple, list[int]] = {}
    next_id = 0
    for sg in segments:
        if sg.kind == "gap":
            continue
        m = modes[sg.wid]
        got = sorted(by_wid.get(sg.wid, []), key=lambda c: (c["val"] if m == 1 else c["bin"]))
        new: dict[int, _Segment] = {}
        for r in sg.ranks:
            rel = r - sg.below
            if not 0 <= rel < sg.cnt:
                missed.setdefault(sg.group, []).append(r)
                continue
            cum = 0
            for i, c in enumerate(got):
                if cum <= rel < cum + c["n"]:
                    if m == 1 or c["mn"] == c["mx"]:
                        values[(sg.group, r)] = c["val"] if m == 1 else c["mn"]
                    elif i in new:
                        new[i].ranks.append(r)
                    else:
                        new[i] = _Segment(next_id, sg.group, c["mn"], c["mx"], False, False, "window", [r],
                                          below=sg.below + cum, cnt=c["n"])
                        next_id += 1
                    break
                cum += c["n"]
        narrower.extend(new.values())
    # A bracket that missed its rank (possible on tiny inputs, where the
    # sketch's rank error is a large share of the rows): search the whole
    # range of the group instead.
    for g, ranks in missed.items():
        n, lo, hi = ranges[g]
        narrower.append(_Segment(next_id, g, lo, hi, False, False, "window", sorted(ranks), below=0, cnt=n))
        next_id += 1
    return narrower


def quantiles_by_group(df: DataFrame, value: str, group: str, levels: dict[str, float]) -> DataFrame:
    """One row per group with its exact interpolated quantiles, for any number
    of groups: ``levels`` maps each new column to its level.

    NULL and NaN values are ignored, and a group without values is absent.
    Rows are reduced to one per distinct value, and running counts tell which
    value holds a wanted rank. Only those few rows meet in the last step.
    """
    values = (df.select(F.col(group), F.col(value).cast("double").alias("_v")).where("_v is not null and not isnan(_v)")
              .groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_n")))
    steps = with_earlier(values, group, "_v", ["_n"])
    sizes = steps.groupBy(F.col(group).alias("_group")).agg(F.sum("_n").alias("_size"))
    ranked = steps.join(sizes, F.col(group).eqNullSafe(F.col("_group")))

    def at(rank: Column) -> Column:
        return (rank >= F.col("earlier__n")) & (rank < F.col("earlier__n") + F.col("_n"))

    last = F.col("_size") - 1
    place = {name: F.lit(float(p)) * last for name, p in levels.items()}
    low = {name: F.floor(x) for name, x in place.items()}
    high = {name: F.least(x + 1, last) for name, x in low.items()}
    wanted = F.lit(False)
    for name in levels:
        wanted = wanted | at(low[name]) | at(high[name])
    found = ranked.where(wanted).groupBy(group).agg(
        *[F.max(F.when(at(low[n]), F.col("_v"))).alias(f"_low_{n}") for n in levels],
        *[F.max(F.when(at(high[n]), F.col("_v"))).alias(f"_high_{n}") for n in levels],
        *[F.max(place[n] - low[n]).alias(f"_part_{n}") for n in levels])
    return found.select(group, *[(F.col(f"_low_{n}") + (F.col(f"_high_{n}") - F.col(f"_low_{n}")) * F.col(f"_part_{n}")).alias(n)
                                 for n in levels])


def global_quantiles(df: DataFrame, value: str | Column, probs: list[float], **kw) -> list[float | None]:
    """Exact quantiles over the whole table; NULLs when it has no values."""
    res = exact_quantiles(df, value, probs, **kw)
    return res.get((), [None] * len(probs))


def approx_quantiles(df: DataFrame, value: str | Column, probs: list[float],
                     accuracy: int = 10000) -> Column:
    """Greenwald-Khanna sketch quantiles (one pass, bounded memory).

    The rank error is at most n / accuracy and every result is an actual value
    of the column.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile_approx(v, list(probs), accuracy)
