"""Ordered-series building blocks that never put a whole series in one task.

A window ``partitionBy("symbol")`` sends an instrument's entire history to a
single task; with one very active instrument that task becomes the job.  The
helpers here keep every ordered computation on bounded partitions:

* :func:`number_rows` numbers rows per key from per-day counts plus a prefix
  sum over days (a small table), then ``row_number`` inside each day.
* :func:`halo_windows` runs bounded row windows (lags, leads, rolling frames)
  on fixed-size row blocks, copying ``back``/``fwd`` neighbouring rows into
  each block so every frame of a block's own rows is complete.
* :func:`ewm_scan` evaluates linear recurrences ``y[t] = d*y[t-1] + u[t]``
  (exponential averages) as a blocked prefix scan: a running sum inside each
  block, and a carry per block taken from a one-row-per-block table.
* :func:`forward_fill`, :func:`asof_join` and :func:`running_max` work inside
  day buckets and carry one value per bucket from a one-row-per-bucket table.

Only the per-day and per-block tables are ordered per key, and they are
smaller than the data by three orders of magnitude.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import materialize

#: Rows per block for halo windows and recurrences.
BLOCK = 1024

ROW = "row_no"


def _cols(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    out: str = ROW,
    descending: bool = False,
    bucket_time: str | Column | None = None,
) -> DataFrame:
    """Add a 0-based row number per ``keys`` in ``order`` (ascending or descending).

    ``bucket_time`` (default: the first ordering column) is truncated to the UTC
    day; rows are counted per (keys, day), the counts are prefix-summed over
    days, and each row adds its position inside the day.  The ordering must be
    total within a key for the numbering to be deterministic.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    bt = order[0] if bucket_time is None else (F.col(bucket_time) if isinstance(bucket_time, str) else bucket_time)
    d = df.withColumn("_nday", F.date_trunc("day", bt))
    counts = d.groupBy(*keys, "_nday").agg(F.count(F.lit(1)).alias("_ncnt"))
    day_order = F.col("_nday").desc() if descending else F.col("_nday").asc()
    wd = Window.partitionBy(*keys).orderBy(day_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_nday", F.coalesce(F.sum("_ncnt").over(wd), F.lit(0)).alias("_noff"))
    d = d.join(offsets, [*keys, "_nday"], "inner")
    row_order = [o.desc() for o in order] if descending else [o.asc() for o in order]
    wr = Window.partitionBy(*keys, "_nday").orderBy(*row_order)
    return d.withColumn(out, (F.col("_noff") + F.row_number().over(wr) - 1).cast("bigint")).drop("_nday", "_noff")


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` up to each row, per ``keys`` in the order of a column whose values are distinct there.

    The rows are sorted across the cluster: each range of them sums up on its
    own and takes one number from the ranges before it.
    """
    ranges = materialize(df.repartitionByRange(*keys, order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*keys, "_part").agg(F.sum(value).alias("_total"))
    before = totals.select(*keys, "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumn("_within", F.sum(value).over(within)).join(before, [*keys, "_part"])
    return summed.select(*df.columns, (F.col("_within") + F.col("_before")).alias(out))


def halo_windows(
    df: DataFrame,
    keys: Sequence[str],
    build: Callable[[DataFrame, Window], DataFrame],
    back: int = 0,
    fwd: int = 0,
    row: str = ROW,
    keep_block: bool = True,
) -> DataFrame:
    """Apply row-window expressions on blocks of ``BLOCK`` consecutive rows.

    ``build(df, w)`` adds columns using ``w = Window.partitionBy(*keys, "_blk")
    .orderBy(row)``; frames may reach ``back`` rows behind and ``fwd`` rows
    ahead.  Rows near a block edge are copied into the neighbouring block so
    those frames are complete; only each row's home copy is returned.  The
    result stays partitioned by ``(*keys, "_blk")``.
    """
    if back >= BLOCK or fwd >= BLOCK:
        raise ValueError(f"halo of {back}/{fwd} rows exceeds the block of {BLOCK}")
    home = F.floor(F.col(row) / BLOCK)
    pos = F.col(row) - home * BLOCK
    empty = F.array().cast("array<bigint>")
    copies = F.concat(
        F.array(home),
        F.when(pos >= BLOCK - back, F.array(home + 1)).otherwise(empty) if back > 0 else empty,
        F.when(pos < fwd, F.array(home - 1)).otherwise(empty) if fwd > 0 else empty,
    )
    d = df.withColumn("_home", home.cast("bigint")).withColumn("_blk", F.explode(copies))
    w = Window.partitionBy(*keys, "_blk").orderBy(row)
    out = build(d, w).filter(F.col("_blk") == F.col("_home")).drop("_home")
    return out if keep_block else out.drop("_blk")


def full_frame(agg: Callable[[Column], Column], x: Column, w: Window, lo: int, hi: int) -> Column:
    """``agg(x)`` over rows ``lo..hi`` relative to the current row, NULL unless every row exists and ``x`` is non-NULL in all."""
    frame = w.rowsBetween(lo, hi)
    return F.when(F.count(x).over(frame) == (hi - lo + 1), agg(x).over(frame))


def _pow2_floor(x: float) -> int:
    return 1 << max(0, int(math.floor(math.log2(max(1.0, x)))))


def _carry(blocks: Column, decay: float) -> Column:
    """The recurrence over the last values of the blocks before, oldest first."""
    return F.aggregate(blocks, F.lit(0.0), lambda y, x: y * decay + x)


def ewm_scan(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[tuple[str, Column, float]],
    row: str = ROW,
) -> DataFrame:
    """Evaluate ``y[t] = (1 - alpha) * y[t-1] + u[t]`` (``y[-1] = 0``) per key.

    ``specs`` holds ``(out, u, alpha)``; ``u`` carries the seed on the seed row
    (and 0 before it), ``alpha * x`` after it.  Rows must be numbered 0..n-1
    per key.  With ``d = 1 - alpha`` the recurrence is a linear prefix scan:
    within a block of ``m`` rows ``local[j] = d^j * sum_{i<=j} u[i] * d^-i``, and
    ``y = local + d^(j+1) * carry`` where the carry is ``y`` at the end of the
    previous block.  ``m`` is chosen so ``d^-m`` stays finite; the carry goes back
    over all blocks that ``d^(m*k)`` does not round to 0, so two averages that
    fade together keep their ratio.
    Reuses an existing ``_blk`` column (and its partitioning) when present.
    """
    ds = [1.0 - a for _, _, a in specs]
    if any(not (0.0 <= d < 1.0) for d in ds):
        raise ValueError("alpha must be in (0, 1]")
    rates = [-math.log(d) if d > 0 else math.inf for d in ds]
    m = BLOCK
    for r in rates:
        if math.isfinite(r):
            m = min(m, _pow2_floor(600.0 / r))
    subs = BLOCK // m
    if "_blk" not in df.columns:
        df = df.withColumn("_blk", F.floor(F.col(row) / BLOCK).cast("bigint"))
    j_in_blk = F.col(row) - F.col("_blk") * BLOCK
    d = df.withColumn("_sub", F.floor(j_in_blk / m).cast("int")).withColumn("_j", (j_in_blk % m).cast("int"))
    w = Window.partitionBy(*keys, "_blk", "_sub").orderBy(row).rowsBetween(Window.unboundedPreceding, 0)
    locs = {}
    for (out, u, _), dd in zip(specs, ds):
        if dd == 0.0:
            locs[f"_loc_{out}"] = u
        else:
            scaled = u * F.pow(F.lit(dd), -F.col("_j").cast("double"))
            locs[f"_loc_{out}"] = F.pow(F.lit(dd), F.col("_j").cast("double")) * F.sum(scaled).over(w)
    d = d.withColumns(locs)
    # One row per sub-block: the local value at its last row.
    last = F.max_by(F.struct(*[F.col(f"_loc_{o}").alias(o) for o, _, _ in specs]), F.col(row))
    blocks = d.groupBy(*keys, "_blk", "_sub").agg(last.alias("_L"))
    g = F.col("_blk") * subs + F.col("_sub")
    wb = Window.partitionBy(*keys).orderBy(g)
    carries = []
    for (out, _, _), dd, r in zip(specs, ds, rates):
        if dd == 0.0:
            carries.append(F.lit(0.0).alias(out))
            continue
        # Older blocks than these are multiplied by exactly 0 in double precision.
        depth = int(math.ceil(746.0 / (m * r))) + 1
        before = F.collect_list(F.coalesce(F.col("_L")[out], F.lit(0.0))).over(wb.rowsBetween(-depth, -1))
        carries.append(_carry(before, dd**m).alias(out))
    carry = blocks.select(*keys, "_blk", "_sub", F.struct(*carries).alias("_C"))
    carry = carry.groupBy(*keys, "_blk").agg(F.sort_array(F.collect_list(F.struct("_sub", "_C"))).alias("_Cs"))
    d = d.join(carry, [*keys, "_blk"], "left")
    cur = F.element_at(F.col("_Cs"), F.col("_sub") + 1)["_C"]
    ys = {}
    for (out, _, _), dd in zip(specs, ds):
        if dd == 0.0:
            ys[out] = F.col(f"_loc_{out}")
        else:
            ys[out] = F.col(f"_loc_{out}") + F.pow(F.lit(dd), (F.col("_j") + 1).cast("double")) * F.coalesce(cur[out], F.lit(0.0))
    return d.withColumns(ys).drop("_sub", "_j", "_Cs", *[f"_loc_{o}" for o, _, _ in specs])


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: dict[str, Column],
) -> DataFrame:
    """For each row, the last non-NULL value of each expression at or before it, per key.

    ``order`` is the total row order; its first column is a timestamp whose UTC
    day buckets the work.  Each day fills on its own; a one-row-per-day table
    carries the last value of earlier days.  Struct expressions fill as a whole
    (a non-NULL struct with NULL fields counts as a value).
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    d = df.withColumn("_ffbk", F.date_trunc("day", order[0]))
    w = Window.partitionBy(*keys, "_ffbk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    okey = F.struct(*order)
    d = d.withColumns({f"_ffv_{name}": expr for name, expr in values.items()})
    d = d.withColumns({f"_ffin_{name}": F.last(F.col(f"_ffv_{name}"), ignorenulls=True).over(w) for name in values})
    aggs = [
        F.max_by(F.col(f"_ffv_{name}"), F.when(F.col(f"_ffv_{name}").isNotNull(), okey)).alias(f"_ffb_{name}")
        for name in values
    ]
    days = d.groupBy(*keys, "_ffbk").agg(*aggs)
    wd = Window.partitionBy(*keys).orderBy("_ffbk").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *keys, "_ffbk", *[F.last(F.col(f"_ffb_{n}"), ignorenulls=True).over(wd).alias(f"_ffc_{n}") for n in values]
    )
    d = d.join(days, [*keys, "_ffbk"], "left")
    d = d.withColumns({n: F.coalesce(F.col(f"_ffin_{n}"), F.col(f"_ffc_{n}")) for n in values})
    drop = ["_ffbk"] + [f"_ff{p}_{n}" for n in values for p in ("v", "in", "c")]
    return d.drop(*drop)


def asof_join(
    left: DataFrame,
    keys: Sequence[str],
    time: str,
    rights: Sequence[tuple[DataFrame, str, dict[str, str], str]],
) -> DataFrame:
    """Attach, for each left row, the right row with the greatest time <= the left time.

    ``rights`` holds ``(right_df, right_time, {out_col: right_col}, tag)``; each
    right table must be unique on ``(*keys, right_time)``.  The right rows are
    unioned with the left rows and forward-filled (right rows sort before left
    rows at equal times), so matching is an equi-partitioned scan, not a range
    join.  Output columns are NULL where no right row qualifies.
    """
    base = left.withColumn("_aside", F.lit(1)).withColumn("_at", F.col(time))
    parts = []
    for rdf, rtime, cols, tag in rights:
        r = rdf.select(
            *keys,
            F.col(rtime).alias("_at"),
            F.lit(0).alias("_aside"),
            F.struct(*[F.col(c).alias(o) for o, c in cols.items()]).alias(f"_as_{tag}"),
        )
        parts.append(r)
    u = base
    for r in parts:
        u = u.unionByName(r, allowMissingColumns=True)
    filled = forward_fill(u, keys, ["_at", "_aside"], {f"_af_{tag}": F.col(f"_as_{tag}") for _, _, _, tag in rights})
    out = filled.filter(F.col("_aside") == 1)
    out = out.withColumns({o: F.col(f"_af_{tag}")[o] for _, _, cols, tag in rights for o in cols})
    return out.drop("_aside", "_at", *[f"_as_{t}" for *_, t in rights], *[f"_af_{t}" for *_, t in rights])


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, out: str) -> DataFrame:
    """Running maximum of ``col`` per key in ``order`` (first column a timestamp), carried across day buckets."""
    d = df.withColumn("_rmbk", F.date_trunc("day", F.col(order[0])))
    w = Window.partitionBy(*keys, "_rmbk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_rmin", F.max(col).over(w))
    days = d.groupBy(*keys, "_rmbk").agg(F.max(col).alias("_rmday"))
    wd = Window.partitionBy(*keys).orderBy("_rmbk").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "_rmbk", F.max("_rmday").over(wd).alias("_rmc"))
    d = d.join(days, [*keys, "_rmbk"], "left")
    return d.withColumn(out, F.greatest(F.col("_rmin"), F.col("_rmc"))).drop("_rmbk", "_rmin", "_rmc")
