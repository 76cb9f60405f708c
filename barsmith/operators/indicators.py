"""Row-counted indicators over each instrument's bars.

Windows and shifts count rows, not minutes, so a missing minute does not
change them.  Bounded frames (returns, rolling statistics, forward-looking
extremes) run in one halo pass over row blocks; the recursive averages (RSI,
MACD, ATR, EMA) run as blocked prefix scans over the same blocks, so the
whole feature set costs one shuffle of the bars plus small per-block tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.sequence import ROW, ewm_scan, full_frame, halo_windows
from barsmith.schemas import RETURN_WINDOWS, ROLL_WINDOWS, VOL_WINDOWS

KEYS = ("symbol",)

#: Barrier label defaults: horizon in rows, take-profit and stop fractions.
HORIZON = 60
TAKE_PROFIT = 0.0015
STOP_LOSS = 0.0010


def simple_return(price: Column, base: Column) -> Column:
    """``price / base - 1``; NULL when ``base`` is 0 or NULL."""
    return F.try_divide(price, base) - F.lit(1.0)


def window_columns(
    d: DataFrame,
    w: Window,
    *,
    returns: Sequence[int] = (),
    vols: Sequence[int] = (),
    means: Sequence[int] = (),
    extremes: Sequence[int] = (),
    forward: int | None = None,
    barrier: tuple[int, str] | None = None,
    recursive_inputs: bool = False,
    row: str = ROW,
) -> DataFrame:
    """Add row-window columns inside a halo block (see :func:`halo_windows`).

    ``returns``: ``ret{n}``; ``vols``: ``vol{n}``, the sample deviation of
    ``ret1`` over n rows (full frames only); ``means``: ``roll_mean{n}`` of
    close; ``extremes``: ``roll_max{n}`` of high and ``roll_min{n}`` of low;
    ``forward``: ``ret_h`` to the close ``forward`` rows later; ``barrier``:
    ``(h, mode)`` adds ``fut_high_max``/``fut_low_min`` over rows ``t+1..t+h``
    (``causal``) or ``t-h+2..t+1`` (``as_written``).  ``recursive_inputs`` adds
    the gain, loss and true-range inputs of RSI and ATR.
    """
    close = F.col("close")
    cols: dict[str, Column] = {}
    need_ret1 = bool(vols) or 1 in returns
    for n in sorted(set(returns) | ({1} if need_ret1 else set())):
        cols[f"ret{n}"] = simple_return(close, F.lag(close, n).over(w))
    for n in means:
        cols[f"roll_mean{n}"] = full_frame(F.avg, close, w, -(n - 1), 0)
    for n in extremes:
        cols[f"roll_max{n}"] = full_frame(F.max, F.col("high"), w, -(n - 1), 0)
        cols[f"roll_min{n}"] = full_frame(F.min, F.col("low"), w, -(n - 1), 0)
    if forward:
        cols["ret_h"] = simple_return(F.lead(close, forward).over(w), close)
    if barrier:
        h, mode = barrier
        lo, hi = (1, h) if mode == "causal" else (-(h - 2), 1)
        cols["fut_high_max"] = full_frame(F.max, F.col("high"), w, lo, hi)
        cols["fut_low_min"] = full_frame(F.min, F.col("low"), w, lo, hi)
    if recursive_inputs:
        prev = F.lag(close, 1).over(w)
        cols["_prev_close"] = prev
    d = d.withColumns(cols)
    if vols:
        d = d.withColumns({f"vol{n}": full_frame(F.stddev_samp, F.col("ret1"), w, -(n - 1), 0) for n in vols})
    if recursive_inputs:
        pc = F.col("_prev_close")
        hl = F.col("high") - F.col("low")
        tr = F.when(F.col(row) == 0, hl).otherwise(
            F.greatest(hl, F.abs(F.col("high") - pc), F.abs(F.col("low") - pc))
        )
        diff = F.when(F.col(row) == 0, F.lit(0.0)).otherwise(close - pc)
        d = d.withColumns({"_tr": tr, "_gain": F.greatest(diff, F.lit(0.0)), "_loss": F.greatest(-diff, F.lit(0.0))})
        d = d.withColumn("_tr_mean14", F.avg("_tr").over(w.rowsBetween(-13, 0)))
    return d


def barrier_label(tp: float = TAKE_PROFIT, sl: float = STOP_LOSS) -> Column:
    """0 when the stop is touched, else 1 when the take-profit is, else NULL."""
    close = F.col("close")
    return (
        F.when(F.col("fut_low_min") <= close * F.lit(1.0 - sl), F.lit(0))
        .when(F.col("fut_high_max") >= close * F.lit(1.0 + tp), F.lit(1))
        .cast("int")
    )


def seeded(x: Column, alpha: float, seed_row: int = 0, seed: Column | None = None, row: str = ROW) -> Column:
    """Input of :func:`ewm_scan` for an average seeded at ``seed_row`` (with ``seed``, default ``x``)."""
    r = F.col(row)
    return F.when(r == seed_row, x if seed is None else seed).when(r > seed_row, x * F.lit(alpha)).otherwise(F.lit(0.0))


def recursive_features(
    d: DataFrame,
    keys: Sequence[str] = KEYS,
    *,
    rsi: bool = True,
    macd: bool = True,
    atr: bool = True,
    ema_spans: Sequence[int] = (),
    row: str = ROW,
    keep_state: bool = False,
) -> DataFrame:
    """RSI(14), MACD(12, 26, 9), ATR(14) and EMAs of close over each key's whole history.

    Expects the columns added by ``window_columns(recursive_inputs=True)``.
    RSI and MACD averages are seeded with their row-0 input; ATR is 0 for rows
    0-12, the mean true range at row 13, then Wilder-smoothed.  ``keep_state``
    keeps the running averages (``_G``, ``_Lo``, ``_E12``, ``_E26``, ``_ATR``,
    ``_SIG``) for :func:`buffer_restart`.
    """
    r = F.col(row)
    close = F.col("close")
    specs = []
    if rsi:
        specs += [("_G", seeded(F.col("_gain"), 1 / 14), 1 / 14), ("_Lo", seeded(F.col("_loss"), 1 / 14), 1 / 14)]
    if macd:
        specs += [("_E12", seeded(close, 2 / 13), 2 / 13), ("_E26", seeded(close, 2 / 27), 2 / 27)]
    if atr:
        specs.append(("_ATR", seeded(F.col("_tr"), 1 / 14, 13, F.col("_tr_mean14")), 1 / 14))
    for span in ema_spans:
        a = 2.0 / (span + 1)
        specs.append((f"_EMA{span}", seeded(close, a), a))
    d = ewm_scan(d, keys, specs, row=row)
    out: dict[str, Column] = {}
    if rsi:
        ratio = F.try_divide(F.col("_G"), F.col("_Lo"))
        out["rsi14"] = F.when(r >= 13, F.when(F.col("_Lo") == 0, F.lit(100.0)).otherwise(100.0 - 100.0 / (1.0 + ratio)))
    if macd:
        out["macd"] = F.when(r >= 25, F.col("_E12") - F.col("_E26"))
    if atr:
        out["atr14"] = F.when(r < 13, F.lit(0.0)).otherwise(F.col("_ATR"))
    for span in ema_spans:
        out[f"ema{span}"] = F.when(r >= span - 1, F.col(f"_EMA{span}"))
    d = d.withColumns(out)
    if macd:
        d = ewm_scan(d, keys, [("_SIG", seeded(F.col("macd"), 2 / 10, 25), 2 / 10)], row=row)
        d = d.withColumns(
            {
                "macd_signal": F.when(r >= 33, F.col("_SIG")),
            }
        ).withColumn("macd_diff", F.col("macd") - F.col("macd_signal"))
    if keep_state:
        return d.drop(*[f"_EMA{s}" for s in ema_spans])
    return d.drop("_G", "_Lo", "_E12", "_E26", "_ATR", "_SIG", *[f"_EMA{s}" for s in ema_spans])


def session_vwap(d: DataFrame, keys: Sequence[str] = KEYS, time: str = "datetime") -> DataFrame:
    """Running ``sum(close*volume)/sum(volume)`` within each key and UTC day; NULL while the volume sum is 0."""
    w = Window.partitionBy(*keys, F.to_date(F.col(time))).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    pv = F.sum(F.col("close") * F.col("volume")).over(w)
    v = F.sum("volume").over(w)
    return d.withColumn("vwap_day", F.when(v != 0, F.try_divide(pv, v)))


def bar_indicators(
    numbered: DataFrame,
    keys: Sequence[str] = KEYS,
    *,
    returns: Sequence[int] = RETURN_WINDOWS,
    vols: Sequence[int] = VOL_WINDOWS,
    means: Sequence[int] = (),
    extremes: Sequence[int] = (),
    forward: int | None = None,
    barrier: tuple[int, str] | None = None,
    recursive: bool = True,
    ema_spans: Sequence[int] = (),
    rsi: bool = True,
    macd: bool = True,
    atr: bool = True,
    vwap: bool = False,
    row: str = ROW,
    keep_state: bool = False,
) -> DataFrame:
    """All requested indicators for rows numbered per key (see :func:`number_rows`)."""
    back = max([*returns, *[n for n in vols], *[n - 1 for n in means], *[n - 1 for n in extremes], 13 if recursive else 0, 1 if recursive else 0, 0])
    if barrier:
        back = max(back, barrier[0] - 2 if barrier[1] != "causal" else 0)
    fwd = max(forward or 0, (barrier[0] if barrier[1] == "causal" else 1) if barrier else 0)

    def build(d, w):
        return window_columns(
            d, w, returns=returns, vols=vols, means=means, extremes=extremes,
            forward=forward, barrier=barrier, recursive_inputs=recursive, row=row,
        )

    out = halo_windows(numbered, keys, build, back=back, fwd=fwd, row=row)
    if recursive:
        out = recursive_features(out, keys, rsi=rsi, macd=macd, atr=atr, ema_spans=ema_spans, row=row, keep_state=keep_state)
        out = out.drop("_prev_close") if keep_state else out.drop("_prev_close", "_tr", "_gain", "_loss", "_tr_mean14")
    if vwap:
        out = session_vwap(out, keys)
    if barrier:
        out = out.withColumn("y_tp_sl", barrier_label())
    return out


#: Bars a live process keeps per symbol; its recursions restart at the oldest.
LIVE_BUFFER = 200


def buffer_restart(d: DataFrame, keys: Sequence[str] = KEYS, buffer: int = LIVE_BUFFER, row: str = ROW) -> DataFrame:
    """Replace RSI, MACD and ATR by their values over only the last ``buffer`` bars of each row.

    A live process recomputes its indicators from a buffer of the newest
    ``buffer`` bars, so every recursion restarts at the buffer's first bar
    ``s = t - buffer + 1``.  All of them are linear recurrences
    ``y[k] = d*y[k-1] + u[k]`` that differ from the full-history run only in
    their seed, hence ``restart[t] = full[t] - d**(t-seed) * (full[seed] -
    restart_seed)``.  The MACD signal averages the restarted MACD line, whose
    correction terms are geometric; their sum over the buffer is a constant.
    Rows before ``buffer - 1`` see the whole history and keep their values.
    Expects :func:`bar_indicators` output with ``keep_state=True``.
    """
    m = buffer - 1
    d12, d26, d9, dw = 11 / 13, 25 / 27, 8 / 10, 13 / 14
    a9 = 2 / 10
    k12 = a9 * sum(d9 ** (m - j) * d12**j for j in range(26, m + 1))
    k26 = a9 * sum(d9 ** (m - j) * d26**j for j in range(26, m + 1))

    def build(x, w):
        def lag(c, n):
            return F.lag(F.col(c), n).over(w)

        moves = w.rowsBetween(1 - m, 0)
        return x.withColumns({
            "_rises": F.max(F.col("_gain") > 0).over(moves), "_falls": F.max(F.col("_loss") > 0).over(moves),
            "_G_s": lag("_G", m), "_Lo_s": lag("_Lo", m),
            "_c12": lag("_E12", m) - lag("close", m), "_c26": lag("_E26", m) - lag("close", m),
            "_A_s13": lag("_ATR", m - 13), "_trm_s13": lag("_tr_mean14", m - 13),
            "_hl_s": lag("high", m) - lag("low", m), "_tr_s": lag("_tr", m),
            "_S_s25": lag("_SIG", m - 25), "_macd_s25": lag("macd", m - 25),
        })

    x = halo_windows(d.drop("_blk"), keys, build, back=m, row=row, keep_block=False)
    restart = F.col(row) >= m
    # Small differences of large averages: whether there is any gain or loss is known from the bars.
    g = F.when(F.col("_rises"), F.greatest(F.col("_G") - dw**m * F.col("_G_s"), F.lit(0.0))).otherwise(0.0)
    lo = F.greatest(F.col("_Lo") - dw**m * F.col("_Lo_s"), F.lit(0.0))
    rsi = F.when(~F.col("_falls") | (lo == 0), F.lit(100.0)).otherwise(100.0 * g / (g + lo))
    e12 = F.col("_E12") - d12**m * F.col("_c12")
    e26 = F.col("_E26") - d26**m * F.col("_c26")
    macd = e12 - e26
    macd_s25 = F.col("_macd_s25") - d12**25 * F.col("_c12") + d26**25 * F.col("_c26")
    sig = F.col("_SIG") + d9 ** (m - 25) * (macd_s25 - F.col("_S_s25")) - k12 * F.col("_c12") + k26 * F.col("_c26")
    atr_seed = F.col("_trm_s13") + (F.col("_hl_s") - F.col("_tr_s")) / 14.0
    atr = F.col("_ATR") - dw ** (m - 13) * (F.col("_A_s13") - atr_seed)
    x = x.withColumns({
        "rsi14": F.when(restart, rsi).otherwise(F.col("rsi14")),
        "macd": F.when(restart, macd).otherwise(F.col("macd")),
        "macd_signal": F.when(restart, sig).otherwise(F.col("macd_signal")),
        "atr14": F.when(restart, atr).otherwise(F.col("atr14")),
    }).withColumn("macd_diff", F.col("macd") - F.col("macd_signal"))
    state = ["_gain", "_loss", "_rises", "_falls", "_G", "_Lo", "_E12", "_E26", "_ATR", "_SIG", "_tr", "_tr_mean14"]
    lags = ["_G_s", "_Lo_s", "_c12", "_c26", "_A_s13", "_trm_s13", "_hl_s", "_tr_s", "_S_s25", "_macd_s25"]
    return x.drop(*state, *lags)
