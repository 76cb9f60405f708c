"""Declared schemas and column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

OHLCV = ["open", "high", "low", "close", "volume"]

#: Headerless exchange dump CSV: the twelve positional columns of a one-minute kline file.
KLINE_CSV = T.StructType(
    [
        T.StructField("open_time", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("close_time", T.LongType()),
        T.StructField("quote_volume", T.DoubleType()),
        T.StructField("num_trades", T.LongType()),
        T.StructField("taker_buy_base", T.DoubleType()),
        T.StructField("taker_buy_quote", T.DoubleType()),
        T.StructField("ignore_field", T.StringType()),
    ]
)

BARS = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("datetime", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in OHLCV]
)

#: Closed-bar websocket message; only the fields the jobs read are declared
#: (declaring both ``t`` and ``T`` would make the field ambiguous).
KLINE_MESSAGE = T.StructType(
    [
        T.StructField("E", T.LongType()),
        T.StructField("s", T.StringType()),
        T.StructField(
            "k",
            T.StructType(
                [
                    T.StructField("t", T.LongType()),
                    T.StructField("s", T.StringType()),
                    T.StructField("o", T.StringType()),
                    T.StructField("h", T.StringType()),
                    T.StructField("l", T.StringType()),
                    T.StructField("c", T.StringType()),
                    T.StructField("v", T.StringType()),
                    T.StructField("x", T.BooleanType()),
                ]
            ),
        ),
    ]
)

DECISION_LOG_COLUMNS = [
    "symbol", "datetime", "open", "high", "low", "close", "volume",
    "pred_ret", "proba", "action", "equity", "tag", "model_reg_ver", "model_cls_ver",
]

STORE_COLUMNS = DECISION_LOG_COLUMNS + ["close_now", "close_future", "ret_h"]

RETURN_WINDOWS = (1, 3, 5, 15, 30, 60)
VOL_WINDOWS = (3, 5, 15, 30, 60)
ROLL_WINDOWS = (3, 5, 15, 30, 60)

TIMEFRAME_COLUMNS = [
    f"{c}_{r}" for r in ("5T", "15T") for c in ("open", "high", "low", "close", "vol")
]

#: The 33 model inputs, in manifest order.
FEATURES = (
    OHLCV
    + [f"ret{n}" for n in RETURN_WINDOWS]
    + [f"vol{n}" for n in VOL_WINDOWS]
    + ["rsi14", "macd", "macd_signal", "macd_diff", "atr14", "vwap_day"]
    + TIMEFRAME_COLUMNS
    + ["trends_score"]
)

#: The 32 retraining inputs, in column order.
RETRAIN_FEATURES = (
    [f"ret{n}" for n in RETURN_WINDOWS]
    + [f"vol{n}" for n in VOL_WINDOWS]
    + [f"roll_mean{n}" for n in ROLL_WINDOWS]
    + [f"roll_max{n}" for n in ROLL_WINDOWS]
    + [f"roll_min{n}" for n in ROLL_WINDOWS]
    + ["rsi14", "macd", "macd_signal", "macd_diff", "atr14", "vwap_day"]
)
