"""barsmith: market time-series analytics on Spark.

Turns landed exchange dumps and message streams into clean one-minute bars,
computes rolling statistics, recursive indicators, as-of joins and
forward-looking labels, trains and applies gradient-boosted models with
time-ordered validation, and turns model signals into trade ledgers, equity
curves and A/B scorecards.  Every operator is a ``DataFrame -> DataFrame``
function keyed by instrument (``symbol``), so the same definitions serve one
series or thousands.
"""

__all__ = ["session", "schemas"]
