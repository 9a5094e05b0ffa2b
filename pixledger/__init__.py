"""PySpark analytics for instant-payment (PIX) data.

Charges (cash-in) and withdrawals (cash-out) are combined with merchants and
stored balances into one transaction ledger. From it the library computes
merchant rankings, daily and monthly volumes, KPI cards, daily account
statements with running balances, data-quality checks, approximate
distributions, forecasts and live streaming figures. Every job is a
DataFrame plan: Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
