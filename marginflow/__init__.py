"""Retail profitability on Spark.

The package turns an online shop's raw order exports, landed order documents and
cost files into enriched order lines and the reports a finance team reads:
profit and loss, profitability by product, brand, kit and channel, and a
30-day purchase guide.  Every job is a DataFrame plan; nothing is collected
to the driver except single aggregated values.

Sub-packages:

* ``functions``  column expressions: amounts, times, labels, validity calendars
* ``sources``    readers for the raw tables, CSV exports, JSON documents, listing
                 pages, the kit file and the cost snapshot
* ``operators``  cost tables, the unit-cost cascade, line enrichment, upserts
* ``plans``      reports built on enriched lines
* ``streaming``  the continuous order-document sync and its live P&L
"""

from marginflow.rules import ShopRules, DEFAULT_RULES

__all__ = ["ShopRules", "DEFAULT_RULES"]
