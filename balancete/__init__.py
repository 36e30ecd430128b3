"""Spark jobs for quarterly health-plan expense ledgers.

The package turns landed ledger lines, downloaded ledger archives, the operator
registry, the chart of accounts, crawled listing pages and the API access log
into consolidated, enriched and validated expense tables, and answers the
summary, growth, regional, directory and monitoring questions asked of them.
Every operator takes and returns DataFrames; nothing collects data rows to the
driver.
"""

__version__ = "0.1.0"
