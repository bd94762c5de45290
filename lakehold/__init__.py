"""lakehold: a retail customer lakehouse built on Spark DataFrames, SQL and Structured Streaming.

Raw user exports, spend files and change feeds land in folders; lakehold ingests them
incrementally into bronze tables, refines them into silver and gold tables under
counted quality rules, keeps versioned tables with deletes, merges, restores and
history, applies change-data-capture, lays out files for skipping, segments customers
with k-means and forecasts daily demand per store and item.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
