"""billsieve: Spark jobs that turn captured bill-finder result pages into a table of bills.

The package works on pages that were already fetched.  It splits result pages
into bill cards, keys them by docket id, deduplicates them while keeping the
keywords that found each bill, extracts the bill's fields, evaluates saved
searches, audits crawls for failed pages, maintains an incremental bill store
with yearly archives, and exports flat reports.
"""

__version__ = "0.1.0"
