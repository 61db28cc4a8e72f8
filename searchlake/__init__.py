"""searchlake: Spark jobs for incremental search-performance analytics.

Landed pages of daily (query, page) search rows are decoded, their page URLs
normalized, and clicks, impressions and mean position aggregated per site,
day, query and URL into a date-partitioned fact table.  An append-only
progress log records which dates are complete.  Around that ingest the
package offers progress-log maintenance, coverage and duplicate audits, and
table migration and swap jobs, all as DataFrame operators.
"""

__version__ = "0.1.0"
