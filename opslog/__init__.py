"""opslog: Spark jobs for logistics group-chat logs.

Validates, deduplicates and masks submitted chat summaries, lands them as
bronze and silver tables, computes daily, weekly and monthly SLA KPIs,
renders briefings and reports for every group at once, and searches messages
by keyword, by vector similarity or both.  Every job is a DataFrame plan (or a
Structured Streaming query) so Catalyst and the cluster do the heavy lifting.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
