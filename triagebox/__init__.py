"""triagebox: issue-backlog triage on Apache Spark.

Load a tracker export, build and filter issue text, rank issues by priority, freeze top-K
selections, attach criticality/specificity/volatility scores and gate each selection by
readiness, with profiles, audits and reports along the way. Every step is a DataFrame plan.
"""

__version__ = "0.1.0"
