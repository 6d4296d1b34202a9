"""Margin-ledger analytics on Spark.

Batch and streaming jobs that build a daily payroll cost and revenue ledger per worker, roll it up to a weekly
customer grain, conform it with an imported monthly history, and answer segment x period x grain questions on the
result. Every operator takes DataFrames and returns a lazy DataFrame; only sinks and explicit jobs run actions.
"""

from marginledger.plans.pipeline import LedgerPipeline
from marginledger.session import build_session
from marginledger.sources.tables import SourceTables

__all__ = ["LedgerPipeline", "SourceTables", "build_session"]
