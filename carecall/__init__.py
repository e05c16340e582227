"""carecall: Spark jobs for voice-reminder outreach in an outpatient nutrition programme.

The package selects patients due a reminder or a follow-up call, plans one
dialled call per phone into a call ledger, reconciles the voice provider's
dispatch receipts, decides which message each connected call plays, folds
call-end callbacks into the ledger (in batch or with Structured Streaming),
picks the calls to retry, and reports on the whole programme.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions; reading and writing tables happens at the
edges, in ``carecall.sources`` and ``carecall.plans``.
"""

from carecall.config import OutreachConfig, DEFAULT_CONFIG

__all__ = ["OutreachConfig", "DEFAULT_CONFIG"]
