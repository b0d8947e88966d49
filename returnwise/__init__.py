"""returnwise: Spark jobs for workshop visit histories, return times and churn.

The library turns raw work-order lines into consolidated visits, builds
leakage-free per-vehicle history features with window functions, derives
return-time targets and right-censored churn labels, evaluates and trains
models with vehicle-grouped validation, and scores new intakes into a call
plan, in batch or as a stream.  Every transform is a function from
DataFrame(s) to a DataFrame; parameters live in :class:`Settings`.
"""

from returnwise.config import Settings

__all__ = ["Settings"]
