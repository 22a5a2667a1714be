"""splitscope: A/B experiment analysis on Spark DataFrames.

Audits a raw visit log, builds a clean one-row-per-user cohort, and reports
conversion lift, significance, trends, business impact and summaries for
every experiment in the log, as lazy DataFrame transformations.
"""

from splitscope.spec import DEFAULT_SPEC, ExperimentSpec

__all__ = ["ExperimentSpec", "DEFAULT_SPEC"]
