"""turnout: attendance and capacity-utilization analytics on Spark.

The package turns saved schedule pages and raw schedule exports into a
validated match/venue star schema, then computes venue utilization, phase
trends, team draw and per-venue anomaly scores as DataFrames, SQL views and
CSV extracts.  Every step is a DataFrame -> DataFrame (or Column -> Column)
function so that Catalyst plans the whole job.
"""

from turnout.schemas import PHASE_LEVELS

__all__ = ["PHASE_LEVELS"]
