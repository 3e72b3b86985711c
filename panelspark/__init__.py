"""panelspark: Spark-native analytics for panel data.

A panel holds one row per entity and period with an exposure column and a set of
numeric measures. The library cleans raw landed rows into such a panel, splices a
measure whose definition changed, computes per-capita rates, z-scores, rankings,
trends and all-pairs correlations, reshapes between wide and long form, and
ingests the revision files and export payloads that feed it, in batch or as
Structured Streaming jobs.

Every operator is a ``DataFrame -> DataFrame`` function built on Spark's own
functions, so Catalyst keeps filters and projections at the scan and whole-stage
code generation covers the arithmetic. Python runs inside tasks only for the
quadratic all-pairs correlation kernel, where a block of series is multiplied
with numpy.
"""

from panelspark.spec import CRIME_PANEL, PanelSpec

__all__ = ["PanelSpec", "CRIME_PANEL"]
