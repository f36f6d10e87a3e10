"""Thematic-mapping analytics on Spark DataFrames.

Operators turn tables of regions, points and origin–destination records into
analysis results and map-ready layers: cleaning and enrichment, projections,
polygon area and centroids, classification and symbol scaling, flows and
network centrality, interpolated surfaces and contours, and spatial
autocorrelation.  Everything is expressed with Spark's own expressions, joins
and aggregations; drawing is left to other tools.

The few operators that run Python on the executors (vectorised pandas
functions) are shipped with their code rather than by module name, so the
package does not have to be installed on every executor of a cluster.
"""

import sys

from pyspark import cloudpickle

from atlasframe.session import local_session

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["local_session"]
