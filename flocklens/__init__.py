"""flocklens: Spark jobs for large tables of geotagged bird sightings.

The package turns a citizen-science sighting export into the datasets a
sighting dashboard reads: density grids, hexagon map layers, species,
region and seasonal rollups, drill-downs, samples and text exports, plus
the manifest-driven ingest that feeds them.  Every operator is a function
from DataFrames to a DataFrame; the ``plans`` modules wire them to tables
on disk as runnable jobs.
"""

__version__ = "0.1.0"
