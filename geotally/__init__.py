"""geotally: count map features by place, in batch and live, on Spark.

Batch jobs select tagged features from an OpenStreetMap-style entity table,
assemble administrative boundaries into polygons, assign points to regions by
exact containment or through a hexagonal grid, and rank the regions.  Stream
jobs keep trailing-window counts of check-ins per city, publish them as a
changelog and enrich them with a city gazetteer.  Every job is a function from
DataFrames (or table paths) to a DataFrame; Spark plans and runs the work.
"""

__all__ = ["session", "schemas"]
