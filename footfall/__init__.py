"""Crowd analytics on wireless sensor logs, built on Spark DataFrames.

Sensors around a festival site report device sightings (sensor, time, MAC
address, signal strength).  The package turns those sightings into occupancy
heat maps, map-placed heat maps, device lists and visitor stays, and offers
table-scale jobs for the JSON status messages and delimited route lists that
travel with them.

Layout:

* ``footfall.sources``   -- typed readers for tables and raw text lines, sinks.
* ``footfall.functions`` -- column expressions (strict number parsing, JSON).
* ``footfall.operators`` -- DataFrame -> DataFrame building blocks.
* ``footfall.plans``     -- whole jobs: read inputs, run operators, write outputs.
* ``footfall.streaming`` -- the same jobs over arriving data.
"""

__all__ = ["config"]
