"""Proximity flagging of equipment extracts on Spark.

The package reads pipe-delimited equipment extracts, turns their
degree/minute/second coordinates into decimal degrees, finds the records
that lie more than 0 m and less than a given great-circle distance from
each other (within one table, across two tables, or against GPS survey
points) and flags, counts or lists them per facility key.

Layout:

* ``nearmark.layout``     record layouts and facility keys
* ``nearmark.functions``  column expressions (DMS parsing, haversine, text)
* ``nearmark.sources``    readers and writers for extracts and survey points
* ``nearmark.operators``  DataFrame-in, DataFrame-out building blocks
* ``nearmark.plans``      end-to-end jobs built from the operators
* ``nearmark.streaming``  incremental matching of arriving survey points
"""

from nearmark.layout import CURRENT, LEGACY, K6, K7, Layout

__all__ = ["CURRENT", "LEGACY", "K6", "K7", "Layout"]
