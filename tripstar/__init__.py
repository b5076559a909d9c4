"""tripstar: a taxi-trip warehouse built on Spark DataFrames.

The library ingests monthly trip files, profiles and cleans the raw trips,
models them as two star schemas (an exact-time design and an hourly design
with derived measures), checks the warehouse's keys, publishes it and serves
daily, borough, payment and hour-by-weekday reports.  Every step is a plain
function from DataFrames to DataFrames, so Catalyst sees whole plans and
the work runs on the cluster, never on the driver.

Subpackages:

* ``functions``  column expressions (zone-free time arithmetic, measures)
* ``sources``    readers and writers (input folders, landing files, CSV,
                 the versioned warehouse table store)
* ``operators``  cleaning, dimensions, facts, quality checks, profiles,
                 reports
* ``plans``      end-to-end jobs that read an input folder and write the
                 warehouse
* ``streaming``  Structured Streaming jobs for live reports and appends
"""

__all__ = ["codes", "schemas"]
