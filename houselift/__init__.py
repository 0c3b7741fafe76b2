"""Household audience measurement on Spark.

The package turns raw demographic sources, exposure feeds, store visits and
Monte Carlo lift results into the tables an advertising measurement team
needs: a household universe, per-channel exposure flags, response labels,
propensity scores, a surrogate forest and lift summaries.

Layout:

* ``sources``    - reading the input tables and the pipe-delimited feeds,
                   writing tables, CSV and text outputs.
* ``functions``  - column expressions: lenient number and time parsing,
                   seeded hash splits, UTC calendar helpers.
* ``operators``  - DataFrame-to-DataFrame building blocks (universe, exposure,
                   response, lift, score feed, features, models, metrics).
* ``plans``      - the end-to-end jobs, each a function of
                   ``(spark, data_dir)`` returning a DataFrame.
* ``streaming``  - incremental versions of the jobs on Structured Streaming,
                   and day-by-day merges into stored tables.
"""

__all__ = ["ATTRIBUTES", "NUMERIC_ATTRIBUTES", "TEXT_ATTRIBUTES", "KEY", "FEEDS"]

# Household key column.
KEY = "household_id"

# The six household attributes, in the order the feature vector uses.
NUMERIC_ATTRIBUTES = ["estimated_hh_income", "household_size", "number_adults", "number_children"]
TEXT_ATTRIBUTES = ["owner_renter", "home_property_type"]
ATTRIBUTES = NUMERIC_ATTRIBUTES + TEXT_ATTRIBUTES

# Exposure feed names; each becomes a 0/1 flag column of the same name.
FEEDS = ["tv_only", "web_only", "tv_and_web"]
