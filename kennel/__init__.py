"""kennel: a PySpark sales warehouse for a pet-shop sales feed.

Loads a wide sales feed delivered by two source systems (typed and text-only),
conforms both to one staging schema, builds a snowflake warehouse of six
dimensions and a sales fact with reproducible surrogate keys, and publishes six
report marts, plus data-quality checks, incremental and streaming loads and
analytics over the warehouse.
"""
