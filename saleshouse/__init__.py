"""saleshouse: a Spark-native sales warehouse.

Raw CRM and ERP feeds are loaded as typed bronze tables, cleaned into silver tables, modelled as a
star schema (customer and product dimensions plus a sales fact) and summarised in customer and
product reports and time-series analyses.  Every job is a ``DataFrame -> DataFrame`` function built
from native Spark expressions, so Catalyst can push filters into the scans, prune columns and pick
join strategies; stored loads are thin wrappers that write those DataFrames.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
