"""Sales for every combination of month, country, gender and category, with all subtotals.

Dashboards read the cube instead of the fact.  Orders and customers can't be added up over groups, as one may
belong to several; each is brought together once and counted in every group that it meets.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleshouse.functions.dates import first_of_month
from saleshouse.functions.text import match_key
from saleshouse.operators.stored import stored
from saleshouse.plans.reports import dated_lines

ATTRIBUTES = ["order_month", "country", "gender", "category"]
TEXTS = ATTRIBUTES[1:]
SUBSETS = [[a for k, a in enumerate(ATTRIBUTES) if chosen >> k & 1] for chosen in range(1 << len(ATTRIBUTES))]
GROUP = ["grouped_by", *ATTRIBUTES]


def group_id(subset: list[str], row: Column) -> Column:
    """A number for the group of a subset of the attributes that ``row`` belongs to.

    A NULL leaves a hash as it is, so which values are NULL is hashed too."""
    return F.xxhash64(F.lit(",".join(subset)), *(c for a in subset for c in (row[a].isNull(), row[a])))


def in_all_groups(cells: DataFrame) -> DataFrame:
    """Each row once for every subset of the attributes, with NULL for those outside the subset, and its ``group_id``."""
    def group(subset: list[str]):
        values = (F.when(F.lit(a in subset), F.col(a)).alias(a) for a in ATTRIBUTES)
        return F.struct(group_id(subset, F.col("cell")).alias("group_id"), F.lit(",".join(subset)).alias("grouped_by"), *values)

    rest = [c for c in cells.columns if c not in ATTRIBUTES]
    cells = cells.withColumn("cell", F.struct(*ATTRIBUTES))
    return cells.select(*rest, F.explode(F.array(*map(group, SUBSETS))).alias("group")).select(*rest, "group.*")


def counted_once(lines: DataFrame, who: str, name: str) -> DataFrame:
    """For every ``group_id`` the number of values of ``who`` with lines in the group.

    A value's combinations of attributes are brought together, and the groups that they meet are told apart inside its
    row, so only counts per group leave the task."""
    met = lines.filter(F.col(who).isNotNull()).groupBy(who).agg(F.collect_set(F.struct(*ATTRIBUTES)).alias("met"))
    groups = F.concat(*(F.array_distinct(F.transform("met", partial(group_id, subset))) for subset in SUBSETS))
    return met.select(F.explode(groups).alias("group_id")).groupBy("group_id").agg(F.count(F.lit(1)).alias(name))


def sales_cube(lines: DataFrame) -> DataFrame:
    """One row per subset of the attributes and group with dated lines.

    ``lines`` are fact lines with ``country``, ``gender`` and ``category``.  ``grouped_by`` names the attributes of the
    subset, which tells a missing value from an attribute that is not in it.  Text is grouped ignoring case and trailing
    spaces and shown in its smallest spelling."""
    lines = dated_lines(lines).withColumn("order_month", first_of_month("sales_order_date"))
    lines = lines.withColumns({f"{a}_text": F.col(a) for a in TEXTS}).withColumns({a: match_key(a) for a in TEXTS})
    lines = stored(lines.select("sales_order_number", "customer_key", "quantity", "total_sales", *ATTRIBUTES, *(f"{a}_text" for a in TEXTS)))
    cells = stored(lines.groupBy(*ATTRIBUTES).agg(
        F.sum("quantity").alias("quantity"), F.sum("total_sales").alias("total_sales"), *(F.min(f"{a}_text").alias(f"{a}_text") for a in TEXTS)))
    cube = in_all_groups(cells.select(*ATTRIBUTES, "quantity", "total_sales")).groupBy("group_id", *GROUP).agg(
        F.sum("quantity").alias("quantity"), F.sum("total_sales").alias("total_sales"))
    for who, name in (("sales_order_number", "orders"), ("customer_key", "customers")):
        cube = cube.join(counted_once(lines, who, name), "group_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    for a in TEXTS:
        cube = cube.join(cells.filter(F.col(a).isNotNull()).groupBy(a).agg(F.min(f"{a}_text").alias(f"{a}_text")), a, "left")
    texts = [F.col(f"{a}_text").alias(a) for a in TEXTS]
    return cube.select("grouped_by", "order_month", *texts, "orders", "customers", "quantity", "total_sales")
