"""Salting for two-stage sketch aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MERGE_TASKS = 256


def merger() -> Column:
    """Return a salt key that distributes the scan tasks' partial sketches across merge tasks.

    With only a few groups, one task per group would otherwise merge a sketch from every file.
    """
    return F.spark_partition_id() % MERGE_TASKS
