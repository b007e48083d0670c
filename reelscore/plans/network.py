"""Jobs that analyse the connectivity of the user-movie rating graph."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.operators.graph import connected_components, k_core
from reelscore.sources.tables import read_rated


def rating_core(
    spark: SparkSession, data_dir: str, *, min_partners: int = 15
) -> DataFrame:
    """Compute the k-core by repeatedly pruning nodes with degree below ``min_partners``."""
    return k_core(read_rated(spark, data_dir), min_partners)


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components. Effects are only comparable within a component."""
    return connected_components(read_rated(spark, data_dir))
