"""Connected components whose steps are stored like all else on the way to a result."""

from pyspark.sql import DataFrame

from climalake.llm.tables import staged
from climalake.operators import graph


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of the links ``a``, ``b``; a label is one node of the component."""
    return graph.components(links, staged)
