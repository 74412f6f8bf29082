"""Control over how often Spark evaluates an expensive expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, *cols: Column, keep: Sequence[str] = ()) -> DataFrame:
    """``df.select(*keep, *cols)``, with ``cols`` computed as one generator row per input row.

    When several output columns share an expensive input (a parsed JSON body), a
    later filter on one of them would normally be pushed below the projection with
    that input copied into it, so the JSON would be parsed again per predicate.
    Filters are not pushed below a generator, so here every expression is evaluated
    once per row, and the shared input once per row in the projection beneath. Plain
    input columns go in ``keep``: they pass beside the generator, where unused ones are
    still pruned from the scan.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*cols))))
