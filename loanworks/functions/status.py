"""Folding of free-text employment status values.

Folding applies Unicode NFKC, trims white space (no-break spaces included),
lowers the case and replaces each run of white space or dash characters with
one '-'. Spark has no NFKC normalisation, so the fold is an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanworks.functions import fold
from loanworks.functions.fold import fold_status_text
from loanworks.policy import EMPLOYMENT_LABELS

cloudpickle.register_pickle_by_value(fold)


fold_status = F.pandas_udf(fold.fold_series, T.StringType())


_LABEL_BY_FOLD = {fold_status_text(label): label for label in EMPLOYMENT_LABELS}


def near_label_expr(folded: Column) -> Column:
    """The intended label whose folded form equals ``folded``, else NULL."""
    mapping = F.create_map(*[x for kv in _LABEL_BY_FOLD.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.element_at(mapping, folded)
