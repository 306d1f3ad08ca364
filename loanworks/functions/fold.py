"""Pure-Python folding of free-text status values (no Spark imports).

Spark ships this module's code to the Python workers by value together with
the UDF that calls it, so the workers need no installed copy of the package.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd

# White space, Unicode dash punctuation and the minus sign.
SEPARATORS = re.compile(
    r"[\s\u002d\u058a\u05be\u1400\u1806\u2010-\u2015\u2212\u2e17\u2e1a\u2e3a\u2e3b"
    r"\u2e40\u301c\u3030\u30a0\ufe31\ufe32\ufe58\ufe63\uff0d]+"
)


def fold_status_text(value: str | None) -> str | None:
    """NFKC, trim (no-break spaces included), lower case, and one '-' per run of spaces or dashes."""
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value).strip().lower()
    return SEPARATORS.sub("-", text)


def fold_series(values: pd.Series) -> pd.Series:
    """Vectorised entry point for a pandas UDF: folds every non-NULL value."""
    return values.map(fold_status_text, na_action="ignore")
