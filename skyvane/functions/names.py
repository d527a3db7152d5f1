"""Normal form of device names, to find names the means treat as different devices.

Spark has no Unicode normalization function, so this is a vectorised pandas
UDF over Arrow batches. Callers apply it to distinct names only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyvane.functions.udf import ship_by_value

ship_by_value(__name__)


def normal_name(name: str | None) -> str | None:
    """NFKC, then surrounding white space removed, then full case folding."""
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name).strip().casefold()


@F.pandas_udf(T.StringType())
def normal_name_udf(names: pd.Series) -> pd.Series:
    """Vectorised ``normal_name`` over a batch of names."""
    return names.map(normal_name, na_action="ignore")
