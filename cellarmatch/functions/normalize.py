"""Normal form of an id, used only to warn about look-alike ids.

NFKC folds width and compatibility forms (full-width digits, the no-break
space), then Unicode white space is trimmed from both ends and the result is
lower-cased with the default Unicode mapping. Spark has no NFKC function, so
this runs as a vectorized pandas UDF over distinct ids, never per request.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters with the Unicode White_Space property.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d \u0085  "
    "           "
    "    　"
)


def normal_form(value: str) -> str:
    return unicodedata.normalize("NFKC", value).strip(UNICODE_WHITE_SPACE).lower()


@pandas_udf(StringType())
def normal_form_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else normal_form(v))
