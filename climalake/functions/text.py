"""Text expressions: query-string encoding, coordinate text, name normal form."""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def form_encode(c: Column) -> Column:
    """HTML form encoding of UTF-8 text, as HTTP clients write query values.

    Letters, digits and ``_ . - ~`` stay, a space becomes ``+`` and every
    other byte becomes ``%XX`` with upper-case hex.  Spark's ``url_encode``
    differs only in escaping ``~`` and keeping ``*``; a literal ``%`` is
    escaped first, so the two fix-ups cannot touch encoded text.
    """
    encoded = F.url_encode(c)
    return F.replace(F.replace(encoded, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def coordinate_text(c: Column) -> Column:
    """A coordinate as the shortest decimal text that reads back as the same double.

    Spark's double-to-text cast gives the shortest digits (``-34.6037``,
    ``-58.0``), but with an exponent below 0.001; that becomes a plain decimal.
    """
    text = c.cast("string")
    exponent = F.regexp_extract(text, r"E-(\d+)$", 1)
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*$", ""), r"\.0$|[-.]", "")
    plain = F.concat(
        F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.lit("0."),
        F.repeat(F.lit("0"), F.coalesce(exponent.try_cast("int"), F.lit(1)) - 1), digits,
    )
    return F.when(text.contains("E-"), plain).otherwise(text)


def _normal_form(name):
    if name is None:
        return None
    folded = unicodedata.normalize("NFKD", name)
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch)).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def name_normal_form(names: pd.Series) -> pd.Series:
    """Compatibility decomposition, combining marks removed, full case folding,
    outer white space trimmed and inner runs made one space.

    Spark has no Unicode normalisation function, so this runs as an
    Arrow-batched helper; callers apply it to distinct names only.
    """
    return names.map(_normal_form)


# Code in this module runs inside Python workers; shipping it by value means
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
