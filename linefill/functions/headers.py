"""Normalization of source headers into column names, with punctuation rules per source type."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from linefill.functions import ColumnOrName
from linefill.functions.text import strip

# Source type -> (characters replaced with an underscore, characters removed).
PUNCTUATION = {
    "throughput": (" -/", "()"),
    "production": (" -", ""),
    "rail": (" \n", "()"),
}


@F.arrow_udf(ArrayType(StringType()))
def _decompose_unicode(headers: pa.Array) -> pa.Array:
    """Apply Unicode NFKD normalization, which Spark lacks. For example, a superscript three becomes 3."""
    headers = pa.concat_arrays([headers])
    return pa.ListArray.from_arrays(
        headers.offsets,
        pc.utf8_normalize(headers.values, "NFKD"),
        mask=headers.is_null(),
    )


def header_names(headers: ColumnOrName, source_type: str) -> Column:
    """Normalize each header in an array, preserving order."""
    underscore_chars, removed_chars = PUNCTUATION[source_type]
    return F.transform(
        _decompose_unicode(headers) if source_type == "rail" else headers,
        lambda header: F.translate(
            F.lower(strip(header)),
            underscore_chars + removed_chars,
            "_" * len(underscore_chars),
        ),
    )
