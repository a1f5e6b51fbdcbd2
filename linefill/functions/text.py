"""Text normalization for labels. Whitespace always means Unicode whitespace, including the no-break space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linefill.functions import ColumnOrName, as_column


def normalize_whitespace(
    text: ColumnOrName, already_tidy: Column | None = None
) -> Column:
    """Collapse each run of whitespace to one space and trim the ends. Null becomes an empty string.

    ``already_tidy`` is an optional cheap predicate, such as membership in a fixed set of values, that skips the regex.
    """
    normalized = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)\s+", " "))
    return (
        normalized
        if already_tidy is None
        else F.when(already_tidy, as_column(text)).otherwise(normalized)
    )


def is_normalized_ascii(name: str) -> Column:
    """Check without a regex that a column is ASCII with only single inner spaces. Suitable for ``already_tidy``."""
    has_irregular_whitespace = " OR ".join(
        f"contains({name}, '{space}')" for space in ("  ", *"\t\n\v\f\r")
    )
    return F.expr(
        f"octet_length({name}) = length(trim({name})) AND NOT ({has_irregular_whitespace})"
    )


def normalize_whitespace_or_null(name: str) -> Column:
    """Normalize the whitespace in a column, returning null for blank values."""
    is_normalized = F.expr(f"{name} IS NULL") | F.expr(
        f"{name} != ''"
    ) & is_normalized_ascii(name)
    return F.when(is_normalized, F.col(name)).when(
        ~is_blank(name), normalize_whitespace(name)
    )


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or whitespace-only. The result is never null."""
    return F.coalesce(~as_column(text).rlike(r"(?U)\S"), F.lit(True))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace. Unlike ``trim``, this also removes tabs and line breaks."""
    return F.regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def slugify(text: ColumnOrName) -> Column:
    """Lowercase text, replace each run of characters outside a-z and 0-9 with an underscore, and trim underscores."""
    return F.btrim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), F.lit("_"))
