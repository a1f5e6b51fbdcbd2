"""Standardization of line, key point, product and trade type labels for publication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.functions.text import slugify
from linefill.vocabulary import PRODUCTS, TRADE_TYPES

MIXED_TRADE = "mixed_intracanada_export"


def with_line_names(feed_contracts_df: DataFrame) -> DataFrame:
    """Add the published ``line_name`` and ``line_id`` to contracts. The id falls back to the lowercased name."""
    return feed_contracts_df.selectExpr(
        "*",
        "initcap(pipeline_name) AS line_name",
        "coalesce(pipeline_id, lower(pipeline_name)) AS line_id",
    )


def standardize_key_point(name: str) -> Column:
    """Slugify a key point, substituting the contract's ``alias_name`` if it matches ``alias_label``."""
    return slugify(F.expr(f"IF(alias_label = lower({name}), alias_name, {name})"))


def standardize_capacity_basis(name: str) -> Column:
    """Like ``standardize_key_point``, but preserve hyphens and spaces. Slugify the result before comparing the two."""
    return F.expr(
        f"btrim(IF(alias_label = lower({name}), alias_name, lower({name})), '_')"
    )


def standardize_trade_type(name: str) -> Column:
    """Slugify a trade type, mapping combined intra-Canada and export trade to ``MIXED_TRADE``."""
    return F.when(F.col(name) == "intracanada / export", MIXED_TRADE).otherwise(
        _constant_fold_labels(name, TRADE_TYPES, slugify)
    )


def standardize_product(name: str) -> Column:
    """Replace each run of spaces and slashes in a product label with one underscore."""
    return _constant_fold_labels(
        name, PRODUCTS, lambda text: F.regexp_replace(text, "[ /]+", "_")
    )


def standardize_reason(name: str) -> Column:
    """Format a variance reason as an uppercase, comma-separated list, or return null if it is in ``stock_reasons``."""
    return F.expr(
        f"IF(array_contains(stock_reasons, {name}), NULL, upper(regexp_replace({name}, ' *[,;] *', ', ')))"
    )


def _constant_fold_labels(
    name: str, known_labels: Sequence[str], convert: Callable[[Column], Column]
) -> Column:
    """Apply ``convert`` to a column that mostly holds ``known_labels``, whose results Catalyst constant-folds."""
    lookup = F.map_from_arrays(
        F.lit(list(known_labels)),
        F.array(*(convert(F.lit(label)) for label in known_labels)),
    )
    return F.coalesce(F.try_element_at(lookup, name), convert(F.col(name)))
