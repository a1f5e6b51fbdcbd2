"""Preset ``feeds`` and ``feed_contracts`` tables for the five Canada Energy Regulator (CER) feeds."""

from pyspark.sql import DataFrame, SparkSession

from linefill.sources.tables import SCHEMAS
from linefill.vocabulary import THROUGHPUT_HEADERS

WESTERN_BASIN_ID = 1
SOURCE_KINDS = {
    "enbridge_mainline": "throughput",
    "keystone": "throughput",
    "transmountain": "throughput",
    "cer_production": "production",
    "cer_rail": "rail",
}

# Boilerplate text that pipeline operators submit instead of an actual variance reason.
BOILERPLATE_REASONS = [
    "Capacity may vary month to month based on NEB Regulatory Directive, Downstream Restrictions, "
    "Curtailment/Interruptions, Force Majeure and System Operating Factor",
    "Capacity may vary month to month based on CER Regulatory Directive, Downstream Restrictions, "
    "Curtailment/Interruptions, Force Majeure and System Operating Factor",
]

_ALL_HEADERS = list(THROUGHPUT_HEADERS.values())
_HEADERS_WITHOUT_VOLUMES = [
    header
    for column, header in THROUGHPUT_HEADERS.items()
    if not column.endswith("_volume")
]

# The names and key points that the three export pipelines use in their reports.
CONTRACT_TERMS = {
    "enbridge_mainline": {
        "report_style": "benchmark_point",
        "company": "Enbridge Pipelines Inc.",
        "pipeline_name": "Enbridge Canadian Mainline system",
        "pipeline_id": "enbridge_mainline",
        "required_headers": _HEADERS_WITHOUT_VOLUMES,
        "benchmark_point": "ex-Gretna",
    },
    "keystone": {
        "report_style": "total_row",
        "company": "South Bow GP (Canada) Ltd.",
        "pipeline_name": "Keystone pipeline",
        "pipeline_id": "keystone",
        "required_headers": _ALL_HEADERS,
        "key_points": ["International boundary at or near Haskett, Manitoba"],
        "alias_label": "international boundary at or near haskett, manitoba",
        "alias_name": "haskett_border",
    },
    "transmountain": {
        "report_style": "system_row",
        "company": "Trans Mountain Pipeline ULC",
        "pipeline_name": "Trans Mountain pipeline",
        "pipeline_id": "trans_mountain",
        "required_headers": _ALL_HEADERS,
        "key_points": ["Burnaby", "Sumas", "Westridge", "system"],
    },
}

FEED_IDS = {name: feed_id for feed_id, name in enumerate(SOURCE_KINDS, start=1)}


def feeds(spark: SparkSession) -> DataFrame:
    """The ``feeds`` table. Each file is expected under its source's name, such as ``keystone.csv``."""
    rows = []
    for name, kind in SOURCE_KINDS.items():
        extensions = [".csv"] if kind == "throughput" else [".xlsx", ".xls"]
        rows.append(
            (
                FEED_IDS[name],
                name,
                kind,
                WESTERN_BASIN_ID,
                name + extensions[0],
                extensions,
            )
        )
    return spark.createDataFrame(rows, SCHEMAS["feeds"])


def feed_contracts(spark: SparkSession) -> DataFrame:
    """Build the ``feed_contracts`` table."""
    rows = [
        {"feed_id": FEED_IDS[name], "stock_reasons": BOILERPLATE_REASONS, **terms}
        for name, terms in CONTRACT_TERMS.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["feed_contracts"])
