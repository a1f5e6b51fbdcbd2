"""Test the column-level parsing and normalization functions. The malformed inputs are synthetic boundary cases."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linefill.functions import dates, labels, numbers, text
from linefill.functions.coordinates import distance_km
from linefill.functions.headers import header_names
from tests.building import parse_utc
from tests.comparing import collect_by_key, collect_tuples


@pytest.fixture(scope="module")
def check(spark):
    def check_cases(function, cases):
        input_df = spark.createDataFrame([(value,) for value in cases], "value string")
        assert (
            dict(
                collect_tuples(
                    input_df.select("value", function("value").alias("result"))
                )
            )
            == cases
        )

    return check_cases


def test_text_functions_handle_unicode_whitespace(check):
    check(
        text.normalize_whitespace,
        {
            None: "",
            "": "",
            " a \t b\r\n": "a b",
            "a\xa0b ": "a b",
            "\x85": "",
            "a​b": "a​b",
        },
    )
    check(text.is_blank, {None: True, "": True, "\xa0\n": True, " x ": False})
    check(text.strip, {None: None, "\xa0 a \n b\r\n": "a \n b"})


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\n\v\f\r\xa0 aé-", max_size=6),
        min_size=100,
        max_size=200,
        unique=True,
    )
)
def test_normalize_whitespace_fast_path_preserves_results(check, values):
    expected = {value: " ".join(value.split()) for value in values}
    check(
        lambda column: text.normalize_whitespace(
            column, text.is_normalized_ascii(column)
        ),
        expected,
    )
    check(
        text.normalize_whitespace_or_null,
        {
            None: None,
            **{value: normalized or None for value, normalized in expected.items()},
        },
    )


def test_standardizes_labels(check):
    check(
        text.slugify,
        {
            None: None,
            "St. Anne (North)": "st_anne_north",
            "Rivière": "rivi_re",
            "--": "",
        },
    )
    check(
        labels.standardize_product,
        {
            None: None,
            "domestic light / ngl": "domestic_light_ngl",
            "Other/oil": "Other_oil",
        },
    )
    check(
        labels.standardize_trade_type,
        {
            "intracanada / export": "mixed_intracanada_export",
            "Intracanada / Export": "intracanada_export",
            None: None,
        },
    )


def test_number_parsers_accept_only_finite_ascii_decimals(check):
    valid_cases = {
        "3.8": 3.8,
        " +1e3\xa0": 1000.0,
        "-.5": -0.5,
        "7.": 7.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "12,5",
        "1_000",
        "1e999",
        "1 2",
        "٣",
        "1\0",
    ]
    invalid_inputs += [".", "-", "--1", "1-2", "1.2.3", "9" * 400]
    check(numbers.parse_number, valid_cases | dict.fromkeys(invalid_inputs))
    check(
        numbers.parse_integer,
        {"03": 3.0, " +8\n": 8.0, "9" * 30: 1e30, "3.0": None, "++3": None, None: None},
    )


def test_parse_iso_date_rejects_invalid_and_padded_dates(check):
    invalid_inputs = [
        "2026-02-30",
        "0000-01-01",
        " 2026-08-01",
        "2026-08-01\n",
        "2026/08/01",
        "2026-08",
        "26-08-01",
        None,
    ]
    check(
        dates.parse_iso_date,
        {"2026-8-1": date(2026, 8, 1), "0001-01-01": date(1, 1, 1)}
        | dict.fromkeys(invalid_inputs),
    )


def test_parse_month_label_formats_and_century_pivot(check):
    cases = {
        "Jan-68": date(2068, 1, 1),
        "JAN-69": date(1969, 1, 1),
        "dec-99": date(1999, 12, 1),
        "46261.5": date(2026, 8, 1),
        " 1 ": date(1899, 12, 1),
    }
    check(
        dates.parse_month_label,
        cases
        | dict.fromkeys([" Jan-25", "Sept-25", "Foo-25", "Jan-2025", "0", "1e9", None]),
    )


def test_parse_report_date_formats(check):
    cases = {
        "46261": "2026-08-27",
        "46261.375": "2026-08-27T09:00",
        "2026-04-05T21:30:15-06:30": "2026-04-06T04:00:15",
        "2026-04-05 21:30": "2026-04-05T21:30",
        "2026-04-05T25:30:00Z": "2026-04-05",
        "2026/9/5": "2026-09-05",
        "5TH sep 2026": "2026-09-05",
        "Issued  August\n21st, 2024": "2024-08-21",
        "Due 2026-02-30, sent March 2, 2026": "2026-03-02",
    }
    invalid_inputs = [
        "September 5 2026",
        "As at 9 July 2026",
        "2026-9/5",
        "Sept 5, 2026",
        "100000",
        "soon",
        "",
    ]
    check(
        dates.parse_report_date,
        {value: parse_utc(expected) for value, expected in cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


def test_parse_update_date_accepts_day_first_text_and_rejects_excel_serials(check):
    cases = {
        "DATA CURRENT AS OF 3 Feb 2024 (provisional)": "2024-02-03",
        "Table 7, last updated 22nd november 2025": "2025-11-22",
        "last\xa0updated\nFeb 29, 2024": "2024-02-29",
        "Last updated 1 June 2026, replacing 2026-05-04": "2026-05-04",
    }
    invalid_inputs = [
        "Last updated 29 Feb 2025",
        "Last updated in spring",
        "45123",
        "last updated May 6 2026",
    ]
    check(
        dates.parse_update_date,
        {value: parse_utc(expected) for value, expected in cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize(
    ("kind", "header", "name"),
    [
        ("throughput", " Throughput (1000 m3/d)\n", "throughput_1000_m3_d"),
        ("production", "AB  Non-Upgraded (est.)", "ab__non_upgraded_(est.)"),
        ("rail", "Volume\n(m³\xa0per day)", "volume_m3_per_day"),
        ("rail", "Ｆill-up (m3/d)", "fill-up_m3/d"),
    ],
)
def test_normalizes_header_names(spark, kind, header, name):
    headers_df = spark.createDataFrame(
        [(1, [header, None]), (2, None), (3, [])], "id int, headers array<string>"
    )
    normalized_df = headers_df.coalesce(1).withColumn(
        "names", header_names("headers", kind)
    )
    assert collect_by_key(normalized_df, "id", "names") == {
        1: [name, None],
        2: None,
        3: [],
    }


def test_distance_km(spark):
    def distance_between(*coordinates):
        return distance_km(*map(F.lit, coordinates))

    distances_df = spark.range(1).select(
        distance_between(53.5, -113.5, 53.5, -113.5),
        distance_between(0, 179.5, 0, -179.5),
        distance_between(90, 0, -90, 0),
    )
    assert tuple(distances_df.first()) == (
        0,
        pytest.approx(111.195, abs=1e-3),
        pytest.approx(20015.087, abs=1e-3),
    )
