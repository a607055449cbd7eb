"""Tests for column expressions against Python reference results. Malformed inputs are synthetic."""

import csv
import hashlib
import itertools
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from beatbook.functions import csv_text, dates, display
from beatbook.functions.confusion import confusion_metrics
from beatbook.functions.draws import hash_uniform
from beatbook.functions.rates import entropy_bits, wilson_interval
from beatbook.session import create_small_dataframe


def evaluate(spark, schema, rows, *expressions):
    results = create_small_dataframe(spark, rows, schema).select(*expressions).collect()
    return [row[0] if len(expressions) == 1 else tuple(row) for row in results]


def test_parse_date_matches_datetime_for_all_months_and_days(spark):
    def to_date_or_none(year, month, day):
        try:
            return datetime(year, month, day).date()
        except ValueError:
            return None

    date_parts = list(
        itertools.product((0, 1, 1900, 2000, 2023, 2024), range(14), range(33))
    )
    date_parts += [(year, 2, 29) for year in range(10_000)]
    rows = [
        (f"{month:02}/{day:02}/{year:04} 01:00:00 AM",)
        for year, month, day in date_parts
    ]
    assert evaluate(spark, "t string", rows, dates.parse_date(col("t"))) == [
        to_date_or_none(*parts) for parts in date_parts
    ]


@pytest.mark.parametrize(
    ("text", "time"),
    [
        ("01/02/2023 12:00:01 AM", datetime(2023, 1, 2, 0, 0, 1)),
        ("01/02/2023 12:59:59 pm", datetime(2023, 1, 2, 12, 59, 59)),
        ("01/02/2023 11:30:00 PM", datetime(2023, 1, 2, 23, 30)),
        ("03/12/2023 02:30:00 AM", datetime(2023, 3, 12, 2, 30)),
        ("01/02/2023 00:30:00 AM", None),
        ("01/02/2023 01:30:00 AM\n", None),
        ("2023-01-02 01:30:00", None),
        (None, None),
    ],
)
def test_parses_timestamps_as_wall_clock_time(spark, text, time):
    parsed = evaluate(
        spark,
        "t string",
        [(text,)],
        dates.parse_timestamp(col("t")),
        dates.parse_hour(col("t")),
    )
    assert parsed == [(time, time and time.hour)]


def test_elapsed_time_ignores_daylight_saving(spark):
    rows = [(datetime(2023, 3, 12, 1), datetime(2023, 3, 12, 4, 0, 0, 999_999))]
    elapsed = dates.seconds_between(col("a"), col("b"))
    assert evaluate(spark, "a timestamp_ntz, b timestamp_ntz", rows, elapsed) == [
        3 * 3600
    ]


def test_parse_csv_fields_matches_csv_module_on_truncated_lines(spark):
    fields = ["", "a", " b ", '""', '"c,d"', '"e ""f"", g"', '""""', "h\\", '"\\"']
    full_lines = [",".join(record) for record in itertools.product(fields, repeat=3)]
    lines = sorted(
        {line[:end] for line in full_lines for end in range(1, len(line) + 1)}
    )
    parse_expr = csv_text.parse_csv_fields(col("line"), "a string, b string, c string")
    actual = evaluate(spark, "line string", [(line,) for line in lines], parse_expr)
    expected = [(next(csv.reader([line])) + ["", ""])[:3] for line in lines]
    assert [[field or "" for field in row] for row in actual] == expected


def test_detects_malformed_quoting_at_any_line_length(spark):
    cases = {
        'a,"b""c",': True,
        '"' + '""x' * 200_000 + '"': True,
        'a"b': False,
        '"a"b': False,
        ' "a"': False,
    }
    actual = evaluate(
        spark,
        "line string",
        [(line,) for line in cases],
        csv_text.is_well_quoted(col("line")),
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        (
            "int",
            {
                "007": 7,
                "+7": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                " 7": None,
                "7.0": None,
                "٧": None,
            },
        ),
        (
            "bigint",
            {
                "0" * 30 + "5": 5,
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
            },
        ),
        (
            "boolean",
            {
                "TRUE": True,
                "fAlSe": False,
                "Y": None,
                "1": None,
                "true ": None,
                "falſe": None,
            },
        ),
    ],
)
def test_strict_cast_returns_null_for_invalid_values(spark, data_type, values):
    actual = evaluate(
        spark,
        "cell string",
        [(cell,) for cell in values],
        csv_text.strict_cast(col("cell"), data_type),
    )
    assert actual == list(values.values())


def test_hash_uniform_matches_hashlib_md5(spark):
    keys = [0, -5, 2**63 - 1]
    expected = [
        int(hashlib.md5(f"42:tag:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    ]
    assert (
        evaluate(
            spark, "k bigint", [(key,) for key in keys], hash_uniform(col("k"), "tag")
        )
        == expected
    )


def test_format_fraction_rounds_half_to_even(spark):
    cases = {
        (221_932, 793_073): "221,932 / 793,073 = 27.98%",
        (1, 800): "1 / 800 = 0.12%",
        (3, 800): "3 / 800 = 0.38%",
        (203, 20_000): "203 / 20,000 = 1.02%",
        (0, 5): "0 / 5 = 0.00%",
        (10**15, 10**15): "1,000,000,000,000,000 / 1,000,000,000,000,000 = 100.00%",
        (0, 0): None,
    }
    format_expr = display.format_fraction(col("a"), col("b"))
    assert evaluate(spark, "a bigint, b bigint", list(cases), format_expr) == list(
        cases.values()
    )


def test_format_text_bar_rounds_half_to_even(spark):
    bars = evaluate(
        spark,
        "share double",
        [(0.0,), (0.05,), (0.03,), (1.0,)],
        display.format_text_bar(col("share")),
    )
    assert bars == ["", "++", "++", "+" * 50]


def test_wilson_interval_and_entropy(spark):
    bounds = wilson_interval(col("rate"), col("n"))
    half_rate_ci, zero_rate_ci, null_rate_ci = evaluate(
        spark, "rate double, n bigint", [(0.5, 10), (0.0, 7), (None, 0)], *bounds
    )
    assert half_rate_ci == pytest.approx((0.2366, 0.7634), abs=1e-4)
    assert zero_rate_ci == (0.0, pytest.approx(0.3543, abs=1e-4))
    assert null_rate_ci == (None, None)
    entropies = evaluate(
        spark,
        "a bigint, b bigint",
        [(0, 4), (2, 4), (1, 4)],
        entropy_bits(col("a"), col("b")),
    )
    assert entropies == pytest.approx([0, 1, 0.811278], abs=1e-6)


@pytest.mark.parametrize(
    ("cells", "accuracy", "precision", "f1"),
    [
        ((5549, 93, 2030, 133), 0.7280, 0.6923, 0.6376),
        ((5641, 1, 1438, 725), 0.8156, 0.8528, 0.7802),
        ((5553, 89, 1082, 1081), 0.8500, 0.8610, 0.8337),
        ((3, 0, 1, 0), 0.75, 0.5625, 0.6429),
    ],
)
def test_metrics_of_known_confusion_matrices(spark, cells, accuracy, precision, f1):
    (metrics,) = evaluate(
        spark,
        "tn bigint, fp bigint, fn bigint, tp bigint",
        [cells],
        *confusion_metrics().values(),
    )
    assert metrics == pytest.approx(
        (sum(cells), accuracy, precision, accuracy, f1), abs=5e-5
    )
