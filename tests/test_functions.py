from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull

from swellhouse.functions import angles, payloads, times
from swellhouse.functions.curves import Knot, score_curve
from swellhouse.functions.reciprocals import compute_poles, reciprocal_factors
from tests.rows import make_df


def evaluate_column(spark, schema, inputs, column):
    """Evaluate a column expression for each input and return the results in input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [row[0] for row in make_df(spark, schema, rows).select(column).collect()]


def assert_column_results(spark, schema, column, cases):
    assert (
        dict(zip(cases, evaluate_column(spark, schema, cases, column), strict=True))
        == cases
    )


def test_angle_between_returns_smallest_angle_for_any_input(spark):
    cases = {(350, 10): 20, (0, 180): 180, (725, 5): 0, (-999, 0): 81, (None, 5): None}
    assert_column_results(
        spark, "a DOUBLE, b DOUBLE", angles.angle_between("a", "b"), cases
    )


def test_signed_angle_difference_includes_minus_180_and_excludes_180(spark):
    assert_column_results(
        spark,
        "a DOUBLE, b DOUBLE",
        angles.signed_angle_difference("a", "b"),
        {(350, 10): 20, (10, 350): -20, (0, 180): -180},
    )


def test_arc_midpoint_handles_wraparound(spark):
    assert_column_results(
        spark,
        "a DOUBLE, b DOUBLE",
        angles.arc_midpoint("a", "b"),
        {(300, 20): 340, (270, 315): 292.5, (0, 360): 180},
    )


def test_compass_sector_lower_bound_is_inclusive(spark):
    assert_column_results(
        spark,
        "a DOUBLE",
        angles.compass_sector("a", 16),
        {348.75: 0, 348.7: 15, 11.25: 1, 360: 0, 0: 0},
    )


def test_vector_bearing_is_null_for_near_zero_vector(spark):
    cases = {(1, 0): 90, (-1e-17, 1): 0, (1e-9, -1e-9): None}
    assert_column_results(
        spark,
        "east DOUBLE, north DOUBLE",
        angles.vector_bearing("east", "north"),
        cases,
    )


def test_parse_iso_time_is_strict(spark):
    valid_cases = {
        "2025-03-30T02:30": datetime(2025, 3, 30, 2, 30),
        "2025-03-30T02:30Z": datetime(2025, 3, 30, 2, 30),
        "2025-03-30T02:30+05:45": datetime(2025, 3, 29, 20, 45),
        "2025-03-30T02:30:01-00:30": datetime(2025, 3, 30, 3, 0, 1),
        "2024-02-29T23:59:59.123456Z": datetime(2024, 2, 29, 23, 59, 59, 123456),
    }
    invalid_inputs = [
        None,
        "",
        "NaT",
        "2025-03-30",
        "2025-03-30 02:30",
        "2025-02-29T00:00",
        "2025-03-30T24:00",
        "2025-03-30T02:30:60",
        "2025-03-30T02:30:00.1234567",
        "2025-03-30T02:30+0200",
        "2025-03-30T02:30+24:00",
        " 2025-03-30T02:30",
        "2025-03-30T02:30\n",
    ]
    assert_column_results(
        spark,
        "text STRING",
        times.parse_iso_time("text"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_iso_time_can_ignore_utc_offset(spark):
    cases = {"2025-03-30T02:30:00+02:00": datetime(2025, 3, 30, 2, 30)}
    assert_column_results(
        spark, "text STRING", times.parse_iso_time("text", apply_offset=False), cases
    )


def test_parse_iso_date_is_strict(spark):
    cases = {
        "2025-04-01": date(2025, 4, 1),
        "2025-4-1": None,
        "2025-04-31": None,
        "2025-04-01T00:00": None,
    }
    assert_column_results(spark, "text STRING", times.parse_iso_date("text"), cases)


def test_local_day_start_handles_dst_transitions(spark):
    cases = {
        (date(2025, 3, 30), "Atlantic/Azores"): datetime(2025, 3, 30, 1),
        (date(2025, 10, 26), "Atlantic/Azores"): datetime(2025, 10, 26, 1),
        (date(2025, 3, 30), "Europe/Madrid"): datetime(2025, 3, 29, 23),
        (date(2025, 4, 6), "Australia/Sydney"): datetime(2025, 4, 5, 13),
        (date(2025, 4, 1), "Asia/Colombo"): datetime(2025, 3, 31, 18, 30),
    }
    assert_column_results(
        spark, "day DATE, zone STRING", times.local_day_start("day", "zone"), cases
    )


def test_is_json_requires_single_complete_value(spark):
    valid_json = ['{"a": 1}', " [1, 2] ", "null", "3", '"text"']
    invalid_json = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        "<html>",
    ]
    invalid_json += [
        '{}],"x":[1',
        '{}],"closed":true}',
        "{}]}}",
        '{}]},"parts":{"x":[{}',
        '{}],"end ":[]}}',
    ]
    assert_column_results(
        spark,
        "text STRING",
        payloads.is_json("text"),
        dict.fromkeys(valid_json, True) | dict.fromkeys(invalid_json, False),
    )


def test_parse_json_returns_null_on_schema_mismatch(spark):
    cases = {
        '{"a": 1, "other": []}': True,
        "{}": True,
        '[{"a": 1}]': False,
        '{"a": "1"}': False,
        '{"a": "NaN"}': False,
    }
    assert_column_results(
        spark,
        "text STRING",
        isnotnull(payloads.parse_json("text", "STRUCT<a DOUBLE>")),
        cases,
    )


def test_score_curve_handles_equal_unsorted_and_null_thresholds(spark):
    curve = score_curve("x", [Knot("a", 20), Knot("b", 100), Knot("c", 60)], beyond=0)
    cases = {
        (1.5, 1, 2, 3): 60,
        (1, 1, 1, 3): 20,
        (2, 1, 1, 3): 80,
        (2.5, 2, 1, 3): 70,
        (9, 1, 2, 3): 0,
        (0, 1, 2, None): None,
        (None, 1, 2, 3): None,
    }
    assert evaluate_column(
        spark, "x DOUBLE, a DOUBLE, b DOUBLE, c DOUBLE", cases, curve
    ) == pytest.approx(list(cases.values()))


@pytest.mark.parametrize(
    ("least", "greatest", "most_poles"), [(1, 1, 1), (0.1, 10, 30), (1e-6, 1e6, 135)]
)
def test_reciprocal_factors_dot_product_approximates_reciprocal_of_sum(
    spark, least, greatest, most_poles
):
    values = np.geomspace(least, greatest, 200)
    poles = compute_poles(least, greatest)
    factors = np.array(
        evaluate_column(
            spark, "x DOUBLE", values.tolist(), reciprocal_factors("x", poles)
        )
    )
    assert len(poles) <= most_poles
    assert np.abs(factors @ factors.T * np.add.outer(values, values) - 1).max() < 1e-14
