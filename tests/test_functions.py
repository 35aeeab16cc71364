from datetime import date

import pytest
from pyspark.sql.functions import col

from creditloom.functions import bands, numbers, text
from creditloom.sources.schemas import create_literal_df

# The malformed values are synthetic test data.
CASES = {
    "percent": (
        text.parse_percent,
        "string",
        {" 13.5% ": 13.5, "7": 7.0, "-.5%%": -0.5, "1e1": 10.0}
        | dict.fromkeys(["", "n/a", "NaN", "Infinity", "1e999", None])
        | dict.fromkeys(["13,5%", "5d", "0x1p3", "5\n"]),
    ),
    "month": (
        text.parse_month,
        "string",
        {"Dec-2015": date(2015, 12, 1), "jAN-2007": date(2007, 1, 1)}
        | dict.fromkeys(
            ["Sept-2015", "Dec-15", " Dec-2015", "Dec-2015\n", "Abc-2015", "", None]
        ),
    ),
    "integer": (
        text.first_integer,
        "string",
        {
            " 36 months": 36,
            "60 Months (5 yr)": 60,
            "n/a": None,
            "99999999999": None,
            "٣٦": None,
        },
    ),
    "currency": (
        text.currency_text,
        numbers.MONEY,
        {
            "-1245000.00": "$-1.25M",
            "1000000": "$1.00M",
            "999999.99": "$1000.0K",
            "48000": "$48.0K",
            "1050": "$1.1K",
            "999.50": "$1000",
            "-0.40": "$0",
            None: "N/A",
        },
    ),
    "risk tier": (
        bands.risk_tier,
        "double",
        {
            0.0: "Low",
            0.2499: "Low",
            0.25: "Medium",
            0.5: "High",
            0.75: "Very High",
            None: None,
        },
    ),
    "computed risk tier": (
        lambda value: bands.risk_tier(value, numbers.EPSILON),
        "double",
        {0.25 - 1e-12: "Medium", 0.25 - 1e-6: "Low"},
    ),
    "income band": (
        bands.income_band,
        numbers.MONEY,
        {"39999.99": "Low (<40K)", "40000": "Mid (40-75K)", "120000": "High (120K+)"},
    ),
    "grade bucket": (
        bands.grade_bucket,
        "string",
        {
            "B": "Grade_AB",
            "C": "Grade_CD",
            "G": "Grade_EG",
            "b": "Grade_EG",
            None: "Grade_EG",
        },
    ),
    "clip": (
        lambda name: numbers.clip(col(name), 10.0),
        "double",
        {11.0: 10.0, -11.0: -10.0, 3.0: 3.0, None: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    function, data_type, expected = CASES[case]
    input_df = create_literal_df(spark, zip(expected), {"value": data_type})
    results = [row[0] for row in input_df.select(function("value")).collect()]
    assert dict(zip(expected, results)) == expected
