"""Tests for column functions: COPY text encoding, seeded random values, dates and money."""

import random
import re
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.copy_text import (
    TEXT_FORMATS,
    decode_sql,
    encode_sql,
    is_safe_line_sql,
    is_valid_sql,
    type_code,
)
from galleria.functions.dates import utc_date, utc_month
from galleria.functions.draws import SeededRandom
from galleria.functions.money import discounted_price
from galleria.functions.text import normalize_email
from tests.support import (
    ARROW_TYPES,
    assert_frequencies,
    empirical_distribution,
    collect_sorted_tuples,
    utc,
)


def integers(bits):
    return st.integers(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


def decimals(precision, scale):
    return st.integers(1 - 10**precision, 10**precision - 1).map(
        lambda n: Decimal(n).scaleb(-scale)
    )


_OPTIONAL_BOUND = st.none() | integers(32)
VALUES = {
    "string": st.text() | st.text("\\\t\n\rtnrN."),
    "bigint": integers(64),
    "int": integers(32),
    "smallint": integers(16),
    "boolean": st.booleans(),
    model.RATE_TYPE: decimals(9, 4),
    model.MONEY_TYPE: decimals(19, 2),
    "date": st.dates(),
    "timestamp": st.datetimes(timezones=st.just(timezone.utc)),
    "binary": st.binary(),
    model.RANGE_TYPE: st.fixed_dictionaries(
        {"lower": _OPTIONAL_BOUND, "upper": _OPTIONAL_BOUND}
    ),
}

# (data type, value, expected COPY text) cases covering each type.
EXAMPLES = [
    ("string", "a\tb\\N\r\n", r"a\tb\\N\r\n"),
    ("string", "", ""),
    ("bigint", -(2**63), "-9223372036854775808"),
    ("int", 2**31 - 1, "2147483647"),
    ("smallint", 32_767, "32767"),
    ("boolean", False, "f"),
    (model.RATE_TYPE, Decimal("99999.9999"), "99999.9999"),
    (model.MONEY_TYPE, Decimal("-5"), "-$5.00"),
    (model.MONEY_TYPE, Decimal("99999999999999999.99"), "$99,999,999,999,999,999.99"),
    ("date", date(1984, 2, 29), "1984-02-29"),
    ("timestamp", utc(2025, 2, 28, 23, 56, 57, 250_000), "2025-02-28 23:56:57.25+00"),
    ("timestamp", utc(2025, 4, 30), "2025-04-30 00:00:00+00"),
    ("binary", b"\x00\xfe", r"\\x00fe"),
    (model.RANGE_TYPE, {"lower": None, "upper": 2**31 - 1}, "[,2147483647)"),
]


def evaluate_expressions(spark, values, data_type, *expressions):
    """Load ``values`` into column ``x`` and return one tuple of expression results per row."""
    df = spark.createDataFrame(
        pa.table({"x": pa.array(values, ARROW_TYPES[data_type])})
    )
    columns = (F.expr(expr) if isinstance(expr, str) else expr for expr in expressions)
    table = df.select(
        *(column.alias(f"c{n}") for n, column in enumerate(columns))
    ).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize("data_type, value, text", EXAMPLES)
def test_encodes_values_as_copy_text(spark, data_type, value, text):
    encoded = evaluate_expressions(
        spark, [value, None], data_type, encode_sql("x", data_type)
    )
    assert encoded == [(text,), (r"\N",)]


@pytest.mark.parametrize("data_type", TEXT_FORMATS)
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_encode_decode_round_trip(spark, data_type, data):
    values = data.draw(st.lists(VALUES[data_type], min_size=40, max_size=60))
    fields = [
        text
        for (text,) in evaluate_expressions(
            spark, values, data_type, encode_sql("x", data_type)
        )
    ]
    assert not any(re.search("[\t\n\r]", field) for field in fields)
    is_valid = is_valid_sql("x", str(type_code(data_type)))
    decoded = evaluate_expressions(
        spark, fields, "string", is_valid, decode_sql("x", data_type)
    )
    assert decoded == [(True, value) for value in values]


def test_escapes_are_decoded_left_to_right(spark):
    fields = [
        "".join(chars)
        for length in range(6)
        for chars in product("\\tnNq", repeat=length)
    ]
    escapes = {"t": "\t", "n": "\n", "\\": "\\"}
    expected = [
        (
            None
            if field == r"\N"
            else re.sub(r"\\([tn\\])", lambda match: escapes[match[1]], field)
        )
        for field in fields
    ]
    assert evaluate_expressions(
        spark, fields, "string", decode_sql("x", "string")
    ) == list(zip(expected))


@pytest.mark.parametrize(
    "data_type, text", [(type_name, text) for type_name, _, text in EXAMPLES[2:]]
)
def test_fast_path_never_accepts_invalid_field(spark, data_type, text):
    # Fuzz a valid field with random mutations to produce synthetic corrupt input.
    rng = random.Random(1)
    fields = {text}
    for _ in range(6_000):
        field = text
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(field) + 1)
            replacement = rng.choice([*"0123456789" * 2, *"-+.,:$ tf", ""])
            field = (
                field[:index]
                + replacement
                + field[index + rng.choice([0, 1, 1, 1, 4]) :]
            )
        fields.add(field)
    code = type_code(data_type)
    checks = is_safe_line_sql("x", [code]), is_valid_sql("x", str(code))
    results = set(evaluate_expressions(spark, list(fields), "string", *checks))
    assert (True, False) not in results
    assert {(True, True), (False, False)} <= results


def test_long_fields_are_fully_validated(spark):
    fields = [r"\\x" + "ab" * 200_000, r"\\x" + "ab" * 200_000 + "a"]
    code = type_code("binary")
    checks = is_safe_line_sql("x", [code]), is_valid_sql("x", str(code))
    assert evaluate_expressions(spark, fields, "string", *checks) == [
        (True, True),
        (False, False),
    ]


def test_timestamp_decoding_applies_utc_offset(spark):
    fields = ["2018-03-14 06:52:31.662986+01", "2025-12-31 23:00:00-05:30"]
    expected = [(datetime.fromisoformat(field),) for field in fields]
    assert (
        evaluate_expressions(spark, fields, "string", decode_sql("x", "timestamp"))
        == expected
    )


def test_date_functions_use_utc(spark):
    timestamps = [
        utc(1969, 12, 31, 23, 59, 59, 999_999),
        utc(2025, 1, 31, 23),
        utc(2025, 2, 1),
    ]
    assert evaluate_expressions(
        spark, timestamps, "timestamp", utc_date("x"), utc_month("x")
    ) == [
        (timestamp.date(), timestamp.date().replace(day=1)) for timestamp in timestamps
    ]


def test_discounted_price_rounds_half_to_even(spark):
    prices = [
        Decimal("0.05"),
        Decimal("0.15"),
        Decimal("-0.15"),
        Decimal("99999999999999999.99"),
    ]
    discounted = evaluate_expressions(
        spark, prices, model.MONEY_TYPE, discounted_price(F.col("x"), F.lit(10))
    )
    assert [str(price) for (price,) in discounted] == [
        "0.04",
        "0.14",
        "-0.14",
        "89999999999999999.99",
    ]


def test_placeholder_emails_normalize_to_null(spark):
    # Synthetic email addresses.
    emails = [" Ünal@Mail.Example ", "x@y.INVALID ", " ", None]
    normalized = evaluate_expressions(spark, emails, "string", normalize_email("x"))
    assert normalized == [("ünal@mail.example",), (None,), (None,), (None,)]


def test_seeded_random_values_are_uniform_and_independent(spark):
    rng = SeededRandom(1, "id")
    other_rng = SeededRandom(2, "id")
    bucket = F.floor(rng.uniform("b") * 4)
    columns = rng.below("a", 3), bucket, other_rng.below("a", 3), rng.one_of("c", "xy")
    samples = collect_sorted_tuples(
        spark.range(20_000).select(*columns).toDF("a", "b", "c", "d")
    )
    assert_frequencies(
        samples, empirical_distribution(product(range(3), range(4), range(3), "xy"))
    )
