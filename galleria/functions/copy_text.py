"""Spark SQL expressions to validate, decode and encode each column type in COPY text format."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from galleria.model import MONEY_TYPE, RANGE_TYPE, RATE_TYPE

NULL_FIELD = r"r'\N'"
INTEGER_PATTERN = r"-?[0-9]+"


@dataclass(frozen=True)
class TextFormat:
    """The COPY text format of one data type.

    A field is valid if it matches ``pattern`` and ``parse`` returns a non-null value. The stricter
    ``safe_pattern`` covers common values and matches only valid fields. ``parse`` and ``render``
    are SQL templates in which ``{0}`` is the text field or the typed value, respectively.
    """

    pattern: str
    safe_pattern: str
    parse: str
    render: str = "string({0})"


def _build_replace_sql(*replacements: tuple[str, str]) -> str:
    template = "{0}"
    for old, new in replacements:
        template = f"replace({template}, '{old}', '{new}')"
    return template


def _integer_format(data_type: str, safe_digits: int) -> TextFormat:
    safe_pattern = rf"-?[0-9]{{1,{safe_digits}}}+"
    return TextFormat(
        INTEGER_PATTERN, safe_pattern, parse=f"try_cast({{0}} AS {data_type})"
    )


# (control character, escape sequence) pairs, as written inside SQL string literals.
_CONTROL_ESCAPES = ((r"\t", r"\\t"), (r"\n", r"\\n"), (r"\r", r"\\r"))
_ESCAPE_SQL = _build_replace_sql((r"\\", r"\\\\"), *_CONTROL_ESCAPES)

# Fields never contain a raw tab, so backslash-tab is a safe placeholder for an escaped backslash
# while the other escapes are decoded. This makes chained replacements match left-to-right decoding.
_UNESCAPE_SQL = _build_replace_sql(
    (r"\\\\", r"\\\t"),
    *((escape, raw) for raw, escape in _CONTROL_ESCAPES),
    (r"\\\t", r"\\"),
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SAFE_DATE_PATTERN = (
    r"[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8]|(?<!02-)(?:29|30))"
)
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?[+-][0-9]{2}(?::[0-9]{2})?"
_SAFE_TIME_PATTERN = (
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6}+)?"
    r"[+-](?:0[0-9]|1[0-4])(?::[0-5][0-9])?"
)
_HEX_PATTERN = r"\\\\x(?:[0-9a-fA-F]{2})*+"
_UTC_TIMESTAMP_NTZ_SQL = (
    "timestampadd(MICROSECOND, unix_micros({0}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
)
_RANGE_BOUNDS_SQL = "split(translate({0}, '[)', ''), ',')"

TEXT_FORMATS = {
    "string": TextFormat(r"(?s:.*+)", r"[^\t]*+", parse="{0}", render=_ESCAPE_SQL),
    "bigint": _integer_format("bigint", safe_digits=18),
    "int": _integer_format("int", safe_digits=9),
    "smallint": _integer_format("smallint", safe_digits=4),
    "boolean": TextFormat(
        "[tf]", "[tf]", parse="({0} = 't')", render="if({0}, 't', 'f')"
    ),
    RATE_TYPE: TextFormat(
        r"-?[0-9]+(?:\.[0-9]+)?",
        r"-?[0-9]{1,5}+(?:\.[0-9]{1,4}+)?",
        parse=f"try_cast({{0}} AS {RATE_TYPE})",
    ),
    MONEY_TYPE: TextFormat(
        r"-?\$(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})++)\.[0-9]{2}",
        r"-?\$[0-9]{1,3}+(?:,[0-9]{3}){0,4}+\.[0-9]{2}",
        parse=f"try_cast({_build_replace_sql(('$', ''), (',', ''))} AS {MONEY_TYPE})",
        render="if({0} < 0, '-$', '$')"
        " || if(abs({0}) < 1000, string(abs({0})), format_number(abs({0}), 2))",
    ),
    "date": TextFormat(
        _DATE_PATTERN, _SAFE_DATE_PATTERN, parse="try_cast({0} AS date)"
    ),
    "timestamp": TextFormat(
        f"{_DATE_PATTERN} {_TIME_PATTERN}",
        f"{_SAFE_DATE_PATTERN} {_SAFE_TIME_PATTERN}",
        parse="try_cast({0} AS timestamp_ltz)",
        render=f"string({_UTC_TIMESTAMP_NTZ_SQL}) || '+00'",
    ),
    "binary": TextFormat(
        _HEX_PATTERN,
        _HEX_PATTERN,
        parse="unhex(substring({0}, 4))",
        render=r"r'\\x' || translate(hex({0}), 'ABCDEF', 'abcdef')",
    ),
    RANGE_TYPE: TextFormat(
        r"\[(?:-?[0-9]+)?,(?:-?[0-9]+)?\)",
        r"\[[0-9]{0,9}+,[0-9]{0,9}+\)",
        parse=f"""CASE WHEN forall({_RANGE_BOUNDS_SQL}, b -> b = '' OR try_cast(b AS int) IS NOT NULL)
                       THEN struct(try_cast(get({_RANGE_BOUNDS_SQL}, 0) AS int) AS lower,
                                   try_cast(get({_RANGE_BOUNDS_SQL}, 1) AS int) AS upper) END""",
        render="'[' || nvl(string({0}.lower), '') || ',' || nvl(string({0}.upper), '') || ')'",
    ),
}


def type_code(data_type: str) -> int:
    """Return a type's integer code (0 for string), for checks where the type varies by row."""
    return list(TEXT_FORMATS).index(data_type)


def is_safe_line_sql(line: str, type_codes: Iterable[int]) -> str:
    """Build a SQL check that a line has one field per type code.

    Each field must be the null marker or match its type's ``safe_pattern``.
    """
    formats = list(TEXT_FORMATS.values())
    line_pattern = r"\t".join(
        rf"(?:{formats[code].safe_pattern}|\\N)" for code in type_codes
    )
    return rf"{line} RLIKE r'\A{line_pattern}\z'"


def is_valid_sql(text: str, code_expr: str) -> str:
    """Build a SQL check that non-null ``text`` matches and parses as the type in ``code_expr``."""
    branches = (
        rf"WHEN {code} THEN {text} RLIKE r'\A{text_format.pattern}\z'"
        f" AND {text_format.parse.format(text)} IS NOT NULL"
        for code, text_format in enumerate(TEXT_FORMATS.values())
    )
    return f"CASE {code_expr} {' '.join(branches)} END"


def parse_sql(text: str, data_type: str) -> str:
    """Build SQL that parses valid ``text`` with no escape sequences. Null input yields null."""
    return TEXT_FORMATS[data_type].parse.format(text)


def decode_sql(field: str, data_type: str) -> str:
    """Build SQL that decodes a valid field. The null marker and missing fields yield null."""
    value = parse_sql(field, data_type)
    if data_type == "string":
        value = rf"if(contains({field}, '\\'), {_UNESCAPE_SQL.format(field)}, {field})"
    return f"CASE WHEN {field} != {NULL_FIELD} THEN {value} END"


def encode_sql(column: str, data_type: str) -> str:
    """Build SQL that encodes a column as a COPY field. This is the inverse of ``decode_sql``."""
    return f"if({column} IS NULL, {NULL_FIELD}, {TEXT_FORMATS[data_type].render.format(column)})"
