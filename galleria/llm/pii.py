"""PII detection and redaction using only column expressions.

A regular expression finds candidate spans, a validator checks them, and nearby context keywords
raise or lower their score. The patterns are possessive and match only at the start of a run of
their characters, so they take linear time in the text length and need no backtracking stack.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria.llm.corpus import let, text_or_empty
from galleria.operators.frames import aliased_columns

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
_SCAN_BLOCK_SIZE = 128
_UTF32_BOM = b"\x00\x00\xfe\xff"

# Country codes from the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
_DNI_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

# Context keywords in English, German, French and Spanish.
_CARD_KEYWORDS = (
    "card|credit|debit|visa|mastercard|amex|payment|(?:kredit)?karte|carte|tarjeta"
)
_PHONE_KEYWORDS = (
    "phone|telephone|tel|mobile|call|fax|telefon|handy|téléphone|tél|teléfono|móvil"
)
_HOST_KEYWORDS = (
    "ip|ipv[46]|address|host|server|client|adresse|serveur|dirección|servidor"
)
_COMMERCE_KEYWORDS = "order|invoice|serial|tracking|isbn|sku|bestellung|rechnung|commande|facture|pedido|factura"

# Printed card formats: contiguous digits, or groups not within a longer run of equal-size groups.
_CARD_NUMBER_PATTERN = (
    r"(?:[0-9]{14,19}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5}"
    r"|(?<!\b[0-9]{4}[\x20-])[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![\x20-][0-9]{4}\b))(?!\w)"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Texts that do not contain ``trigger`` are skipped."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str = _COMMERCE_KEYWORDS
    trigger: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def add_digit(total: Column, position: Column) -> Column:
        value = (F.ascii(F.substring(digits, -position, 1)) - ord("0")) * (
            2 - position % 2
        )
        return total + F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check whether an account number without spaces has valid IBAN check digits (ISO 7064)."""

    def update_remainder(remainder: Column, position: Column) -> Column:
        character = F.substring(account, (position + 3) % F.length(account) + 1, 1)
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), update_remainder)
        == 1
    )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_iban(match: Column) -> Column:
    return let(F.replace(match, F.lit(" ")), passes_mod_97)


def _is_ipv6(match: Column) -> Column:
    """Require eight groups, or three to seven with one ``::``. Two look too much like source code."""
    n_groups, n_double_colons = (
        F.regexp_count(match, F.lit(pattern)) for pattern in ("[^:]+", ":(?=:)")
    )
    return F.when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _is_dni(match: Column) -> Column:
    """Validate a Spanish DNI or NIE check letter. An NIE's leading X, Y or Z maps to 0, 1 or 2."""
    number = _extract_digits(F.translate(F.left(match, F.lit(8)), "XYZ", "012")).cast(
        "int"
    )
    return match.endswith(F.substring(F.lit(_DNI_CHECK_LETTERS), number % 23 + 1, 1))


def _is_nir(match: Column) -> Column:
    """Validate a French social security number, whose check digits are 97 - (first 13 mod 97)."""
    number, check_digits = (
        F.substring(_extract_digits(match), *pos_len).cast("bigint")
        for pos_len in ((1, 13), (14, 2))
    )
    return check_digits == 97 - number % 97


def _iban_pattern() -> str:
    """Build the IBAN regex. The country code fixes the length, so the next word is never consumed."""
    alternatives = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{'|'.join(alternatives)})(?!\w)"


# These four stay above MIN_SCORE even with the negative context penalty.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        score=0.9,
        supporting="e-?mail|mailto|contact|write|kontakt|courriel|correo",
        doubting="example|placeholder",
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: F.forall(
            F.split(match, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        score=0.75,
        supporting=_HOST_KEYWORDS,
        doubting="version|release|build|section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        score=0.8,
        supporting=_CARD_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        score=0.75,
        supporting=_PHONE_KEYWORDS,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    # A card number next to a date or another number is part of a longer run that fails validation.
    Recognizer(
        "embedded_card",
        rf"(?=[0-9])(?:(?<=[0-9][\x20-]){_CARD_NUMBER_PATTERN}|(?<![\w.]){_CARD_NUMBER_PATTERN}(?=[\x20-][0-9]))",
        _is_card,
        score=0.6,
        supporting=_CARD_KEYWORDS,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        _is_iban,
        score=0.85,
        supporting="iban|account|bank|transfer|konto|compte|virement|cuenta",
    ),
    Recognizer(
        "dni",
        r"[0-9XYZ](?<![\w-].)[0-9]{7}-?[A-Z](?![\w-])",
        _is_dni,
        score=0.4,
        supporting="dni|nie|nif|documento|identidad|identity",
    ),
    Recognizer(
        "nir",
        r"[12](?<!\w.)(?:\x20?[0-9]{2}){3}(?:\x20?[0-9]{3}){2}\x20?[0-9]{2}(?!\w)",
        _is_nir,
        score=0.4,
        supporting="nir|insee|sécurité sociale|sécu|vitale|social security",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.3,
        supporting="ssn|social security",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9]\x20.)[0-9]{2,3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?!\w)",
        lambda match: F.length(_extract_digits(match)) == 10,
        score=0.3,
        supporting=_PHONE_KEYWORDS,
    ),
    Recognizer(
        "ipv6",
        r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?:::?\p{XDigit}{1,4}+){2,7}+(?:::)?+(?!:?\w)",
        _is_ipv6,
        score=0.6,
        supporting=_HOST_KEYWORDS,
        doubting="fingerprint|checksum|digest",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace ``spans`` with the start, end, kind and score of each PII match in ``text``.

    Offsets are 0-based code point positions, and the end is exclusive. Spans are sorted by start
    and then by ``rank``, the index of their recognizer. Matches of one kind are leftmost and
    non-overlapping; a match that fails validation is dropped entirely. Different kinds may overlap.
    A null or empty text has no spans, and each row is processed independently.
    """
    return docs.withColumn(
        "spans", _detect_spans(text_or_empty(), recognizers, min_score)
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the first span. Null texts and texts
    without matches are left unchanged.
    """
    text = F.col("text")
    redacted = let(
        _detect_spans(text_or_empty(), recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
            text
        ),
    )
    return docs.withColumn("text", redacted)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    span_arrays = []
    for trigger, group in groupby(
        enumerate(recognizers), lambda entry: entry[1].trigger
    ):
        candidates = F.concat(
            *(
                _find_validated_spans(text, recognizer, rank)
                for rank, recognizer in group
            )
        )
        span_arrays.append(_spans_if(text.rlike(trigger), candidates))
    return F.sort_array(
        F.filter(F.concat(*span_arrays), lambda span: span["score"] >= min_score)
    )


def _spans_if(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS_TYPE))


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's valid spans. Offsets are prefix sums of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            fields = aliased_columns(
                start=end - F.length(matches[i]),
                rank=F.lit(rank),
                end=end,
                kind=F.lit(recognizer.kind),
                score=_score_match(recognizer, gaps[i], gaps[i + 1]),
            )
            return F.when(recognizer.confirms(matches[i]), F.struct(*fields))

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.array_compact(
            F.transform(_prefix_scan(lengths, operator.add), build_span)
        )

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return _spans_if(
            F.size(matches) > 0, let(gaps, lambda gaps: build_spans(matches, gaps))
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    window_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    bonus = CONTEXT_BONUS * has_keyword(recognizer.supporting)
    penalty = NEGATIVE_CONTEXT_PENALTY * has_keyword(recognizer.doubting)
    return F.round(F.least(recognizer.score + bonus - penalty, F.lit(1.0)), 2)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing as UTF-32 for constant-time code point lookup."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            segment = F.concat(slice_text(max_ends[i], span["start"]), placeholder)
            return F.when(span["start"] >= max_ends[i], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: build_redacted_text(utf32, ends)),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative ints.

    Appending to an array copies it, so the values are scanned in blocks.
    """

    def scan(block: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(block, F.array(F.lit(0)).cast("array<int>"), append_next)

    def scan_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: scan(F.slice(values, start, _SCAN_BLOCK_SIZE))
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return F.transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda value: combine(carry, value)
            )

        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(carries, 1, F.size(blocks)), apply_carry)
        )

    return let(let(values, scan_blocks), merge_blocks)
