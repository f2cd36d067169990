"""Regex-based PII candidate generation, and format and context features for candidate spans.

Each generator finds its own leftmost non-overlapping matches, so spans from different generators
may overlap. Patterns use possessive quantifiers and start only at valid match boundaries, which
keeps matching linear and avoids stack overflows on texts that are one very long word or number.
"""

from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmart.llm.frames import let
from barmart.llm.pii.arrays import (
    SubstringFn,
    nested_literal,
    prefix_scan,
    with_fast_substring,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birthdate", "secret")

_CONTEXT_CHARACTERS = 32


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` whose matches are candidate spans of the given ``kind``.

    ``trigger`` is a prefilter regex: a text that does not match it cannot match ``pattern``.
    Matches of a ``base`` generator are validated by :func:`is_valid_base_span`, not by the model.
    """

    kind: str
    trigger: str
    pattern: str
    base: bool = False


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"[\[({](?i:at)[\])}]"
_OBFUSCATED_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?)"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", base=True
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", base=True),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)"
    ),
    CandidateGenerator(
        "card", _DIGIT, r"(?<!\w)(?:\d{12,19}+|\d{4}(?:[ -]\d{4,6}){2,3})(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"(?<![\w+(])[+(]?\d(?:[ ()./-]{0,2}+\d){6,14}(?!\w)"
    ),
    CandidateGenerator("ssn", _DIGIT, r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birthdate",
        _DIGIT,
        r"(?<![\w.])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![\w-])",
    ),
    CandidateGenerator(
        "secret",
        _DIGIT,
        r"(?<![\w-])(?=[\w-]{20})(?=[\d_-]*+[A-Za-z])[A-Za-z_-]*+\d[\w-]*+",
    ),
    CandidateGenerator(
        "email",
        _OBFUSCATED_AT,
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?{_OBFUSCATED_AT} ?[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
    ),
)

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|host|client|adresse|dirección",
    "card": "card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "birthdate": "born|birth|birthday|dob|geboren|geburtsdatum|née? le|naissance|nacimiento",
    "secret": "token|secret|password|passwd|key|apikey|bearer|passwort|contraseña",
}

# Keywords that typically precede a number or code that is not PII.
NEGATIVE_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|sku|part|ticket|item|version|build|commit|sha|md5|hash"
    "|checksum|digest|uuid|total|price|timestamp|rechnung|bestellung|commande|facture|pedido"
)

_CHAR_COUNT_PATTERNS = (
    r"\d",
    "[a-z]",
    "[A-Z]",
    "[g-zG-Z]",
    " ",
    "-",
    r"\.",
    "/",
    ":",
    "_",
    r"\(",
)
_SHAPE_PATTERNS = (
    r"^\+",
    r"^\(?0",
    "^[3-6]",
    r"^(19|20)\d\d\D|\D(19|20)\d\d$",
    r"^\d{1,3}([ .]\d{3})+$",
    r"^\d+(\.\d{1,3}){3}$",
    r"\d{3}\)?[ .-]\d{3}[ .-]\d{4}$",
    r"\d{3}-\d{4} \d",
    r"^\d{4}([ -]\d{4}){3}$",
    "^(AKIA|gh[pos]_|sk[_-]|xox[bp]-)",
    "::",
)
_LEFT_CONTEXT_PATTERNS = (
    rf"(?<!\p{{L}})({NEGATIVE_KEYWORDS})(?!\p{{L}})",
    r"[=:] ?[\"']?$",
    "[$€£#] ?$",
    r"\d\W?$",
    "/$",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^ ?([$€£](?![$€£])|(eur|usd|km|kg|ms|bytes|people)(?!\p{L}))",
    r"^\W?\d",
)


def find_candidate_spans(text: Column) -> Column:
    """Return the matches of all generators in a text as an array of spans.

    Each span has ``kind``, ``base``, ``start``, an exclusive ``end``, ``value``, and the lowercased
    context ``before`` and ``after`` it. Offsets are in code points.
    """
    generators_schema = "array<struct<kind:string,pattern:string,base:boolean>>"
    triggered_groups = (
        F.when(
            text.rlike(trigger),
            nested_literal([g._asdict() for g in group], generators_schema),
        )
        for trigger, group in groupby(GENERATORS, lambda generator: generator.trigger)
    )
    generators = F.flatten(F.array_compact(F.array(*triggered_groups)))
    matches = F.flatten(
        F.array_compact(F.transform(generators, lambda g: _find_matches(text, g)))
    )

    def add_context(span: Column, substring: SubstringFn) -> Column:
        before = substring(
            F.greatest(span["start"] - _CONTEXT_CHARACTERS, F.lit(0)), span["start"]
        )
        after = substring(span["end"], span["end"] + _CONTEXT_CHARACTERS)
        return span.withField("before", F.lower(before)).withField(
            "after", F.lower(after)
        )

    def add_context_to_spans(spans: Column) -> Column:
        enriched = with_fast_substring(
            text,
            lambda substring: F.transform(spans, lambda s: add_context(s, substring)),
        )
        return F.when(F.size(spans) > 0, enriched).otherwise(F.array())

    return let(matches, add_context_to_spans)


def is_valid_base_span(span: Column) -> Column:
    """Check whether a match of a base generator passes the validation rule for its kind."""
    kind, value = span["kind"], span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets_in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", F.coalesce(octets_in_range, F.lit(False)))
        .when(kind == "card", let(digits, _is_card_number))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def features(span: Column) -> Column:
    """Build the integer feature vector of a span from its kind, format and context."""
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )
    keyword_patterns = {
        name: rf"(?<!\p{{L}})({keywords})(?!\p{{L}})"
        for name, keywords in CONTEXT_KEYWORDS.items()
    }
    feature_columns = [
        *(kind == name for name in KINDS),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        let(F.regexp_replace(value, "[^0-9]", ""), _is_card_number),
        F.regexp_like(
            before, nested_literal(keyword_patterns, "map<string,string>")[kind]
        ),
        *(before.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(after.rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
    ]
    return F.array(*(feature.cast("int") for feature in feature_columns))


def _find_matches(text: Column, generator: Column) -> Column:
    """Return the spans matched by one generator, or null if there are none.

    Offsets are the cumulative lengths of the matches and the gaps between them.
    """

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            generator["kind"].alias("kind"),
            generator["base"].alias("base"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, generator["pattern"]), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(strides, lambda acc, stride: acc + stride)
        return F.when(F.size(values) > 0, F.zip_with(values, ends, build_span))

    return let(F.regexp_extract_all(text, generator["pattern"], 0), locate_matches)


def _is_card_number(digits: Column) -> Column:
    """Check whether a digit string has 12 to 19 digits and a valid Luhn checksum."""

    def add_luhn_digit(acc: Column, position: Column) -> Column:
        digit = F.substring(digits, -position, 1).cast("int")
        doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return acc + F.when(position % 2 == 0, doubled).otherwise(digit)

    checksum = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_luhn_digit
    )
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)
