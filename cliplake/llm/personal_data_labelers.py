"""PII candidate patterns and the labeling functions that vote on their matches.

A candidate is a struct with its ``kind``, its ``value``, and the text ``before`` and ``after`` it.
A labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy: their accuracies are
estimated from their agreement with each other.

Regex quantifiers are possessive or bounded, and patterns start only at token boundaries, to avoid
stack overflows and quadratic runtime on long texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(value, r"\A(.{4})(.*)", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder)
        == 1
    )


def _is_ip(value: Column) -> Column:
    return value.rlike(r"\A(0*(25[0-5]|2[0-4]\d|1?\d?\d)(\.|\z)){4}\z")


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(12, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class PiiKind:
    """A PII type whose candidates are the leftmost matches of ``pattern``.

    Only texts that match the prefilter regex ``needs`` are searched. A *base* kind has an
    ``is_valid`` validator: matches that pass are PII and the rest are dropped, regardless of the
    labeler votes.
    """

    name: str
    needs: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None


PII_KINDS = (
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z\d-]++(?:\.[A-Za-z\d-]++)++",
        isnotnull,
    ),
    PiiKind("ip", r"\d", r"(?<!\d)\d++\.\d++\.\d++\.\d++", _is_ip),
    PiiKind("card", r"\d", r"\d(?:[ -]?\d)++", _is_card),
    PiiKind("phone", r"\d", r"\+\d[ ().\d-]+\d", _is_phone),
    PiiKind(
        "local_phone",
        r"\d",
        r"(?<![\w+.-])(\(\d{2,5}\) ?|\d{2,5}[ .-])\d{3,4}[ .-]\d{3,4}\b",
    ),
    PiiKind("national_id", r"\d", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
    PiiKind(
        "iban", r"\d", r"(?<!\w)[A-Z]{2}\d\d( ?[A-Z\d]{4}){2,7}( ?[A-Z\d]{1,3})?(?!\w)"
    ),
    PiiKind("account", r"\d", r"(?<![\w.-])\d{8,19}(?![\w-])"),
    PiiKind(
        "birth_date", r"\d", r"(?<!\w)(\d\d?[./-]\d\d?[./-]\d{4}|\d{4}-\d\d-\d\d)(?!\w)"
    ),
    PiiKind("address", r"\d", r"(?<![\w.,-])\d{1,5}( \p{Lu}\p{Ll}{1,20}+){2,4}"),
    PiiKind(
        "secret",
        r"\d",
        r"(?<![\w+/-])(?=[\w+/-]{8})(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]++",
    ),
    PiiKind(
        "masked_email",
        r"at[\])]",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)\w++)++",
    ),
    PiiKind(
        "name",
        "",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++( \p{Lu}\.)? \p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll})",
    ),
)

# Gazetteers of common given names, family names and street suffixes, and of words indicating that
# a pair of capitalised words is a place, organisation or phrase rather than a person.
_GIVEN_NAMES = """
    ahmed alice ana andrea anna antonio barbara carlos carmen charles chris claire daniel david
    elena elizabeth emily emma fatima francesca françois george hans isabel james jane javier jean
    jennifer jessica john jose josé joseph juan julia karen klaus laura linda lisa lucas luis marco
    maria maría marie mary matthew michael miguel mohammed nicolas olga olivia patricia paul pedro
    peter pierre priya richard robert sarah sofia sophie stefan susan thomas ursula wei william
    wolfgang yuki
"""
_FAMILY_NAMES = """
    anderson becker bernard chen davis doe dubois durand fernandez fischer garcia garcía gonzalez
    hernandez ivanov jackson johnson jones khan kim kowalski kumar lee lopez lópez martin martinez
    meyer miller moore moreau müller nguyen patel perez rodriguez rossi sanchez schmidt schneider
    silva singh smith taylor thompson wagner wang weber williams wilson zhang
"""
_STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
_NON_PERSON_WORDS = """
    academy airport avenue bank bay center church city college company corporation county foundation
    group hospital hotel inc institute island lake license ltd museum new north park river road
    saint san santa school south station street the this united university west
"""


def _build_alternation(words: str) -> str:
    return f"(?iu:{'|'.join(words.split())})"


def _make_field_matcher(
    field: str, patterns_by_kind: Mapping[str, str]
) -> Callable[[Column], Column]:
    """Build a predicate that matches a candidate's ``field`` against the pattern for its kind.

    Each key may list several space-separated kinds.
    """

    def matches(candidate: Column) -> Column:
        result = lit(False)
        for kinds, pattern in patterns_by_kind.items():
            result |= candidate["kind"].isin(kinds.split()) & candidate[field].rlike(
                pattern
            )
        return result

    return matches


def _make_labeler(
    field: str,
    *,
    yes: Mapping[str, str] | None = None,
    no: Mapping[str, str] | None = None,
) -> Callable[[Column], Column]:
    def vote(candidate: Column) -> Column:
        is_negative, is_positive = (
            _make_field_matcher(field, patterns or {})(candidate)
            for patterns in (no, yes)
        )
        return when(is_negative, -1).when(is_positive, 1).otherwise(0)

    return vote


def _vote_by_checksum(candidate: Column) -> Column:
    kind = candidate["kind"]
    value = candidate["value"]
    iban_vote = when(_passes_mod_97(value), 1).otherwise(-1)
    return when(kind == "iban", iban_vote).when(kind == "card", 1).otherwise(0)


def _build_context_pattern(keywords: str) -> str:
    """Build a regex for a keyword followed by at most two short words before the candidate."""
    return rf"(?<!\p{{L}}){_build_alternation(keywords)}(\W{{1,3}}\p{{L}}{{1,7}}){{0,2}}\W{{0,4}}\z"


_NUMERIC_KINDS = "ip card phone local_phone national_id account"

LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_layout": _make_labeler(
        "value",
        yes={
            "email masked_email": r"[.\]) ][A-Za-z]{2,}\z",
            "ip": r"\d\d\.\d+\.",
            "card": r"\A(\d{13,19}|\d{4}([ -]\d{4,6}){2,3})\z",
            "phone": r"\A\+\d{1,3}[ .(-]",
            "local_phone": r"\A(\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}\z|\A\(?0[1-9]",
            "national_id": r"\A[0-8]",
            "secret": r"\A(AKIA[A-Z\d]{16}|gh[pousr]_\w{36}|AIza.{35}|sk[_-].{20,})\z",
        },
        no={
            "local_phone": r"\A[1-9]\d{0,2}([ .]\d{3}){2}\z",
            "national_id": r"\A(000|666|9)|-00-|0000\z",
            "birth_date": r"(?<!\d)(?!19|20)\d{4}|(?<!\d)(00|3[2-9]|[4-9]\d)(?!\d)",
        },
    ),
    "regex_checksum": _vote_by_checksum,
    "gazetteer_head": _make_labeler(
        "value",
        yes={
            "name email masked_email": rf"\A{_build_alternation(_GIVEN_NAMES)}[ ._@]",
            "card": r"\A(4|5[1-5]|2[2-7]|3[47]|6011|65)",
            "phone": r"\A\+(1|7|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[126]|9[0-5])",
            "iban": r"\A(AT|BE|CH|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|RO|SE)",
        },
        no={
            "email masked_email": r"(?i)\A(admin|info|no-?reply|sales|support|webmaster)\b",
            "ip": r"\A(0|10|127|192\.168|255)\.",
        },
    ),
    "gazetteer_tail": _make_labeler(
        "value",
        yes={
            "name": rf" {_build_alternation(_FAMILY_NAMES)}\z",
            "address": rf" {_build_alternation(_STREET_WORDS)}\b",
            "email masked_email": r"(?i)\b(gmail|gmx|hotmail|icloud|outlook|proton|yahoo)\b",
        },
    ),
    "gazetteer_impersonal": _make_labeler(
        "value",
        no={
            "name": rf"(\A| ){_build_alternation(_NON_PERSON_WORDS)}( |\z)",
            "secret": "(?i)example|placeholder|changeme|xxxx",
            "account local_phone national_id": r"\A\D?(123\D{0,2}45\D?6|(\d)(\D{0,2}\2){7})",
        },
    ),
    "context_before": _make_labeler(
        "before",
        yes={
            "email masked_email": _build_context_pattern(
                "contact correo courriel e-mail email mail write"
            ),
            "ip": _build_context_pattern("client host ip login"),
            "card account": _build_context_pattern(
                "account acct card carte compte cuenta konto passport tarjeta"
            ),
            "phone local_phone": _build_context_pattern(
                "call fax mobile phone tel telefon teléfono téléphone"
            ),
            "national_id": _build_context_pattern("security ssn taxpayer"),
            "iban": _build_context_pattern("account bank iban transfer"),
            "birth_date": _build_context_pattern(
                "birth birthday born dob geboren nacida nacido née"
            ),
            "address": _build_context_pattern(
                "address deliver live lives resides ship"
            ),
            "secret": _build_context_pattern(
                "apikey bearer key passwd password pwd secret token"
            ),
            "name": r"(?<!\p{L})(?iu:dear|dr|frau|herr|mme|mr|mrs|ms|name is|name:|señora?)\.? \z",
        },
        no={
            _NUMERIC_KINDS: _build_context_pattern(
                "build invoice isbn order part serial sku ticket version"
            ),
            "birth_date": _build_context_pattern(
                "accessed published released retrieved updated"
            ),
            "secret": _build_context_pattern(
                "checksum commit hash md5 revision sha1 sha256"
            ),
        },
    ),
    "context_after": _make_labeler(
        "after",
        yes={
            "name": r"\A(, aged|, \d\d,| \(born| was born| said| wrote| lives)",
            "address": r"\A,? (?i:apt|apartment|flat|suite)\b|\A, \p{Lu}\p{Ll}+,? [A-Z]{2} \d{5}",
        },
        no={
            _NUMERIC_KINDS: r"\A ?(?i:€|bytes|dollars|euros?|kg|km|people|tons|units|usd|views)(?!\p{L})",
            "secret": r"\A(@|\.(com|gif|html|jpg|js|org|pdf|png)\b)",
        },
    ),
}
