"""Regex patterns that generate candidate PII spans, and labeling functions that vote on them.

The labelers read a candidate's ``kind`` and ``value`` columns and its ``before`` and ``after``
context. Patterns are anchored to the start of a run of matching characters and use possessive
quantifiers to avoid backtracking, so they run in linear time with low stack usage on any input.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    least,
    length,
    lit,
    regexp_replace,
    reverse,
    size,
    split,
    translate,
    when,
)


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


KINDS = ("email", "ip", "card", "phone", "national_id", "secret", "name")
LABELERS = ("layout", "arithmetic", "gazetteer", "context")

# Gazetteers: common names, and common prefixes and suffixes of addresses, numbers and keys.
GIVEN_NAMES = _regex_alternation(
    "Ahmed Alexander Alice Amanda Andrew Anthony Antonio Barbara Brian Camille Carlos Carmen "
    "Catherine Charles Christopher Claire Daniel David Dmitri Edward Elizabeth Emily Emma Fatima "
    "François George Giovanni Hannah Hans Helen Hiroshi Isabel Ivan Jacques James Jane Javier Jean "
    "Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa "
    "Lucía Luis Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel Mohammed "
    "Monika Nancy Nicolas Olga Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre Priya Rahul "
    "Richard Robert Sabine Sandra Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang"
)
FAMILY_NAMES = _regex_alternation(
    "Anderson Becker Bernard Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García "
    "González Harris Hernández Hoffmann Ivanov Jackson Johnson Jones Khan Kumar Lefebvre López "
    "Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez Robinson Rodríguez Rossi "
    "Sánchez Schmidt Schneider Silva Singh Smith Suzuki Tanaka Taylor Thompson Wagner Wang Weber "
    "Williams Wilson Zhang"
)
NON_PERSON_WORDS = _regex_alternation(
    "Airport Avenue Bank Bridge Church City College Company Foundation Hospital Hotel Inc "
    "Institute Licence License Ltd Museum Park Public Road School Society Square Station Street "
    "University"
)
MAIL_SUFFIXES = _regex_alternation(
    "au biz br ca ch cn com de edu es eu fr gov in info io it jp net nl org ru uk us"
)
FILE_SUFFIXES = _regex_alternation("css gif jpeg jpg js pdf png svg webp")
CARD_ISSUERS = _regex_alternation("4 5[1-5] 2[2-7] 3[04-8] 6011 62 64[4-9] 65")
CALLING_CODES = _regex_alternation(
    "1 7 2[07] 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58] 2[1-69] 3[578] 42 9[679]"
)
IMPERSONAL_ADDRESSES = _regex_alternation(
    r"0\. 127\. 255\. 1\.1\.1\.1$ 8\.8\.[48]\.[48]$ fe80: ff0[0-9]:"
)
KEY_PREFIXES = _regex_alternation(
    "AIza AKIA ASIA gh[opsu]_ github_pat_ glpat- sk_live_ xox[abp]-"
)

# Positive and negative context keywords that appear shortly before a span.
CUES = {
    "email": "contact e-?mail mailto reach write",
    "ip": "address client host ip ipv6 server",
    "card": "amex card carte credit karte mastercard tarjeta visa",
    "phone": "call fax mobile phone tel telefon teléfono téléphone",
    "national_id": "security ssn taxpayer",
    "secret": "apikey bearer key passwd password pwd secret token",
    "name": "author dear dr frau herr madame monsieur mr mrs ms name prof señor señora",
}
COUNTER_CUES = {
    "email": "image src",
    "ip": "build chapter release section v version",
    "card": "invoice isbn order serial tracking",
    "phone": "invoice isbn order part serial",
    "national_id": "invoice order part serial",
    "secret": "checksum commit digest md5 sha256",
    "name": "saint st the",
}


class SpanPattern(NamedTuple):
    """A regex for one PII kind, run only on texts that match the cheaper prefilter ``hint``.

    Every text that matches ``pattern`` must also match ``hint``.
    """

    kind: str
    hint: str
    pattern: str
    is_base: bool = False


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_WORD, _KEY = r"\p{Lu}\p{Ll}++", "[A-Za-z0-9_/+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CARD_LAYOUT = (
    "(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})"
)

SPAN_PATTERNS = (
    SpanPattern(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++",
        True,
    ),
    SpanPattern("ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True),
    SpanPattern("card", _DIGIT, "[0-9](?:[ -]?[0-9])++", True),
    SpanPattern("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", True),
    SpanPattern(
        "email",
        r"[\[(]at",
        rf"(?<!{_MAILBOX}){_MAILBOX}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++",
    ),
    SpanPattern(
        "ip",
        r":\p{XDigit}",
        r"(?<![\w:])\p{XDigit}{4}(?:::?\p{XDigit}{1,4}){2,7}(?!\w)",
    ),
    # The next two also match a number adjacent to another, which the base patterns would merge.
    SpanPattern("card", _DIGIT, rf"(?<![0-9]){_CARD_LAYOUT}(?![0-9])"),
    SpanPattern(
        "phone",
        _DIGIT,
        r"(?<![0-9])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4}|0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4})(?![0-9])",
    ),
    SpanPattern(
        "national_id", _DIGIT, "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])"
    ),
    SpanPattern(
        "secret",
        rf"""[=:] ?["']?{_KEY}{{12}}|{KEY_PREFIXES}""",
        rf"""(?<!{_KEY})(?={_KEY}{{12}})(?:(?={KEY_PREFIXES})|(?<=[=:] ?["']?)){_KEY}++""",
    ),
    SpanPattern(
        "name",
        r"\p{Lu}\p{Ll}++ \p{Lu}",
        rf"(?={_WORD} )(?<!\p{{L}})(?:(?={GIVEN_NAMES} )|(?!{_WORD} {GIVEN_NAMES} ))"
        rf"({_WORD})(?: (?!\1\b){_WORD}){{1,2}}(?!\p{{L}})",
    ),
)


def _by_kind(**cases: Column) -> Column:
    result = lit(None)
    for kind, case in cases.items():
        result = when(col("kind") == kind, case).otherwise(result)
    return result


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _passes_luhn(digits: Column) -> Column:
    # Double every second digit from the right and sum the digits of the result.
    reversed_digits = reverse(digits)
    undoubled = regexp_replace(reversed_digits, "(.).?", "$1")
    doubled = translate(
        regexp_replace(reversed_digits, ".(.?)", "$1"), "0123456789", "0246813579"
    )
    terms = split(concat(undoubled, doubled), "").cast("array<int>")
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _digits() -> Column:
    return regexp_replace("value", "[^0-9]+", "")


def is_valid() -> Column:
    """Return whether the span passes numeric validation, or null if its kind has no such check."""
    value = col("value")
    n_digits = length(_digits())
    return _by_kind(
        ip=value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$|::|^(?:[^:]+:){{7}}"),
        card=when(n_digits.between(13, 19), _passes_luhn(_digits())).otherwise(False),
        phone=n_digits.between(8, 15),
        national_id=~value.rlike("^(?:000|666|9)|-00-|-0000$"),
    )


def passes_base_rule() -> Column:
    """Return whether a base pattern match counts as PII. Requires the ``is_valid`` column."""
    meets_min_length = (col("kind") != "card") | (length(_digits()) >= 16)
    return coalesce("is_valid", lit(True)) & meets_min_length


def _follows_cue(cues: dict[str, str]) -> Column:
    """Check for a preceding cue: adjacent for names, with up to two words between for other kinds."""
    cases = {}
    for kind, words in cues.items():
        gap = r"\P{L}+" if kind == "name" else r"(?:\P{L}+\p{L}+){0,2}\P{L}*"
        cases[kind] = col("before").rlike(
            rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}{gap}\z"
        )
    return _by_kind(**cases)


def votes() -> dict[str, Column]:
    """Return each labeler's vote: 1 positive, -1 negative, 0 abstain. Requires column ``is_valid``."""
    value = col("value")
    before = col("before")
    after = col("after")
    is_well_formed = _by_kind(
        email=~value.rlike(r"^\.|\.\.|\.@|[0-9]$"),
        card=value.rlike(f"^{_CARD_LAYOUT}$"),
        phone=~value.rlike(r"[ .-]{2}|[0-9]{13}"),
        # Abstain on hex-only values, which are as likely to be checksums as keys.
        secret=when(value.rlike(r"\P{XDigit}"), value.rlike("[0-9]|^[A-Z]{20}$")),
    )
    in_gazetteer = _by_kind(
        email=value.rlike(rf"(?i)\b{MAIL_SUFFIXES}$"),
        card=value.rlike(f"^{CARD_ISSUERS}"),
        phone=value.rlike(rf"^\+{CALLING_CODES}"),
        secret=value.rlike(f"^{KEY_PREFIXES}"),
        name=value.rlike(f"^{GIVEN_NAMES} | {FAMILY_NAMES}$"),
    )
    is_excluded = _by_kind(
        email=value.rlike(rf"(?i)\.{FILE_SUFFIXES}$"),
        ip=value.rlike(f"(?i)^{IMPERSONAL_ADDRESSES}"),
        card=~in_gazetteer,
        name=value.rlike(rf"\b{NON_PERSON_WORDS}\b")
        | ~(in_gazetteer | _follows_cue(CUES)),
    )
    is_fragment = before.rlike(r"(?:[\p{L}0-9]|[0-9][.,])\z") | after.rlike(
        r"^[\p{L}0-9]"
    )
    return {
        "layout": _vote(is_well_formed, ~is_well_formed),
        "arithmetic": _vote(col("is_valid"), ~col("is_valid")),
        "gazetteer": _vote(in_gazetteer, is_excluded),
        "context": _vote(_follows_cue(CUES), is_fragment | _follows_cue(COUNTER_CUES)),
    }


# Cardinality of each categorical feature the final classifier uses in addition to the votes.
FEATURE_SIZES = {"length": 6, "n_parts": 4, "opening": 3}


def features() -> dict[str, Column]:
    """Return the span's bucketed length, capped part count and preceding delimiter type."""
    before = col("before")
    delimiter_type = when(before.rlike(r"""[=:] ?["']?\z"""), 1).when(
        before.rlike(r"(?:^|\n|\. )\z"), 2
    )
    return {
        "length": least((length("value") / 6).cast("int"), lit(5)),
        "n_parts": size(split("value", r"[^\p{L}0-9]+", 4)) - 1,
        "opening": delimiter_type.otherwise(0),
    }
