"""Generate candidate PII spans and extract their features for a classifier.

Generators favor recall, so spans overlap and many are false positives. All logic is implemented as
column expressions over a single text. The patterns use lookbehinds and possessive quantifiers to
stay linear-time and avoid stack overflows on very long runs, without changing what they match.
"""

from collections.abc import Callable, Sequence
from string import digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmill.llm.expressions import bind, prefix_scan, substrings

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
CONTEXT_CHARS = 40
IPV4_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# Keywords that typically precede each kind of PII, and those that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "email|mail|write|contact|reach",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|mastercard|amex|paid|carte|karte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|dial|téléphone|telefon|teléfono",
    "national_id": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|transfer|bank|konto|compte|cuenta",
}
NON_PII_KEYWORDS = (
    "order|invoice|ticket|version|build|isbn|sku|part|serial|tracking|ref|total|price|date"
    "|timestamp|commit|token|checksum|population|page"
)
UNITS_PATTERN = "km|kg|ms|bytes|people|euros?|dollars?|usd|eur|units|items"


def extract_digits(value: Column) -> Column:
    """Strip all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check that the digit count is in range and the Luhn checksum is valid."""

    def check(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = F.substring(reversed_digits, position, 1).cast("int") * (
                2 - position % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(reversed_digits)), F.lit(0), add_digit
        )
        return F.when(
            F.length(reversed_digits).between(min_digits, max_digits),
            checksum % 10 == 0,
        ).otherwise(False)

    return bind(F.reverse(extract_digits(value)), check)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII and a validator for its matches.

    A valid match from a ``base`` generator is always treated as PII. Every match contains one of
    the strings in ``needs``, which serve as a prefilter: texts with none of them are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    needs: Sequence[str]
    base: bool = False


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
        base=True,
        needs="@",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(
            rf"^(?>{IPV4_OCTET_PATTERN}\.){{3}}{IPV4_OCTET_PATTERN}$"
        ),
        base=True,
        needs=digits,
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: passes_luhn(value, 16, 19),
        base=True,
        needs=digits,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(8, 15),
        base=True,
        needs="+",
    ),
    # Email address obfuscated to evade scrapers: name [at] host [dot] org.
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+"
        r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT) (?=[\w-]{1,63} (?:dot|DOT) ))"
        r"[\w-]{1,63}+(?:(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.)[\w-]{1,63}+){1,6}+",
        lambda value: value.rlike(r"\W[A-Za-z]{2,7}$"),
        needs=["[at", "(at", "[AT", "(AT", " dot ", " DOT "],
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)",
        lambda value: value.contains("::") | (F.regexp_count(value, F.lit(":")) == 7),
        needs=":",
    ),
    # A shorter card number, or one adjacent to another number.
    CandidateGenerator(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"
        r"(?![0-9])",
        lambda value: passes_luhn(value, 13, 19),
        needs=digits,
    ),
    # A phone number without its country code.
    CandidateGenerator(
        "phone",
        r"[(0-9](?<![0-9].)[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
        lambda value: F.length(extract_digits(value)).between(9, 12),
        needs=digits,
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        lambda value: extract_digits(value).rlike(r"^(?!000|666|9)...(?!00)..(?!0000)"),
        needs=digits,
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        _passes_mod_97,
        needs=digits,
    ),
)


def candidates(text: Column) -> Column:
    """Return an array of candidates: ``kind``, ``start``, ``end``, ``base`` and ``features``."""

    def featurize_all(matches: Column) -> Column:
        def extract_context(
            get_bounds: Callable[[Column], tuple[Column, Column]],
        ) -> Column:
            def to_span(candidate: Column) -> Column:
                start, end = get_bounds(candidate)
                return F.struct(
                    F.greatest(start, F.lit(0)).alias("start"), end.alias("end")
                )

            return substrings(text, F.transform(matches, to_span))

        before = extract_context(lambda m: (m["start"] - CONTEXT_CHARS, m["start"]))
        after = extract_context(lambda m: (m["end"], m["end"] + CONTEXT_CHARS))
        contexts = F.zip_with(
            before, after, lambda b, a: F.struct(b.alias("b"), a.alias("a"))
        )
        featurized = F.zip_with(
            matches, contexts, lambda m, ctx: _featurize_match(m, ctx["b"], ctx["a"])
        )
        return F.when(F.size(matches) > 0, featurized).otherwise(F.array())

    return bind(
        F.concat(
            *(_find_matches(text, generator) for generator in CANDIDATE_GENERATORS)
        ),
        featurize_all,
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find all matches, summing match and gap lengths because Spark does not return offsets."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, generator.pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values, prefix_scan(strides, lambda a, b: a + b), build_match
        )
        return F.when(F.size(values) > 0, matches)

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            F.lit(generator.kind).alias("kind"),
            F.lit(generator.base).alias("strict"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            generator.is_valid(value).alias("valid"),
        )

    may_match = F.exists(
        F.lit(list(generator.needs)), lambda substr: F.contains(text, substr)
    )
    values = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    return F.coalesce(F.when(may_match, bind(values, add_offsets)), F.array())


def _featurize_match(match: Column, before: Column, after: Column) -> Column:
    kind, value = match["kind"], match["value"]

    def preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)\b(?:{keywords})\b[^0-9\n]{{0,20}}$")

    features = [
        *(kind == name for name in PII_KINDS),
        match["strict"],
        match["valid"],
        # Format features
        F.length(value),
        F.length(extract_digits(value)),
        F.regexp_count(value, F.lit("[0-9]+")),
        F.ascii(value),
        *(value.contains(separator) for separator in "-. "),
        value.rlike(r"^(?:\d{4}([./-])\d\d\1\d\d|\d\d([./-])\d\d\2\d{4})(?!\d)"),
        value.rlike(r"^\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}$|^\d{3}-\d\d-\d{4}$"),
        # Context features
        before.rlike(r"(?:[\w+]|\d[.:/-])\z") | after.rlike(r"^(?:\w|[.:/-]\d)"),
        before.rlike(r"\d\)? \z") | after.rlike(r"^ \d"),
        F.coalesce(
            *(
                F.when(kind == name, preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        preceded_by(NON_PII_KEYWORDS),
        after.rlike(rf"(?i)^ ?(?:{UNITS_PATTERN})\b"),
    ]
    return F.struct(
        *(match[name].alias(name) for name in ("kind", "start", "end")),
        (match["strict"] & match["valid"]).alias("base"),
        F.array(*(feature.cast("double") for feature in features)).alias("features"),
    )
