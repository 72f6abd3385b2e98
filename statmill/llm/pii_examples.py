"""Synthetic labeled sentences for training the PII model when no annotated corpus is available.

All values are generated randomly from templates, not taken from real people. PII values are mixed
with hard negatives, both with and without a preceding context keyword.
"""

import random
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from statmill.llm.expressions import create_literal_df
from statmill.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS_PATTERN,
)

EXAMPLE_SCHEMA = (
    "doc_id bigint, text string, spans array<struct<kind string, start int, end int>>"
)

# Characters to sample from for each template placeholder.
ALPHABETS = {
    "#": string.digits,
    "%": "1234578",
    "?": string.ascii_lowercase,
    "&": "0123456789abcdef",
}


def _with_luhn_digit(value: str) -> str:
    digits = [int(digit) for digit in reversed(value[:-1]) if digit.isdigit()]
    total = sum(sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits))
    return f"{value[:-1]}{-total % 10}"


def _with_invalid_luhn_digit(value: str) -> str:
    return f"{value[:-1]}{(int(_with_luhn_digit(value)[-1]) + 1) % 10}"


def _with_iban_digits(value: str) -> str:
    rotated = f"{value[4:]}{value[:2]}00".replace(" ", "")
    remainder = int("".join(str(int(character, 36)) for character in rotated)) % 97
    return f"{value[:2]}{98 - remainder:02d}{value[4:]}"


class FormatFamily(NamedTuple):
    """Templates for one PII kind (``None`` for non-PII) and the probability of a leading cue."""

    kind: str | None
    announced: float
    formats: list[str]
    finish: Callable[[str], str] = str
    cues: str | None = None


PII_FAMILIES = [
    FormatFamily("email", 0.4, ["?????@????.com", "???.????##@????.example.org"]),
    FormatFamily(
        "email",
        0.5,
        ["???? [at] ????? [dot] com", "?????(at)????.de", "???? at ??? dot org"],
    ),
    FormatFamily(
        "ip",
        0.4,
        ["1##.%#.#.1##", "2&&&:&&&::&&:&&&&", "2&&&:&&&:&&&&:&:&:&&&&:&&&:&&&&"],
    ),
    FormatFamily(
        "card",
        0.4,
        ["4###############", "5### #### #### ####", "6###-####-####-####"],
        _with_luhn_digit,
    ),
    FormatFamily(
        "card",
        0.6,
        ["37#############", "34## ###### #####", "%###############"],
        _with_luhn_digit,
    ),
    FormatFamily(
        "phone",
        0.4,
        ["+1 (%##) ###-####", "+4# %# #######", "(%##) ###-####", "%##-###-####"],
    ),
    FormatFamily(
        "phone", 0.6, ["%##.###.####", "0% ## ## ## ##", "0%# #### ####", "0%## ######"]
    ),
    FormatFamily("phone", 1.0, ["%#########", "%## ### ###", "%##-####"]),
    FormatFamily("national_id", 0.6, ["%##-%#-###%"]),
    FormatFamily("national_id", 1.0, ["%##%####%", "%## %# ###%"]),
    FormatFamily(
        "iban",
        0.5,
        ["DE00 #### #### #### #### ##", "NL00BANK##########"],
        _with_iban_digits,
    ),
]
NON_PII_FAMILIES = [
    FormatFamily(
        None, 0.3, ["20##-0%-1#", "1#.0%.19##", "0%/2#/20##", "19##-20##", "1#:3#:4#"]
    ),
    FormatFamily(None, 0.4, ["%" + "#" * length for length in range(5, 19)]),
    FormatFamily(
        None, 0.4, ["%########", "%#########", "1############", "%###############"]
    ),
    FormatFamily(
        None,
        0.2,
        [
            "%# ### ###",
            "%## ### ###",
            "%##.###.###",
            "%###.##",
            "%# %# %# %#",
            "%##-####",
        ],
    ),
    FormatFamily(
        None,
        1.0,
        ["%##-###-####", "%##-%#-###%", "978-#-###-#####-#", "%###-####-####"],
    ),
    FormatFamily(
        None,
        0.4,
        ["&" * 32, "&" * 40, "&&:&&:&&:&&:&&:&&", "AB##############", "%.#.%###.%##"],
    ),
    FormatFamily(
        None,
        0.6,
        ["4###############", "5### #### #### ####"],
        _with_invalid_luhn_digit,
        CONTEXT_KEYWORDS["card"],
    ),
]


def generate_synthetic_examples(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``doc_id``, ``text`` and PII ``spans``."""
    rng = random.Random(0)
    return create_literal_df(
        spark, (_generate_example(rng, n) for n in range(count)), EXAMPLE_SCHEMA
    )


def _generate_example(rng: random.Random, doc_id: int) -> dict:
    def fill_template(template: str) -> str:
        return "".join(rng.choice(ALPHABETS.get(char, char)) for char in template)

    text = fill_template(rng.choice(["", "???? ", "?? ????, ", "?????.\n"]))
    spans = []
    for _ in range(rng.choice([1, 1, 1, 2])):
        family = rng.choice(rng.choice([PII_FAMILIES, NON_PII_FAMILIES]))
        if rng.random() < family.announced:
            cue = rng.choice(
                (
                    family.cues or CONTEXT_KEYWORDS.get(family.kind, NON_PII_KEYWORDS)
                ).split("|")
            )
            text += cue + rng.choice([" ", ": ", " is ", " number ", " me on "])
        value = family.finish(fill_template(rng.choice(family.formats)))
        if family.kind:
            spans.append(
                {"kind": family.kind, "start": len(text), "end": len(text) + len(value)}
            )
        elif rng.random() < 0.2:
            value += " " + rng.choice(UNITS_PATTERN.split("|"))
        text += value + fill_template(
            rng.choice([" ", ", ", ". ", " ??? ", " ????? ?? "])
        )
    return {"doc_id": doc_id, "text": text, "spans": spans}
