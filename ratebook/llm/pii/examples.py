"""Synthetic annotated sentences for training a detector when no labelled data is available.

All names, numbers and addresses are randomly generated and do not come from real people.
"""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from ratebook.llm.pii.features import NEGATIVE_CUES, CUES, UNITS
from ratebook.llm.pii.spans import KINDS
from ratebook.operators.projection import create_literal_df

_ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# Placeholders: # is a digit, % a hex digit, W a word, T a top-level domain, and ! a check digit.
# These formats are PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "W at W dot T",
        "W.W[at]W[dot]T",
        "W## (at) W.T",
        "W.W @ W.T",
        "Wé@W.T",
        "W.##@W#.W.T",
    ),
    "ip": (
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2%%%:%%%:%%::%%%%:%",
        "fe80::%%%:%%%%:%%%%:%%%%",
        "1##[.]##[.]#[.]1##",
        "## dot 1## dot ## dot #",
    ),
    "card": (
        "4### #### #### ###!",
        "5###-####-####-###!",
        "4###.####.####.###!",
        "###############!",
        "37## ###### ####!",
    ),
    "phone": (
        "+1 (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ## ### ####",
        "+###########",
        "0# ## ## ## ##",
        "00## ### #######",
    ),
}
# These formats are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "email": ("W at W.T", "W at W.W.T"),
    "ip": ("%%%%::%", "%%%%:%%%%::%%"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "###############",
    ),
    "phone": (
        "##########",
        "### ### ###",
        "0### ######",
        "###.###.####",
        "########",
        "0##/#######",
    ),
}
# Never PII: times, digests, amounts, years, file names, code, and numbers that are too long.
_HARD_NEGATIVE_TEMPLATES = (
    "##:##:##",
    "#:#",
    "##:##",
    "%%:%%:%%:%%:%%:%%",
    "%%a#########b%%%%",
    "c%########e",
    '"##########f%%%"',
    '"%%d##########"',
    '"########a%"',
    "%e###############!b",
    "%%a##############!",
    "###############!f%",
    "$### ### ###",
    "#,## ### ###.##",
    "###.###.###.###",
    "##.###.###.##",
    "9##.###.###.#",
    "#.###.###.###",
    "19## 19## 20## 20##",
    "####-##-## ######",
    "0.##########",
    "00##############",
    "00###############",
    "###############!###",
    "W at W.txt",
    "W at W.W",
    "W at W.T/W",
    "## @ #.##",
    "W/W?id=##########",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and its PII ``spans``; about half contain no PII."""
    rng = random.Random(seed)
    return create_literal_df(
        spark, [_generate_example(rng) for _ in range(count)], _ANNOTATED_SCHEMA
    )


def _generate_example(rng: random.Random) -> dict:
    kind = rng.choice(KINDS)
    cue = rng.choice(CUES[kind])
    negative_cue = rng.choice(NEGATIVE_CUES)
    templates, leading_cue, unit, is_pii = rng.choice(
        [
            (_UNAMBIGUOUS_TEMPLATES[kind], "", "", True),
            (_UNAMBIGUOUS_TEMPLATES[kind], "", "", True),
            (_UNAMBIGUOUS_TEMPLATES[kind], cue, "", True),
            (_UNAMBIGUOUS_TEMPLATES[kind], negative_cue, "", kind != "phone"),
            (_AMBIGUOUS_TEMPLATES[kind], cue, "", True),
            (_AMBIGUOUS_TEMPLATES[kind], "", "", False),
            (_AMBIGUOUS_TEMPLATES[kind], negative_cue, "", False),
            (
                _AMBIGUOUS_TEMPLATES["phone"],
                rng.choice(["", cue]),
                rng.choice(UNITS),
                False,
            ),
            (_HARD_NEGATIVE_TEMPLATES, "", "", False),
            (_HARD_NEGATIVE_TEMPLATES, rng.choice(["", negative_cue]), "", False),
        ]
    )
    value = _filled(rng.choice(templates), rng)
    prefix = rng.choice(["", "W W ", "W. W, W ", "W\n"])
    separator = rng.choice([" ", ": ", " W ", " no. "]) if leading_cue else ""
    before = (
        _filled(prefix, rng)
        + rng.choice([leading_cue, leading_cue.title()])
        + _filled(separator, rng)
    )
    after = (
        f" {unit}"
        if unit
        else _filled(rng.choice(["", ". W", " W W", ", W", "\nW"]), rng)
    )
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    is_pii |= value.startswith("+")
    return {"text": before + value + after, "spans": [span] if is_pii else []}


def _filled(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "W":
            return "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9)))
        choices = {
            "#": "0123456789",
            "%": "0123456789abcdef",
            "T": ("com", "org", "net", "de"),
        }
        return rng.choice(choices[match[0]])

    text = re.sub("[#%WT]", fill_placeholder, template)
    return re.sub(
        r"([0-9 .-]+)!", lambda match: match[1] + _luhn_check_digit(match[1]), text
    )


def _luhn_check_digit(number: str) -> str:
    reversed_digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[::2])
    return str(-(doubled_sum + sum(reversed_digits[1::2])) % 10)
