"""Feature extraction for candidate spans, based on their format and surrounding context."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, length, lit, regexp_count, when

from ratebook.llm.pii.spans import KINDS, extract_digits, passes_luhn

# Cue words that precede each kind of PII, in English, French, German and Spanish.
CUES = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write",
        "courriel",
        "kontakt",
        "correo",
    ),
    "ip": ("ip", "ipv6", "host", "client", "server", "address", "adresse", "dirección"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "carte",
        "kreditkarte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
}
# Cue words that precede a non-PII number, and units that follow a quantity.
NEGATIVE_CUES = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "tracking",
    "part",
    "sku",
    "ref",
    "version",
)
UNITS = ("usd", "eur", "dollars", "km", "kg", "bytes", "people", "units")

_VALUE_COUNT_PATTERNS = ("[0-9]", r"\p{L}", "[0-9]+", " ", r"\.", "-", ":")
_VALUE_MATCH_PATTERNS = (
    r"^\+",
    "^0",
    "^[3-6]",
    r"[\[(]",
    "@",
    "::",
    r"(?i)\bdot\b",
    r"(?i)\b(com|org|net|edu|gov|io|de|fr|es|uk)$",
    r"\b[0-9]{4}$",
    r"^\p{XDigit}{4}\b",
)
_LEFT_CONTEXT_PATTERNS = (r"[\p{L}_]$", r"[0-9][ .,:/-]$", r"[$€£#/=] ?$")
_RIGHT_CONTEXT_PATTERNS = (
    r"^[\p{L}_]",
    r"^[.,:/-][0-9]",
    "^/",
    rf"(?i)^ ?({'|'.join(UNITS)})\b",
)


def span_features(span: Column) -> Column:
    """Return the feature vector of a span as an integer array."""
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )

    def is_preceded_by(words: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iU)\b({'|'.join(words)})\b")

    features = [
        *(kind == name for name in KINDS),
        length(value),
        passes_luhn(extract_digits(value)),
        *(regexp_count(value, lit(pattern)) for pattern in _VALUE_COUNT_PATTERNS),
        *map(value.rlike, _VALUE_MATCH_PATTERNS),
        *map(before.rlike, _LEFT_CONTEXT_PATTERNS),
        *map(after.rlike, _RIGHT_CONTEXT_PATTERNS),
        coalesce(*(when(kind == name, is_preceded_by(CUES[name])) for name in KINDS)),
        is_preceded_by(NEGATIVE_CUES),
    ]
    return array(*(feature.cast("int") for feature in features))
