"""Boolean format and context features for PII candidates, encoded as a bitmask."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.llm.pii.candidates import GENERATORS, extract_digits, is_card_number

# Context keywords that indicate each PII type, and those that indicate a non-PII identifier.
PII_CUES = {
    "email": ("email", "e-mail", "mail", "write", "contact"),
    "ip": ("ip", "ipv6", "host", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "secret": ("token", "key", "secret", "password", "bearer", "credential"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
    "part",
    "version",
    "commit",
    "checksum",
    "timestamp",
)

# Each pattern defines one feature: whether it matches the candidate's value.
_SHAPE_PATTERNS = (
    r"^[0-9]++$",
    r"^\+",
    r"^[3-6]",
    r"[\[(]",
    r"-",
    r"\.",
    r" ",
    r"[A-Z]",
    r"^[0-9a-fA-F]++$",
    r"(?i)\bdot\b",
    r"::|^(?:\w++:){7}",
    r"^(?:sk-|sk_|ghp_|xox[bp]-|AKIA)",
)
_DIGIT_COUNTS = (9, 10, 12, 13, 17, 20)


def feature_bits() -> Column:
    """Return the feature bitmask for an ``extract_candidates`` row, with feature n in bit n."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    has_pii_cue = F.coalesce(
        *(
            F.when(F.col("kind") == kind, _has_cue(cues))
            for kind, cues in PII_CUES.items()
        )
    )
    features = [
        *(F.col("generator") == name for name in GENERATORS),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        *(F.length(extract_digits()) >= count for count in _DIGIT_COUNTS),
        is_card_number(extract_digits()),
        has_pii_cue,
        _has_cue(NON_PII_CUES),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[0-9][ .,-]\z") | after.rlike(r"^[ .,-][0-9]"),
        before.rlike(r"\w\z") | after.rlike(r"^\w"),
    ]
    binary = F.concat(
        *(F.when(feature, "1").otherwise("0") for feature in reversed(features))
    )
    return F.conv(binary, 2, 10).cast("long")


def _has_cue(cues: tuple[str, ...]) -> Column:
    """Check whether a cue precedes the candidate with at most three words in between."""
    gap = r"\P{L}*+(?:\p{L}++\P{L}++){0,3}\z"
    return F.lower("before").rlike(rf"(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}}){gap}")
