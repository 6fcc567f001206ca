"""Format validation and match keys for emails, phone numbers and zip codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7

# Per-field regex that a valid value must match in full.
CONTACT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "phone": r"(?:[ +.()-]*+[0-9]){7,15}+[ +.()-]*+(?:[xX][0-9]++)?",
    "zipcode": r"[0-9]{5}(?:-[0-9]{4})?",
}


def validate_contact(field: str) -> Column:
    """Classify the trimmed value of a ``CONTACT_PATTERNS`` column as ``missing``, ``valid`` or ``invalid``."""
    value = F.trim(F.col(field))
    return (
        F.when(value.isNull() | (value == ""), "missing")
        .when(value.rlike(rf"\A{CONTACT_PATTERNS[field]}\z"), "valid")
        .otherwise("invalid")
    )


def normalize_text(text: Column) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def email_key(email: Column) -> Column:
    """Return the normalized email if it has text before and after an ``@``, otherwise null."""
    inner = F.substr(F.trim(email), F.lit(2), F.length(F.trim(email)) - 2)
    return F.when(inner.contains("@"), normalize_text(email))


def normalize_phone(phone: Column) -> Column:
    """Return the digits before any extension, or null if there are fewer than ``MIN_PHONE_DIGITS``."""
    digits = F.regexp_replace(phone, "(?s)[xX].*|[^0-9xX]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
