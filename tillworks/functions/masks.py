"""PII masking functions. Each mask maps strings to strings and preserves nulls.

They accept and return SQL expressions because persistent views are stored as SQL text.
"""

from collections.abc import Callable

Mask = Callable[[str], str]


def hash_email(email: str) -> str:
    """Hash the normalised address with SHA-256 so analysts can still join and count on it."""
    return f"sha2(nullif(lower(trim({email})), ''), 256)"


def last_four_digits(number: str) -> str:
    """Mask as '****' plus the last four digits, or just '****' if there are four or fewer."""
    return (
        f"'****' || regexp_extract(regexp_replace({number}, '[^0-9]+', ''), '.(....)$')"
    )


def redact(text: str) -> str:
    """Replace non-null values with 'REDACTED'."""
    return f"CASE WHEN {text} IS NOT NULL THEN 'REDACTED' END"


def erase(_text: str) -> str:
    """Replace every value with null, hiding whether one was present."""
    return "CAST(NULL AS STRING)"


MASKS = {mask.__name__: mask for mask in (hash_email, last_four_digits, redact, erase)}
