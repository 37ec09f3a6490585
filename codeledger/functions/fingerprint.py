"""The row fingerprint: a content hash used for change detection in loads and diffs."""

from codeledger.functions.text import literal, trimmed
from codeledger.model import Field, Target

# The field separator and null sentinel of the fingerprint format. Neither is escaped, so the
# string "__NULL__" hashes the same as null; stored hashes depend on that.
FIELD_SEPARATOR = "\x1f"
NULL_TEXT = "__NULL__"


def canonical_text(field: Field) -> str:
    """Normalize a field for comparison: trim text, format dates as ``YYYY-MM-DD``, keep nulls."""
    return f"CAST({field.name} AS STRING)" if field.is_date else trimmed(field.name)


def fingerprint(target: Target) -> str:
    """Return the hex SHA-256 of a row's content columns, excluding the key."""
    exprs = (
        f"coalesce({canonical_text(field)}, {literal(NULL_TEXT)})"
        for field in target.content
    )
    return f"sha2(concat_ws({literal(FIELD_SEPARATOR)}, {', '.join(exprs)}), 256)"
