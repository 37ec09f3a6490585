"""SQL expressions for parsing date cells and checking validity periods."""

from datetime import date

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def parse_date(cell: str) -> str:
    """Parse the first ten characters of ``cell`` as year-month-day, or return null if invalid.

    The regex is applied first because a plain cast would read the serial date ``41192`` as a year.
    """
    return f"try_cast(regexp_extract(left({cell}, 10), r'{_DATE_PATTERN}', 0) AS DATE)"


def is_valid_on(as_of_date: str) -> str:
    """True if a core row is valid on ``as_of_date``. Bounds are inclusive; null means unbounded."""
    return (
        f"((inicio_vigencia IS NULL OR inicio_vigencia <= {as_of_date})"
        f" AND (fim_vigencia IS NULL OR fim_vigencia >= {as_of_date}))"
    )


def is_in_rollout(as_of_date: str) -> str:
    """True if a core row's rollout end date is non-null and on or after ``as_of_date``."""
    return f"coalesce(fim_implantacao >= {as_of_date}, false)"
