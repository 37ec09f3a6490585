"""Release ordering and lookup of the release in effect on a given date.

A publisher issues only a few releases a year, regardless of how many codes they contain. Release
labels are collected once and embedded in the query plan as literals. This enables partition
pruning and avoids joining or shuffling any table on the release column alone.
"""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from codeledger.frames import collect_summary, union_all
from codeledger.functions.text import is_one_of, literal, literal_array

_YEAR_MONTH = re.compile("[0-9]{4}(0[1-9]|1[0-2])")


class Releases:
    """Distinct release labels, sorted lexicographically and numbered from 1."""

    def __init__(self, labels: Iterable[str]):
        self.labels = sorted(set(labels))

    @classmethod
    def of(cls, *dfs: DataFrame) -> "Releases":
        """Collect the releases that have rows in any of ``dfs``."""
        labels = union_all(df.selectExpr("versao") for df in dfs).distinct()
        return cls(row.versao for row in collect_summary(labels))

    def __len__(self) -> int:
        return len(self.labels)

    @property
    def latest(self) -> str | None:
        return self.labels[-1] if self.labels else None

    @property
    def last_step(self) -> tuple[str, str] | tuple[None, None]:
        """The ``(previous, latest)`` labels, or ``(None, None)`` if there are fewer than two."""
        return tuple(self.labels[-2:]) if len(self) > 1 else (None, None)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these releases."""
        return df.filter(is_one_of("versao", self.labels))

    def number_of(self, label: str) -> str:
        """Return SQL that maps the expression ``label`` to its release number."""
        return f"int(array_position({literal_array(self.labels)}, {label}))"

    def label_of(self, number_expr: str) -> str:
        """Return SQL that maps a release number to its label, or null if out of range."""
        return f"get({literal_array(self.labels)}, ({number_expr}) - 1)"


class ReleaseCalendar(Releases):
    """Releases labelled ``YYYYMM``, each effective from its month until the next release."""

    def __init__(self, labels: Iterable[str]):
        super().__init__(filter(_YEAR_MONTH.fullmatch, labels))

    def in_force_on(self, as_of_date: date) -> str | None:
        month = f"{as_of_date.year:04}{as_of_date.month:02}"
        return max((label for label in self.labels if label <= month), default=None)

    def in_force(self, date_expr: str) -> str:
        """Return SQL for the label of the release in effect on ``date_expr``, or null if none."""
        cases = [
            f"WHEN {date_expr} >= {_first_day_sql(label)} THEN '{label}'"
            for label in self.labels
        ]
        return f"CASE {' '.join(reversed(cases))} END" if cases else literal(None)

    def start_of(self, number_expr: str) -> str:
        """Return SQL that maps a release number to its start date, or null if out of range."""
        start_dates = ", ".join(map(_first_day_sql, self.labels))
        return f"get(CAST(array({start_dates}) AS ARRAY<DATE>), ({number_expr}) - 1)"


def _first_day_sql(label: str) -> str:
    return f"DATE '{label[:4]}-{label[4:]}-01'"


def filter_by_release(df: DataFrame, versao: str | None) -> DataFrame:
    """Return the rows of one release, or no rows if ``versao`` is None."""
    return df.filter(f"versao = {literal(versao)}")


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the latest release's rows. The latest row per code would include removed codes."""
    return filter_by_release(df, Releases.of(df).latest)
