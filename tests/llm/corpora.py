"""Small synthetic test corpora. All prose is generated from random syllables."""

import os
import re
import string
from collections.abc import Iterable
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeledger.frames import local_frame

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()
_STOPWORDS = "the of and to in is".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    *"doc document doc_key row row_id text_id owner key value lines doomed leaks size".split(),
    *"score target shard slot n_copies file start digits found variant".split(),
    "odd name",
    "a.b",
)


def generate_text(seed: int | str, n_words: int) -> str:
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_STOPWORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + rng.choice([""] * 9 + [",", "."]) for _ in range(n_words)
    )


def edited(text: str, n_edits: int, seed: int | str) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.random():.6f}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicates and ID collisions."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n"),
        (None, generate_text("no id", 30)),
        (None, None),
        (9004, generate_text("twice", 40)),
        (9004, generate_text("twice", 40)),
        (9005, generate_text("one", 25)),
        (9005, generate_text("other", 25)),
        (-(2**63), "NUL\x00 Ünï\u00a0çode 🙂 \x1c 漢字"),
        (2**63 - 1, "w" * 5_000 + " " + "W" * 4_999 + "x"),
        (9006, generate_text("long", 60_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, source])`` rows plus ``CLASHING_NAMES`` columns."""
    schema = {"doc_id": "bigint", "text": "string", "source": "string"}
    docs = local_frame(spark, [(*row, None)[:3] for row in rows], schema)
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
