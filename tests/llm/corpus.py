"""Small corpora with edge cases for the operators. All texts are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one name that needs quoting.
INTERNAL_COLUMN_NAMES = (
    *(
        "id",
        "KEY",
        "_key",
        "tie",
        "place",
        "digest",
        "copies",
        "copy",
        "size",
        "draw",
        "record",
        "bucket",
        "block",
    ),
    *(
        "spans",
        "outcome",
        "winner",
        "token",
        "count",
        "node",
        "list",
        "label",
        "piece",
        "odd.name",
    ),
)

_SYLLABLES = ("ka", "lo", "Mi", "ne", "é", "su", "ß", "tri", "0", "-")


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words, varied enough that no word trigram repeats by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 6))) for _ in range(num_words)
    ]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(3)}"
    return " ".join(edited_words)


def make_edge_case_documents() -> list[tuple]:
    """Build documents covering nulls, empty, blank, short and very long texts, duplicate rows and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, "oNE"),
        (905, "É two"),
        (906, "é two"),
        (907, "no\u00a0break\u2003here \x00 \x1c"),
        (908, "x" * 100_000),
        (909, "x" * 99_999 + "y"),
        (910, " ".join(generate_words(910, 30_000))),
        *[(911, " ".join(generate_words(911, 60)))] * 3,
        (912, " ".join(generate_words(912, 60))),
        (912, " ".join(generate_words(913, 60))),
        (None, " ".join(generate_words(912, 60))),
        (None, " ".join(generate_words(914, 60))),
        (None, None),
        (-(2**63), "least id"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
