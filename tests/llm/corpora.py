"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

from sunledger.sources.literals import create_local_dataframe

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "block",
    "key",
    "text_key",
    "document",
    "line",
    "length",
    "point",
    "removed",
    "start",
    "lower_case",
]
SCHEMA = ", ".join(
    ["doc_id long", "text string", *(f"{name} string" for name in CONFLICTING_COLUMNS)]
)

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ré",
    "su",
    "ñe",
    "to",
    "vax",
    "ber",
    "日",
    "qu",
    "zen",
    "pil",
    "dor",
    "Ü",
    "fy",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def make_edge_case_rows(long_text_words=30_000):
    """Return rows covering nulls, blanks, unusual whitespace, very long text and words, and duplicate and null IDs."""
    duplicate_text = generate_text("twin", 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (9004, "one"),
        (9005, "ONE"),
        (
            9006,
            "no break here  <|endoftext|>\n\n<|endoftext|> nul\x00 nul \U0001f600 it's",
        ),
        (9007, generate_text("long", long_text_words)),
        (9008, "x" * 5000 + " " + "x" * 4999 + "y"),
        (9009, "ab " * 400),
        (9010, duplicate_text),
        (9010, duplicate_text),
        (9011, generate_text("shared id", 60)),
        (9011, generate_text("shared id again", 65)),
        (None, generate_text("no id", 55)),
        (None, duplicate_text.replace(" ", "\t")),
        (-(2**62), generate_text("negative", 52)),
    ]


def table(spark, rows, partitions=3):
    """Build a partitioned DataFrame from the rows in shuffled order, with the conflicting columns appended."""
    full_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    random.Random(0).shuffle(full_rows)
    return create_local_dataframe(spark, full_rows, SCHEMA).coalesce(partitions)


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))
