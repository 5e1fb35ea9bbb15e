"""Text quality metrics and the document filtering rules based on them."""

import string
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

from sunledger.llm.words import LOWER_CASE_UNPUNCTUATED

# Characters that indicate tables, markup and spam rather than prose.
SYMBOLS = b"#*$%&|<>"

# English insults. Several have harmless uses, so texts are filtered on density rather than presence.
INSULTS = (
    "asshole bastard bitch clown cretin dimwit disgusting dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid trash worthless"
).split()

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextStats:
    """Metrics for a UTF-8 text, computed lazily so that skipped rules cost nothing."""

    def __init__(self, data: bytes):
        self.data = data

    def count_of(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(self.data) - self.count_of(
            string.whitespace.encode() + _CONTINUATION_BYTES
        )

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated trigrams, including their first occurrence."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(trigrams)) == len(trigrams):
            return 0
        repeated = {
            trigram for trigram, count in Counter(trigrams).items() if count > 1
        }
        starts = [
            start for start, trigram in enumerate(trigrams) if trigram in repeated
        ]
        return 3 + sum(
            min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
        )


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. It must be valid for any text, regardless of which rules ran before it."""

    name: str
    rejects: Callable[[TextStats], bool]


def make_blocklist_rule(
    name: str, words: Iterable[str], min_hits: int = 2, min_fraction: float = 0.005
) -> Rule:
    """Build a rule that rejects a text when blocklist hits reach both `min_hits` and `min_fraction` of its words."""
    blocklist = frozenset(word.encode().lower() for word in words)

    def should_reject(text: TextStats) -> bool:
        hits = sum(
            map(
                blocklist.__contains__,
                text.data.translate(LOWER_CASE_UNPUNCTUATED).split(),
            )
        )
        return hits >= max(min_hits, min_fraction * text.n_words)

    return Rule(name, should_reject)


def _mostly_repeated_lines(text: TextStats) -> bool:
    return 2 * sum(map(len, set(text.lines))) < sum(map(len, text.lines))


def _mostly_capitals(text: TextStats) -> bool:
    return 2 * text.count_of(string.ascii_uppercase.encode()) > text.word_chars


def _mostly_digits_and_punctuation(text: TextStats) -> bool:
    return (
        2 * text.count_of((string.digits + string.punctuation).encode())
        > text.word_chars
    )


MIN_WORDS = 50
MAX_REPEAT_PCT = 50

DEFAULT_RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda text: 100 * text.n_repeat_words > MAX_REPEAT_PCT * text.n_words,
    ),
    Rule("repeated_lines", _mostly_repeated_lines),
    Rule("symbols", lambda text: 4 * text.n_symbols > text.n_words),
    Rule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
    Rule("capitals", _mostly_capitals),
    Rule("digits_and_punctuation", _mostly_digits_and_punctuation),
    make_blocklist_rule("insults", INSULTS),
)
