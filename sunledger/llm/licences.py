"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark expressions.

Each text is split into sentences. Those with a legal keyword are normalised and mapped to the identifiers of
the known sentences they contain. The sequence of identifiers is then matched against ordered rules.
Documents are processed row by row within their input partition, so there is no shuffle and no group skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.documents import text_or_empty
from sunledger.llm.licence_rules import CATEGORIES, KEYWORDS, RULES, SENTENCES

# A single newline is not a sentence boundary, since licence texts are hard-wrapped. Neither is the dot in "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n\s*\n"
_VERSION = r"(?:version |v ?|(?:license|apache|pl|by|nc|nd|sa|attribution|commercial|alike|derivs|ives) )(\d(?: \d)?)\b"
_SPDX_NAME = r"[\w.+-]*[\w+]"
_SPDX_TAG = rf"SPDX-License-Identifier:[ \t(]*({_SPDX_NAME}(?:\)* (?:AND|OR|WITH) \(*{_SPDX_NAME})*+)"


def _has_keyword(lower_case: Column, keywords: Sequence[str]) -> Column:
    return F.exists(F.lit(list(keywords)), lambda keyword: lower_case.contains(keyword))


def _normalise_text(lower_case: Column) -> Column:
    return F.replace(
        F.trim(F.regexp_replace(lower_case, "[^a-z0-9]+", " ")),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _extract_version(sentence: Column) -> Column:
    """Return the first version in a normalised sentence, such as "-2.0" or "-3.0-or-later", or an empty string."""
    digits = F.nullif(F.regexp_extract(sentence, _VERSION, 1), F.lit(""))
    version = F.rpad(F.translate(digits, " ", "."), 3, ".0")
    or_later = F.when(
        sentence.rlike(r"any later version|\d or later"), "-or-later"
    ).otherwise("")
    return F.coalesce(F.concat(F.lit("-"), version, or_later), F.lit(""))


def _match_known_sentences(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the known sentences found in `sentence` as "identifier/version" strings, ordered by position."""
    positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in patterns.items()
    ]
    matches = F.array_sort(
        F.filter(F.array(*positions), lambda match: match["place"] > 0)
    )

    def with_version(match: Column) -> Column:
        return F.concat_ws(
            "/", match["name"], _extract_version(F.substr(sentence, match["place"]))
        )

    return F.transform(matches, with_version)


def _build_rule_pattern(sequence: str) -> str:
    """Build a regex over space-padded identifiers. Group 1 captures the last sentence's version."""
    *leading, last = sequence.split()
    parts = [(name, r"\S*") for name in leading] + [(last, r"(\S*)")]
    return "".join(
        f"(?: {name.rstrip('?')}/{version} ){'?' * name.endswith('?')}"
        for name, version in parts
    )


def _apply_rules(identifiers: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply the rules in order, returning a struct of matched `licences` and unmatched identifiers (`left`)."""
    rule_array = F.arrays_zip(
        F.lit([licence for licence, _ in rules]).alias("licence"),
        F.lit([_build_rule_pattern(sequence) for _, sequence in rules]).alias(
            "pattern"
        ),
    )

    def build_state(licences: Column, remaining: Column) -> Column:
        return F.struct(licences.alias("licences"), remaining.alias("left"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        versions = F.regexp_extract_all(acc["left"], rule["pattern"], 1)
        names = F.transform(
            versions, lambda version: F.replace(rule["licence"], F.lit("{}"), version)
        )
        # Replace each consumed sequence with a separator so its neighbours do not become adjacent.
        return build_state(
            F.array_union(acc["licences"], names),
            F.regexp_replace(acc["left"], rule["pattern"], "|"),
        )

    padded = F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" "))
    initial_state = build_state(F.array().cast("array<string>"), padded)
    return F.when(
        F.size(identifiers) > 0, F.aggregate(rule_array, initial_state, apply_rule)
    ).otherwise(initial_state)


def _classify_licences(licences: Column, sentences: Column) -> Column:
    def any_licence_matches(pattern: str) -> Column:
        return F.exists(licences, lambda licence: licence.rlike(pattern))

    fallback = F.when(F.size(licences) + F.size(sentences) > 0, "unknown").otherwise(
        "none"
    )
    return F.coalesce(
        *(
            F.when(any_licence_matches(pattern), category)
            for category, pattern in CATEGORIES
        ),
        fallback,
    )


def scan_licences(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[tuple[str, str]] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return each row's `doc_id`, sorted `licences`, most restrictive `category` and supporting evidence.

    `sentences` lists the known sentences in text order, and `unmatched` lists those that no rule consumed. A text
    with only unmatched sentences is categorised as "unknown"; one with no licence wording, including a null or empty
    text, as "none". SPDX tags are taken verbatim. Each row is scanned in full and independently, so null ids and
    duplicate rows are allowed. Extra columns are ignored, and empty input produces no rows.
    """
    lower_case = F.col("lower_case")
    candidates = F.filter(
        F.split(lower_case, _SENTENCE_END),
        lambda sentence: _has_keyword(sentence, keywords),
    )
    identifiers = F.flatten(
        F.transform(
            F.transform(candidates, _normalise_text),
            lambda s: _match_known_sentences(s, sentences),
        )
    )
    spdx_tags = F.regexp_extract_all(text_or_empty(), F.lit(_SPDX_TAG), 1)
    spdx_licences = F.flatten(
        F.transform(spdx_tags, lambda tag: F.split(tag, r"\)* (?:AND|OR|WITH) \(*"))
    )
    empty_array = F.array().cast("array<string>")

    extracted = documents.select(
        "doc_id", "text", F.lower(text_or_empty()).alias("lower_case")
    ).select(
        "doc_id",
        F.when(_has_keyword(lower_case, keywords), identifiers)
        .otherwise(empty_array)
        .alias("identifiers"),
        F.when(lower_case.contains("spdx-"), spdx_licences)
        .otherwise(empty_array)
        .alias("tagged"),
    )
    detected = extracted.withColumn(
        "matched", _apply_rules(F.col("identifiers"), rules)
    ).select(
        "doc_id",
        F.array_sort(F.array_union("matched.licences", "tagged")).alias("licences"),
        F.transform(
            "identifiers", lambda identifier: F.substring_index(identifier, "/", 1)
        ).alias("sentences"),
        F.regexp_extract_all("matched.left", F.lit(r"(\w+)/"), 1).alias("unmatched"),
    )
    category = _classify_licences(F.col("licences"), F.col("sentences")).alias(
        "category"
    )
    return detected.select("doc_id", "licences", category, "sentences", "unmatched")
