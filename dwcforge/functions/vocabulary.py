"""Controlled vocabularies and the expression that maps free text onto them.

A value is looked up exactly first; otherwise it is scored against every
spelling of the vocabulary and the best score wins, the earliest spelling on
ties. Both steps are plain column expressions built from the vocabulary, so
matching needs no join, no shuffle and no Python worker, and a skewed value
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .similarity import similarity_score

# Sex spellings and their labels, in tie-break order.
SEX_VOCABULARY: tuple[tuple[str, str], ...] = (
    ("Female", "Female"),
    ("female", "Female"),
    ("Female?", "Female"),
    ("female?", "Female"),
    ("Male", "Male"),
    ("male", "Male"),
    ("Male?", "Male"),
    ("male?", "Male"),
    ("0", "Unknown"),
    ("0?", "Unknown"),
    ("Male M", "Male"),
    ("male M", "Male"),
    ("Hermafrodit", "Hermaphrodite"),
    ("Hermaphrodite", "Hermaphrodite"),
    ("Hona", "Female"),
    ("Okänt", "Unknown"),
    ("Unknown", "Unknown"),
    ("Castrated", "Castrated"),
    ("-", "Unknown"),
    ("Indeterminate", "Unknown"),
)

# Life-stage spellings (already lower-case) and their labels, in tie-break order.
LIFE_STAGE_VOCABULARY: tuple[tuple[str, str], ...] = (
    ("adult", "adult"),
    ("adult?", "adult"),
    ("adut", "adult"),
    ("embryo", "embryo"),
    ("featus", "fetus"),
    ("fetus", "fetus"),
    ("immature", "immature"),
    ("juvenil", "juvenile"),
    ("juvenile", "juvenile"),
    ("juvenile?", "juvenile"),
    ("juvenlie", "juvenile"),
    ("okänd", ""),
    ("subadult", "subadult"),
    ("subadult?", "subadult"),
    ("unknown", "Unknown"),
)


def exact_label(value: Column, vocabulary: Sequence[tuple[str, str]]) -> Column:
    """The label of an exact, case-sensitive hit, or null."""
    pairs = []
    for spelling, label in vocabulary:
        pairs += [F.lit(spelling), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), value)


def best_match(value: Column, vocabulary: Sequence[tuple[str, str]], lower: bool) -> Column:
    """Struct(score, rank, label) of the best-scoring spelling, earliest on ties.

    The vocabulary is a literal array scored with one ``transform``, so the
    score expression appears once however long the vocabulary is; ``array_max``
    then orders by score and, on ties, by the higher negated rank.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(spelling.lower() if lower else spelling).alias("spelling"),
                F.lit(-rank).alias("rank"),
                F.lit(label).alias("label"),
            )
            for rank, (spelling, label) in enumerate(vocabulary)
        ]
    )
    scored = F.transform(
        entries,
        lambda e: F.struct(
            similarity_score(value, e["spelling"]).alias("score"), e["rank"].alias("rank"), e["label"].alias("label")
        ),
    )
    return F.array_max(scored)


def vocabulary_label(
    value: Column,
    lowered: Column,
    vocabulary: Sequence[tuple[str, str]],
    threshold: int,
    fallback: str,
    lower_spellings: bool,
) -> Column:
    """Exact hit on ``value``, else best fuzzy hit on ``lowered`` above ``threshold``.

    Blank values give ''. ``lowered`` is the text scored against the spellings.
    """
    exact = exact_label(value, vocabulary)
    best = best_match(lowered, vocabulary, lower_spellings)
    return (
        F.when(value == "", F.lit(""))
        .when(exact.isNotNull(), exact)
        .when(best["score"] > threshold, best["label"])
        .otherwise(F.lit(fallback))
    )
