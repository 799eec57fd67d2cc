"""Finding and redacting credentials, with built-in functions only and without a shuffle.

Three patterns find the familiar shapes. Beyond them, every long run of key-like characters is a
candidate, and counts as a secret unless the tests of ``randomness`` show that it is not random.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    flatten,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tilth.llm import randomness
from tilth.llm.columns import let, exclusive_prefix_sums, text_or_empty

# The familiar shapes: a value given to a telling name, a cloud access key id, and a long hex string.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_STRING = "[0-9a-f]{24,}"
MIN_ASSIGNED_VALUE_LENGTH = 6

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")


@dataclass(frozen=True)
class ScreeningConfig:
    """Which runs of characters are tested for randomness, and how readily they are cleared.

    Clearing a candidate is a discovery that it is not random. Among those cleared in one document,
    the expected share of random ones is at most ``false_discovery_rate``. A candidate's part of that
    allowance falls with the square of its length: the tests need little of it to expose a long
    word, and a long key is the worse one to miss.
    """

    min_length: int = 20
    false_discovery_rate: float = 0.02

    def __post_init__(self):
        if self.min_length < 2 or not 0 < self.false_discovery_rate < 1:
            raise ValueError(
                "min_length must be 2 or more, and false_discovery_rate between 0 and 1"
            )


def find_secrets(
    docs: DataFrame, screening: ScreeningConfig = ScreeningConfig()
) -> DataFrame:
    """Set ``secrets`` on every row: its spans ``(kind, start, end)``, by start and then in the order of ``KINDS``.

    Positions are code points from 0, the end exclusive. Spans of different kinds may overlap. A null
    or empty text has none. Rows are judged one by one, so repeats and other columns stay as they are.
    """
    return docs.withColumn("secrets", secret_spans(text_or_empty(), screening))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    screening: ScreeningConfig = ScreeningConfig(),
) -> DataFrame:
    """Replace each stretch of ``text`` that secrets cover by ``mask``. Other texts, null ones too, do not change."""
    text = text_or_empty()
    redacted = let(
        secret_spans(text, screening),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(
            col("text")
        ),
    )
    return docs.withColumn("text", redacted)


def secret_spans(
    text: Column, screening: ScreeningConfig = ScreeningConfig()
) -> Column:
    """The spans of ``find_secrets`` for a text that is not null."""
    # A value that is too short still uses up its characters, so the length is not part of the pattern.
    assignments = F.filter(
        _find_matches(text, ASSIGNMENT),
        lambda match: length(regexp_extract(match["text"], ASSIGNMENT, 2))
        >= MIN_ASSIGNED_VALUE_LENGTH,
    )
    found = (
        assignments,
        _find_matches(text, ACCESS_KEY),
        _find_matches(text, HEX_STRING),
        _find_random_spans(text, screening),
    )

    def sortable(kind: int, matches: Column) -> Column:
        return transform(
            matches,
            lambda m: struct(
                m["start"].alias("start"),
                lit(kind).alias("kind"),
                m["end"].alias("end"),
            ),
        )

    def named(span: Column) -> Column:
        kind = array(*map(lit, KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(
        sort_array(concat(*(sortable(*pair) for pair in enumerate(found)))), named
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """``(start, end, text)`` of the leftmost, non-overlapping matches, placed by the lengths of the gaps."""

    def place(found: Column) -> Column:
        gaps = when(
            size(found) > 0, F.slice(split(text, pattern), 1, size(found))
        ).otherwise(found)
        lengths = flatten(
            zip_with(gaps, found, lambda gap, match: array(length(gap), length(match)))
        )
        starts = F.filter(exclusive_prefix_sums(lengths), lambda _, i: i % 2 == 1)
        return zip_with(
            starts,
            found,
            lambda at, match: struct(
                at.alias("start"),
                (at + length(match)).alias("end"),
                match.alias("text"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), place)


def _find_random_spans(text: Column, screening: ScreeningConfig) -> Column:
    """The candidates that a weighted Benjamini-Hochberg procedure over the document does not clear."""

    def weighted_p_value(candidate: Column) -> Column:
        token = candidate["text"]
        alphabet = randomness.infer_encoding(token)["alphabet"]
        p_value = let(
            alphabet, lambda symbols: randomness.combined_p_value(token, symbols)
        )
        return p_value * (length(token) / screening.min_length) ** 2

    def uncleared(candidates: Column, p_values: Column) -> Column:
        cutoff = randomness.rejection_cutoff(p_values, screening.false_discovery_rate)
        return let(
            cutoff,
            lambda cleared: F.filter(candidates, lambda _, i: p_values[i] > cleared),
        )

    return let(
        _find_matches(text, f"[A-Za-z0-9+/_-]{{{screening.min_length},}}"),
        lambda candidates: let(
            transform(candidates, weighted_p_value),
            lambda ps: uncleared(candidates, ps),
        ),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    # With starts and ends sorted apart, the text is uncovered from the i-th end to a later (i+1)-th start.
    resumes = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    pauses = array_append(sort_array(spans["start"]), length(text).cast("long"))
    gaps = zip_with(
        resumes,
        pauses,
        lambda start, end: struct(start.alias("at"), (end - start).alias("length")),
    )
    kept = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == size(spans))
    )

    def join_kept(characters: Column) -> Column:
        parts = transform(
            kept,
            lambda gap: array_join(
                F.slice(characters, gap["at"] + 1, gap["length"]), ""
            ),
        )
        return array_join(parts, mask)

    return let(split(text, ""), join_kept)
