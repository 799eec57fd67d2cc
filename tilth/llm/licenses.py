"""License notice detection with an exact set-containment join, using only built-in Spark functions.

A block is a paragraph, tokenized into word bigrams so that a notice matches regardless of line
wrapping, while scattered words do not. A block matches a template when it contains a given
fraction of the template's tokens. Tokens are ordered by corpus frequency, rarest first, and prefix,
length and positional filters leave few candidate pairs to verify, with no false negatives.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    arrays_overlap,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    least,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tilth.llm.columns import let, row_key, text_or_empty
from tilth.llm.license_templates import PHRASES, TEMPLATES, Template
from tilth.llm.staging import Workspace
from tilth.operators.joins import join_lookup

# ASCII punctuation, whitespace and control characters. They are listed individually because Java's regex engine
# checks listed characters with a table lookup, but makes several calls per input character to test multiple ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_PARAGRAPH_BREAK = r"\n[\x20\t\r]*\n"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# All broadcast and collected data derives from the templates, so this limit bounds its size.
MAX_TEMPLATE_CHARACTERS = 4_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``(doc_id, n_words, mentions, notices)`` for every row, including duplicates and null ids.

    ``mentions (word, label)`` holds the zero-based word offsets at which the lowercase ``phrases``
    occur. ``notices (block, label, containment)`` holds the highest-scoring ``containment_join``
    matches per block and template family, including ties.
    Both are sorted, and empty for null or empty text. Other input columns are ignored.
    """
    max_containment = F.max("containment").over(
        Window.partitionBy("key", "block", "family")
    )
    notices = (
        containment_join(docs, templates, threshold)
        .withColumn("best", max_containment)
        .filter(col("containment") == col("best"))
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("block", "label", "containment"))).alias(
                "notices"
            )
        )
    )
    scanned = docs.select(
        row_key().alias("key"),
        regexp_count(text_or_empty(), lit(_WORD)).cast("long").alias("n_words"),
        _find_mentions(text_or_empty(), phrases).alias("mentions"),
    )
    return join_lookup(scanned, notices, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        "mentions",
        coalesce("notices", array()).alias("notices"),
    )


def containment_join(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return every ``(key, block, template, label, family, containment)`` with containment of at least ``threshold``.

    ``key.doc_id`` identifies the document; blocks and templates are numbered from 0. Duplicate rows
    match once. A template with fewer than two words has no tokens and matches nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if (
        not templates
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"give at least one template, and at most {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    with Workspace(docs.sparkSession) as work:
        template_sets = work.stage(
            _template_sets(docs.sparkSession, templates), "templates"
        )
        vocabulary = template_sets.select(explode("tokens").alias("token")).distinct()
        vocabulary = vocabulary.withColumn(
            "code", row_number().over(Window.orderBy("token")) - 1
        )
        vocabulary = work.stage(vocabulary, "vocabulary")
        blocks = work.stage(
            _encode_tokens(_block_tokens(docs), vocabulary, "key", "block"), "blocks"
        )
        template_tokens = template_sets.select(
            "template", "label", "family", explode("tokens").alias("token")
        )
        template_sets = _encode_tokens(
            template_tokens, vocabulary, "template", "label", "family"
        )

        ranks = _frequency_ranks(blocks, vocabulary)
        sorted_ranks = sort_array(transform("codes", lambda code: ranks[code]))
        blocks = blocks.select("key", "block", sorted_ranks.alias("held"))
        template_sets = template_sets.select(
            "template", "label", "family", sorted_ranks.alias("sought")
        )
        return work.result(
            _filter_and_verify(blocks, template_sets, threshold), "notices"
        )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _bigram(first: Column, second: Column) -> Column:
    return struct(first.alias("first"), second.alias("second"))


def _find_mentions(text: Column, phrases: Mapping[str, str]) -> Column:
    def find_phrase(words: Column, phrase: str, label: str) -> Column:
        phrase_words = array(*map(lit, phrase.split()))
        starts = transform(
            words,
            lambda _, i: when(
                F.slice(words, i + 1, size(phrase_words)) == phrase_words, i
            ),
        )
        offsets = array_compact(starts)
        return transform(
            offsets,
            lambda i: struct(i.cast("long").alias("word"), lit(label).alias("label")),
        )

    empty_array = array().cast("array<struct<word: long, label: string>>")
    mentions = let(
        _words(translate(text, _UPPER, _LOWER)),
        lambda words: sort_array(
            concat(
                empty_array, *(find_phrase(words, *entry) for entry in phrases.items())
            )
        ),
    )
    # Skip tokenization when the text does not contain the last word of any phrase.
    last_words = "|".join(sorted({rf"\Q{phrase.split()[-1]}\E" for phrase in phrases}))
    return when(text.rlike(f"(?i){last_words}"), mentions).otherwise(empty_array)


def _template_sets(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    fields = zip(Template._fields, zip(*templates, strict=True), strict=True)
    template_array = arrays_zip(
        *(lit(list(values)).alias(name) for name, values in fields)
    )
    rows = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "entry")
    )

    def to_bigrams(words: Column) -> Column:
        return transform(
            F.slice(words, 2, size(words)),
            lambda word, prev_idx: _bigram(words[prev_idx], word),
        )

    tokens = let(_words(lower("entry.text")), to_bigrams)
    return rows.select(
        "template", "entry.label", "entry.family", tokens.alias("tokens")
    )


def _block_tokens(docs: DataFrame) -> DataFrame:
    paragraphs = posexplode(split(lower(text_or_empty()), _PARAGRAPH_BREAK)).alias(
        "block", "paragraph"
    )
    keyed = docs.select(row_key().alias("key"), "text")
    blocks = keyed.select("key", paragraphs).select(
        "key", "block", _words(col("paragraph")).alias("words")
    )
    # posexplode_outer stops Spark from tokenizing each paragraph a second time just to check whether it is empty.
    words = blocks.select(
        "key", "block", "words", posexplode_outer("words").alias("at", "word")
    )
    return words.select(
        "key", "block", _bigram(col("word"), get("words", col("at") + 1)).alias("token")
    )


def _encode_tokens(
    tokens: DataFrame, vocabulary: DataFrame, *group_cols: str
) -> DataFrame:
    """Collect each group's set of token codes. Out-of-vocabulary tokens cannot affect containment and are dropped."""
    # Join on the hash: nearly all tokens are out of vocabulary, and a hash is much faster to compare than two words.
    lookup = broadcast(vocabulary.withColumnRenamed("token", "known"))
    candidates = tokens.join(lookup, xxhash64("token") == xxhash64("known"))
    code = when(col("token") == col("known"), col("code"))
    return candidates.groupBy(*group_cols).agg(collect_set(code).alias("codes"))


def _frequency_ranks(blocks: DataFrame, vocabulary: DataFrame) -> Column:
    """Return a constant array mapping each token code to its rank by block frequency, rarest first."""
    codes = blocks.select(explode("codes").alias("code")).unionByName(
        vocabulary.select("code")
    )
    rarest_first = [
        code
        for code, _ in sorted(
            codes.groupBy("code").count().collect(), key=lambda row: row[::-1]
        )
    ]
    ranks = sorted(range(len(rarest_first)), key=rarest_first.__getitem__)
    return from_json(lit(str(ranks)), "array<int>")


def _filter_and_verify(
    blocks: DataFrame, template_sets: DataFrame, threshold: float
) -> DataFrame:
    # The epsilon stops floating-point error from rounding a product such as 0.7 * 10 up past its true value.
    template_sets = template_sets.withColumn(
        "needed", ceil(size("sought") * threshold - 1e-9).cast("int")
    )
    min_overlap = col("needed")
    # Prefix filter: a matching block must contain one of the template's size - min_overlap + 1 rarest tokens.
    prefix = F.slice("sought", 1, size("sought") - min_overlap + 1)
    index = template_sets.select("*", posexplode(prefix).alias("sought_at", "rank"))
    probes = blocks.select("*", posexplode("held").alias("held_at", "rank"))

    length_filter = size("held") >= min_overlap
    positional_filter = (
        least(size("held") - col("held_at"), size("sought") - col("sought_at"))
        >= min_overlap
    )
    is_first_match = ~arrays_overlap(
        F.slice("held", 1, col("held_at")), F.slice("sought", 1, col("sought_at"))
    )
    overlap = size(array_intersect("held", "sought"))
    return (
        probes.join(broadcast(index), "rank")
        .filter(
            length_filter
            & positional_filter
            & is_first_match
            & (overlap >= min_overlap)
        )
        .select(
            "key",
            "block",
            "template",
            "label",
            "family",
            (overlap / size("sought")).alias("containment"),
        )
    )
