"""Mixing sources to target weights, block by block, with built-in functions only.

1. The words of each source are packed, document after document, into blocks of a fixed length.
2. Every output shard draws how many of its slots go to each source.
3. A source's n-th slot takes the block that a pseudorandom permutation of its blocks puts n-th.
   Each epoch has its own permutation, so no block comes again before all others have come.
4. Slots are joined to blocks by that index.

The plan is made from word counts alone. Texts are joined to it last, by ``Mix.blocks`` or ``Mix.documents``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tilth.llm.columns import let, int_div, row_key, text_or_empty
from tilth.llm.staging import Workspace, shuffle_tasks
from tilth.operators.joins import join_lookup, join_skewed
from tilth.operators.ordering import with_running_totals

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE = _WORD + r"[\x20\x09-\x0D]*"
_SHUFFLE_STEPS = 40
_ROWS_PER_CHUNK = 4096

WeightFn = Callable[[Column], Column]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Weigh the named sources as given, and all others by ``default``."""
    return lambda source: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(float(default)),
    )


def round_robin_weights(cycle: Sequence[float]) -> WeightFn:
    """Hand out ``cycle`` again and again to the sources in code point order, null last."""

    def weigh(source: Column) -> Column:
        place = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return array(*(lit(float(weight)) for weight in cycle))[place % len(cycle)]

    return weigh


@dataclass(frozen=True)
class MixConfig:
    """The mix holds ``budget`` times the corpus's words, but no source more than ``max_epochs`` times."""

    weigh: WeightFn
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and epochs and lengths must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``sources`` has each source's size and target. ``pieces`` has a row for each part of a document
    that fills a part of a slot, and rows without a slot for what is not drawn.
    """

    docs: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """``(doc_id, size, source_size, target, taken, source)`` for every input row; repeats count in ``taken``."""
        taken = self.pieces.groupBy("origin", "key", "copy", "size").agg(
            zeroifnull(F.sum("words")).alias("taken")
        )
        return join_skewed(taken, self.sources, ["origin"]).select(
            "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def blocks(self) -> DataFrame:
        """The training data, ``(shard, slot, source, epoch, block, doc_ids, tokens)``.

        All blocks are full, but for the last of a source and the one at which it reaches its target.
        """
        words = regexp_extract_all(text_or_empty("row.text"), lit(_WORD), 0)

        def with_tokens(every: Column) -> Column:
            return transform(
                "pieces",
                lambda p: p.withField(
                    "tokens", F.slice(every, p["first"] + 1, p["words"])
                ),
            )

        parts = self._drawn_rows().select(
            "origin.source", "row.doc_id", "epoch", inline(let(words, with_tokens))
        )
        in_order = sort_array(collect_list(struct("place", "doc_id", "tokens")))
        slot = ("shard", "slot", "source", "epoch", "block")
        filled = parts.groupBy(*slot).agg(in_order.alias("parts"))
        return filled.select(
            *slot,
            col("parts.doc_id").alias("doc_ids"),
            flatten("parts.tokens").alias("tokens"),
        )

    def documents(self) -> DataFrame:
        """The same words as a corpus: an input row once for each epoch that draws from it.

        Where an epoch draws only some of a document's blocks, ``text`` holds only their words.
        """
        words = regexp_extract_all("row.text", lit(_WORD_AND_SPACE), 0)
        drawn = let(
            words,
            lambda every: transform(
                "pieces", lambda p: F.slice(every, p["first"] + 1, p["words"])
            ),
        )
        text = when(col("whole"), col("row.text")).otherwise(
            array_join(flatten(drawn), "")
        )
        return self._drawn_rows().select(
            inline(array(col("row").withField("text", text)))
        )

    def _drawn_rows(self) -> DataFrame:
        piece = struct("first", "words", "shard", "slot", "block", "place")
        draws = (
            self.pieces.filter(col("words") > 0)
            .groupBy("origin", "key", "copy", "epoch")
            .agg(
                sort_array(collect_list(piece)).alias("pieces"),
                (F.sum("words") == F.max("size")).alias("whole"),
            )
        )
        others = to_json(col("row").dropFields("text"))
        rows = self.docs.select(
            _origin(), row_key().alias("key"), struct("*").alias("row")
        )
        return (
            rows.groupBy("origin", "key")
            .agg(min_by("row", others).alias("row"))
            .join(draws, ["origin", "key"])
        )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> MixPlan:
    """Plan a mix of ``docs (doc_id, text, source)``, in which each source gives its target to the nearest word.

    Words are separated by ASCII white space. A null source is a source like any other; a null or
    empty text has no words and is never drawn. Every repeat of a row counts as a document, and
    rows that agree in id, text and source are such repeats. The plan depends on the rows and the
    recipe only, not on their order or partitioning. Targets are settled in one task, over one row per source.
    """
    with Workspace(docs.sparkSession) as work:
        size = regexp_count(text_or_empty(), lit(_WORD)).cast("long").alias("size")
        sizes = docs.select(_origin(), row_key().alias("key"), size)
        sizes = work.stage(
            sizes.groupBy("origin", "key", "size").agg(count("*").alias("copies")),
            "sizes",
        )
        sources = work.result(_allocate_targets(sizes, recipe), "sources")
        counts = work.stage(shard_counts(sources, recipe), "shard-counts")
        pieces = _fill_slots(
            _pack_documents(sizes, recipe), _slots(counts, sources, recipe), recipe
        )
        return MixPlan(docs, sources, work.result(pieces, "pieces"))


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. size - 1, chosen by ``key``, sends ``index``.

    This is Hoang, Morris and Rogaway's swap-or-not shuffle, which works on any size without a table.
    """

    def swap_or_not(place: Column, step_key: Column) -> Column:
        partner = pmod(pmod(step_key, size) - place, size)
        return when(
            xxhash64(step_key, greatest(place, partner)) < 0, partner
        ).otherwise(place)

    step_keys = transform(
        sequence(lit(1), lit(_SHUFFLE_STEPS)), lambda step: xxhash64(step, *key)
    )
    return aggregate(step_keys, index.cast("long"), swap_or_not)


def shard_counts(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """``(origin, shard, slots)``: each shard's multinomial draw of sources, given that all meet their quotas.

    Independent draws would miss small targets and overrun the epoch limit. Conditioning on the totals
    comes to dealing each source's tickets over all slots at random, which no shard has to wait for.
    """
    before = F.sum("quota").over(Window.orderBy("origin")) - col("quota")
    total = F.sum("quota").over(Window.partitionBy())
    quotas = sources.select(
        "origin", "quota", before.alias("before"), total.alias("total")
    )
    tickets = _replicate_rows(quotas, "quota", "ticket")
    slot = permute_index(col("before") + col("ticket"), col("total"), lit(recipe.seed))
    shard = int_div(slot, recipe.shard_blocks).alias("shard")
    return (
        tickets.select("origin", shard)
        .groupBy("origin", "shard")
        .agg(count("*").alias("slots"))
    )


def _origin() -> Column:
    """The source in a struct, so that the null source joins."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _allocate_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """``(origin, source_size, target, quota)``: the budget shared by weight, with any excess over a limit reshared."""
    size = col("source_size")
    weight = col("weight")
    sources = sizes.groupBy("origin").agg(
        F.sum(col("size") * col("copies")).alias("source_size")
    )
    sources = sources.withColumn("weight", recipe.weigh(col("origin.source")))

    # Sources reach their limit in this order. Supposing that exactly those before some source do
    # gives a number of words per unit of weight, and the true number is the greatest of these.
    filling = Window.orderBy(try_divide(size, weight).asc_nulls_last(), "origin")
    everything = Window.partitionBy()
    spent = recipe.max_epochs * (
        F.sum(size).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    passed_weight = F.sum(weight).over(
        filling.rowsBetween(Window.unboundedPreceding, -1)
    )
    open_weight = F.sum(weight).over(everything) - zeroifnull(passed_weight)
    level = when(
        weight > 0,
        try_divide(recipe.budget * F.sum(size).over(everything) - spent, open_weight),
    )
    share = weight * zeroifnull(F.max("level").over(everything))
    sources = sources.withColumn("level", level).withColumn(
        "target", least(share, size * float(recipe.max_epochs))
    )

    words = F.round("target").cast("long")
    quota = int_div(words, size) * _block_count(size, recipe) + _block_count(
        words % size, recipe
    )
    return sources.select(
        "origin", size, "target", when(size > 0, quota).otherwise(0).alias("quota")
    )


def _block_count(words: Column, recipe: MixConfig) -> Column:
    return int_div(words + (recipe.block_words - 1), recipe.block_words)


def _replicate_rows(rows: DataFrame, times: str, name: str) -> DataFrame:
    """Each row ``times`` times, numbered from 0 in ``name``. A large count is spread over many tasks."""
    last = col(times) - 1
    chunks = rows.filter(last >= 0).withColumn(
        "_from", explode(sequence(lit(0), last, lit(_ROWS_PER_CHUNK)))
    )
    numbers = sequence("_from", least(col("_from") + (_ROWS_PER_CHUNK - 1), last))
    spread = chunks.repartition(shuffle_tasks(rows.sparkSession), *chunks.columns)
    return spread.withColumn(name, explode(numbers)).drop("_from")


def _pack_documents(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """``(origin, key, copy, size, start)``: each source's documents end to end, in a pseudorandom order."""
    shuffled = struct(xxhash64(lit(recipe.seed), "key").alias("hash"), "key")
    slice_bits = (4 * shuffle_tasks(sizes.sparkSession)).bit_length()
    rows = sizes.withColumns({"order": shuffled, "words": col("size") * col("copies")})
    rows = with_running_totals(
        rows, ["origin"], "order", shiftright("order.hash", 64 - slice_bits), ["words"]
    )
    rows = rows.select(
        "origin",
        "key",
        "size",
        "copies",
        (col("running_words") - col("words")).alias("start"),
    )
    start = col("start") + col("copy") * col("size")
    return _replicate_rows(rows, "copies", "copy").select(
        "origin", "key", "copy", "size", start.alias("start")
    )


def _slots(counts: DataFrame, sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """``(origin, block, epoch, shard, slot, length)``: the block in each slot, and how many of its words count."""
    counts = with_running_totals(
        counts, ["origin"], "shard", int_div(col("shard"), _ROWS_PER_CHUNK), ["slots"]
    )
    turns = sequence(col("running_slots") - col("slots"), col("running_slots") - 1)
    slots = join_lookup(counts, sources, ["origin"]).withColumn("turn", explode(turns))

    size = col("source_size")
    seed = lit(recipe.seed)
    epoch = int_div(col("turn"), _block_count(size, recipe))
    step = col("turn") % _block_count(size, recipe)
    # A short last block comes last in every epoch, so that the words before any turn are known.
    full_blocks = int_div(size, recipe.block_words)
    block = when(
        step < full_blocks, permute_index(step, full_blocks, seed, col("origin"), epoch)
    ).otherwise(step)
    still_due = (
        F.round("target").cast("long") - epoch * size - step * recipe.block_words
    )
    in_shard = Window.partitionBy("shard").orderBy(
        xxhash64(seed, "origin", "turn"), "origin", "turn"
    )
    return slots.select(
        "origin",
        block.alias("block"),
        epoch.alias("epoch"),
        "shard",
        (row_number().over(in_shard) - 1).alias("slot"),
        least(still_due, lit(recipe.block_words)).alias("length"),
    )


def _fill_slots(packed: DataFrame, slots: DataFrame, recipe: MixConfig) -> DataFrame:
    """Join by block index. A piece is ``words`` words from the document's ``first``, at ``place`` in the block."""
    start = col("start")
    end = col("start") + col("size")
    touched = sequence(
        int_div(start, recipe.block_words), int_div(end - 1, recipe.block_words)
    )
    parts = packed.withColumn(
        "block",
        explode(when(end > start, touched).otherwise(array(_salted_empty_block()))),
    )
    block_start = col("block") * recipe.block_words
    begin = greatest(start, block_start)
    words = greatest(least(end, block_start + zeroifnull("length")) - begin, lit(0))
    return parts.join(slots, ["origin", "block"], "left").select(
        *("origin", "key", "copy", "size", "block", "epoch", "shard", "slot"),
        (begin - start).alias("first"),
        (begin - block_start).alias("place"),
        words.alias("words"),
    )


def _salted_empty_block() -> Column:
    """A negative index for an empty document, varied so that empty documents do not meet in one task."""
    return -1 - pmod(xxhash64("key", "copy"), lit(1 << 30))
