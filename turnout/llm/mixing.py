"""Mix sources to target weights with weighted fair queueing, using only native Spark operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count, including the document, divided by the source's weight.
Documents are scheduled by finish time until the budget is reached. An exhausted source's share is
redistributed to the others by weight, and every prefix of the mix has the target proportions.

Queues are consumed in order, so a source's last scheduled sample determines how many times each of
its documents was sampled. Applying a mix therefore needs only one cutoff row per source and no
document-level join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.columns import WORD, with_prefix_sums
from turnout.operators.joins import lookup_join
from turnout.operators.ranking import number_rows
from turnout.session import materialize

# Sort order of the samples within a queue.
_ORDER_COLUMNS = ("epoch", "lot", "entry", "repeat")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("queue")


def _entry() -> Column:
    """Build a key that identifies a document even when ids are null or duplicated."""
    return F.struct(
        "doc_id", F.xxhash64("source", F.lit(0), "text").alias("hash")
    ).alias("entry")


def _shuffle_key(seed: int, epoch: Column) -> Column:
    """Return the pseudorandom sort key of an ``entry`` within its queue for one epoch."""
    return F.xxhash64(F.lit(seed), epoch, "entry").alias("lot")


def _with_repeat_index(df: DataFrame) -> DataFrame:
    """Add ``repeat``, a zero-based row index per ``entry``, to a materialized DataFrame."""
    if df.groupBy("entry").count().filter(F.col("count") > 1).isEmpty():
        return df.withColumn("repeat", F.lit(0).cast("long"))
    numbered = number_rows(df, ["entry"], "repeat")
    duplicate_offsets = materialize(
        numbered.groupBy("entry")
        .agg(F.min("repeat").alias("first"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    repeat_index = F.zeroifnull(F.col("repeat") - F.col("first")).alias("repeat")
    return materialize(
        lookup_join(numbered, duplicate_offsets, "entry").select(
            *df.columns, repeat_index
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix. Stores ids and sizes, but no document text."""

    _rows: DataFrame
    _sources: DataFrame
    _served: DataFrame
    _seed: int

    def schedule(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``epoch``, ``words`` and ``start`` for each sample.

        ``start`` is the sample's word offset in the mix, and defines the mix order.
        """
        return self._served.select(
            "entry.doc_id", "queue.source", "epoch", "words", "start"
        )

    def report(self) -> DataFrame:
        """Return each input row's ``size``, source size, source target and sampled word count."""
        copies = F.when(F.col("size") > 0, self._turns_taken()).otherwise(0)
        return lookup_join(self._rows, self._sources, "queue").select(
            "entry.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * copies).alias("taken"),
            "queue.source",
            copies.alias("copies"),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns, repeated once per time they are sampled.

        Documents not in the plan are sampled at the same rate as the rest of their source.
        """
        non_empty = documents.filter(F.col("text").rlike(WORD))
        keyed = non_empty.select(
            _entry(), _source_join_key(), F.struct("*").alias("document")
        )
        explode_copies = F.explode(
            F.array_repeat(F.lit(0), self._turns_taken().cast("int"))
        )
        cutoffs = self._sources.select("queue", "last")
        with_cutoffs = lookup_join(keyed, cutoffs, "queue", "inner")
        indexed = with_cutoffs.withColumn("repeat", F.lit(0).cast("long"))
        # Duplicates sort together, so only those of a source's last entry can straddle the cutoff.
        is_last = F.col("entry") == F.col("last.entry")
        duplicates = lookup_join(
            self._rows.filter(F.col("repeat") > 0), cutoffs, "queue", "inner"
        )
        if not duplicates.filter(is_last).isEmpty():
            cutoff_rows = _with_repeat_index(materialize(with_cutoffs.filter(is_last)))
            indexed = indexed.filter(~is_last).unionByName(cutoff_rows)
        return indexed.withColumn("copy", explode_copies).select("document.*")

    def _turns_taken(self) -> Column:
        """Count a row's samples up to and including its source's ``last`` scheduled sample."""
        epoch = F.col("last.epoch")
        within_cutoff = F.struct(
            epoch, _shuffle_key(self._seed, epoch), "entry", "repeat"
        ) <= F.col("last")
        return F.zeroifnull(epoch + within_cutoff.cast("long"))


def cycled_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Give each ``source`` a ``weight`` by cycling ``pattern`` in code point order, nulls last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "number")
    pattern_index = ((F.col("number") - 1) % len(pattern)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in pattern]), pattern_index)
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, in at most ``epochs`` passes.

    ``documents`` contains ``doc_id``, ``source`` and ``text``; other columns are ignored.
    ``weights`` contains ``source`` and ``weight``; multiple weights for a source are summed. The
    mix never exceeds the budget and is independent of input partitioning.

    Null is a valid source or id. A source without a positive weight has a target of 0. Text that is
    null or has no words has size 0 and is never sampled. Ties in finish time are broken by source.
    Rows with the same id, source and text are scheduled separately and consecutively, in arbitrary
    order, so the cutoff may fall between them. Empty input produces an empty mix.
    """
    if budget < 0 or epochs < 1:
        raise ValueError(
            "the budget must not be negative, and there must be at least one epoch"
        )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD))).cast("long")
    entries = _with_repeat_index(
        materialize(
            documents.select(_entry(), _source_join_key(), word_count.alias("size"))
        )
    )
    sources = materialize(
        entries.select("queue", "size")
        .unionByName(
            weights.select(_source_join_key(), F.col("weight").cast("double")), True
        )
        .groupBy("queue")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
        .withColumn("supply", F.col("source_size") * epochs)
    )
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active = sources.filter((F.col("weight") > 0) & (F.col("supply") > 0))
    target = F.least(
        F.col("supply").cast("double"),
        F.col("weight") * _virtual_cutoff_time(active, word_budget),
    )
    scheduled = _schedule_within_budget(entries, active, word_budget, epochs, seed)
    cutoffs = scheduled.groupBy("queue").agg(
        F.max(F.struct(*_ORDER_COLUMNS)).alias("last")
    )
    targets = sources.select("queue", "source_size", target.alias("target"))
    return MixPlan(
        entries, materialize(targets.join(cutoffs, "queue", "left")), scheduled, seed
    )


def _virtual_cutoff_time(sources: DataFrame, word_budget: float) -> float:
    """Compute the virtual time at which the budget is reached, treating documents as divisible.

    Assuming that exactly the first ``k`` sources are exhausted gives a candidate time for each
    ``k``. A wrong ``k`` overestimates the words scheduled, so the true time is the maximum.
    """
    exhaustion_time = F.col("supply") / F.col("weight")
    ordered = with_prefix_sums(
        sources, [exhaustion_time, "queue"], spent="supply", retired="weight"
    )
    total_weight = sources.agg(F.sum("weight")).first()[0] or 0.0
    remaining_weight = F.greatest(total_weight - F.col("retired"), "weight")
    return (
        ordered.agg(F.max((word_budget - F.col("spent")) / remaining_weight)).first()[0]
        or 0.0
    )


def _schedule_within_budget(
    entries: DataFrame, sources: DataFrame, word_budget: float, epochs: int, seed: int
) -> DataFrame:
    """Schedule samples within the budget. Range-partitioned sums avoid one task per source."""
    samples = (
        entries.filter(F.col("size") > 0)
        .withColumnRenamed("size", "words")
        .withColumn("epoch", F.explode(F.lit(list(range(epochs)))))
        .withColumn("lot", _shuffle_key(seed, F.col("epoch")))
    )
    with_offsets = materialize(
        with_prefix_sums(samples, ["queue", *_ORDER_COLUMNS], ahead="words")
    )
    queue_offsets = materialize(
        with_offsets.groupBy("queue")
        .agg(F.min("ahead").alias("head"))
        .join(sources.select("queue", "weight"), "queue")
    )
    finish_time = (F.col("ahead") - F.col("head") + F.col("words")) / F.col("weight")
    with_finish_times = lookup_join(
        with_offsets, queue_offsets, "queue", "inner"
    ).select("queue", *_ORDER_COLUMNS, "words", finish_time.alias("finish"))
    ordered = with_prefix_sums(with_finish_times, ["finish", "queue"], start="words")
    return materialize(ordered.filter(F.col("start") + F.col("words") <= word_budget))
