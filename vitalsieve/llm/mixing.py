"""Mix sources to target weights by balanced sampling of whole documents.

A source's sampling rate, its target divided by its size, is the expected number of copies of each
document. The integer part is guaranteed. The fractional part is an inclusion probability, which the
cube method rounds so that the source's sampled word and document counts both stay on target.

Only ids and sizes are shuffled. Each source is hash-partitioned into cells of bounded size, and the
flight phase runs on each cell until only a few documents are undecided. These are merged into new
cells and the process repeats, until one small landing phase per source remains. The sample depends
on the rows and the seed, not on the input partitioning.

A null source is treated as its own source. Null text has size 0. A source with no words or no
positive weight has target 0. Duplicate rows count as separate documents.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from vitalsieve.llm import cube_method
from vitalsieve.llm.rows import replicate_rows, row_identity, unpack_rows
from vitalsieve.operators.groups import Lookup, null_safe_join
from vitalsieve.workspace import pin, checkpoint_with_total

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Word budget and sampling settings for a source mix.

    ``budget`` times the total word count is allocated to sources by weight. No source is sampled
    more than ``max_repeats`` times; any shortfall is redistributed to the others. A task holds about
    ``cell_docs`` documents, and at most ``landing_docs`` per source enter the landing phase.
    """

    budget: float = 1.0
    max_repeats: int = 1
    cell_docs: int = 8192
    landing_docs: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.landing_docs <= min(16, self.cell_docs // 2):
            raise ValueError(
                "landing_docs must be from 2 to 16, and at most half of cell_docs"
            )


def plan_mix(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each document's copy count for the given ``weights`` (``source``, ``weight``).

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    the number of ``copies`` and the sampled word count ``taken``. Other columns of ``docs`` are
    ignored, and multiple weights for the same source are summed.
    """
    return _sample_copy_counts(docs, col("doc_id"), weights, config).select(
        col("tag").alias("doc_id"),
        *("source", "size", "source_size", "target", "copies"),
        (col("copies") * col("size")).alias("taken"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per sampled copy of each document, numbered from 1 in ``copy``."""
    row_key = row_identity(docs, "doc_id", "text")
    plan = (
        _sample_copy_counts(docs, row_key, weights, config)
        .groupBy(col("tag").alias("identity"))
        .agg(count("*").alias("found"), F.sum("copies").alias("copies"))
        .filter("found > 1 OR copies != 1")
    )
    return unpack_rows(replicate_rows(docs, row_key, plan), {"copy": "copy"})


def _sample_copy_counts(
    docs: DataFrame, row_key: Column, weights: DataFrame, config: MixConfig
) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.select(
        row_key.alias("tag"), "doc_id", "source", word_count.alias("size")
    )
    doc_counts = pin(doc_sizes.groupBy(*doc_sizes.columns).count())
    source_targets = Lookup(_targets(doc_counts, weights, config), ["source"])

    sample_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sample_hash = xxhash64("doc_id", "size", "twin", lit(config.seed))
    units = (
        source_targets.join(doc_counts)
        .withColumn("twin", explode(sequence(lit(1), "count")))
        .select(
            *("tag", "source", "size", "source_size", "target", "cells"),
            floor(sample_rate).alias("certain"),
            (sample_rate % 1).alias("chance"),
            sample_hash.alias("draw"),
            pmod(sample_hash, "cells").alias("cell"),
        )
    )
    max_cells = source_targets.summary.agg(F.max("cells")).first()[0] or 1
    rounded = _draw_balanced_sample(units, max_cells, config)
    return rounded.withColumn("copies", col("certain") + col("chance").cast("long"))


def _targets(doc_counts: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_size``, ``target`` and the number of ``cells`` for each source."""
    source_sizes = doc_counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        ceil(F.sum("count") / config.cell_docs).alias("cells"),
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources, total_words = checkpoint_with_total(
        null_safe_join(source_sizes, source_weights, ["source"]), col("source_size")
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    capacity = when(weight > 0, col("source_size") * config.max_repeats).otherwise(0)

    # Water-filling: raise the words per unit of weight each time more sources reach capacity.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= words_per_weight * weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(capacity.cast("double"), words_per_weight * weight)
            )
        words_per_weight = (
            config.budget * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_num_capped = num_capped


def _draw_balanced_sample(
    units: DataFrame, max_cells: int, config: MixConfig
) -> DataFrame:
    """Round each sampling unit's inclusion probability (``chance``) to 0 or 1."""
    merge_factor = config.cell_docs // config.landing_docs
    is_decided = col("chance").isin(0.0, 1.0)
    decided_dfs = []
    while True:
        units = units.groupBy("source", "cell").applyInArrow(
            lambda cell: _round_cell(cell, config.landing_docs), units.schema
        )
        if max_cells == 1:
            return reduce(DataFrame.union, decided_dfs, units)
        units = pin(units)
        decided_dfs.append(units.filter(is_decided))
        units = units.filter(~is_decided).withColumns(
            {
                "cell": floor(col("cell") / merge_factor),
                "cells": ceil(col("cells") / merge_factor),
            }
        )
        max_cells = -(-max_cells // merge_factor)


def _round_cell(cell: pa.Table, landing_docs: int) -> pa.Table:
    """Run the flight phase on a cell, then the landing phase if it is the source's only cell."""
    cell = cell.sort_by([("draw", "ascending"), ("tag", "ascending")])
    sizes = cell["size"].to_numpy()
    num_cells = cell["cells"][0].as_py()
    rng = np.random.default_rng(
        [num_cells, int(cell["draw"].to_numpy().view(np.uint64).sum())]
    )
    probabilities = cube_method.run_flight_phase(
        cell["chance"].to_numpy(), sizes, landing_docs, rng
    )
    if num_cells == 1:
        probabilities = cube_method.run_landing_phase(probabilities, sizes, rng)
    return cell.set_column(
        cell.column_names.index("chance"), "chance", pa.array(np.abs(probabilities))
    )
