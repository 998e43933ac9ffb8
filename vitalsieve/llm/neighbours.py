"""Approximate maximum inner product search using shifted space-filling curves.

All vectors are sorted along several Hilbert curves by range partitioning. Each query is compared
with the corpus rows in a window around its position on each curve. The top candidates from all
windows are merged and ranked by exact inner product.

The required window size depends on the data, so it is calibrated. A brute-force search over a
bounded sample of queries provides the ground truth, and the smallest window that reaches the target
recall is used. The window stays small for clustered embeddings. For unstructured vectors it
approaches a full scan in order to maintain recall.

Each task compares a bounded range of queries with a bounded range of corpus rows. Ranges are split
by rank rather than by key, so duplicate vectors do not cause skew. Each curve needs its own
shuffled copy of the vectors, so a large table is searched a few curves at a time.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    percentile,
    posexplode,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from vitalsieve.llm.batches import flatten_lists
from vitalsieve.llm.hilbert import ShiftedCurves
from vitalsieve.operators.groups import attach
from vitalsieve.operators.ordering import number_sorted
from vitalsieve.workspace import freeing_shuffles, pin

_LOG = logging.getLogger(__name__)

_MAX_SCORES_PER_MATMUL = 1 << 21
# Size of a row excluding its vector, measured in vector components.
_ROW_OVERHEAD = 16
_TOP_K_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CurveSearchConfig:
    """Curve parameters, target recall for window calibration, and task size limits.

    A task holds up to ``task_values`` vector components each for corpus rows and queries. A pass
    shuffles up to ``pass_values`` components, but always covers at least one curve. Neither limit
    affects the result.
    """

    curves: int = 8
    axes: int = 12
    recall: float = 0.95
    sample_queries: int = 256
    task_values: int = 1 << 21
    pass_values: int = 1 << 27
    seed: int = 0


DEFAULT_SEARCH = CurveSearchConfig()


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    config: CurveSearchConfig = DEFAULT_SEARCH,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    score is the inner product in double precision, ties go to the smaller id, and a query never
    matches its own id. If there are fewer than ``k`` other rows, all are returned.

    A row is dropped if its id is null, or its vector is null, zero or contains a null or non-finite
    value. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded.
    """
    with freeing_shuffles(corpus.sparkSession):
        return _search(
            pin(_prepare_vectors(queries)), pin(_prepare_vectors(corpus)), k, config
        )


def _search(
    queries: DataFrame, corpus: DataFrame, k: int, config: CurveSearchConfig
) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    num_rows, dimension, max_norm = corpus.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    sample = queries.orderBy(xxhash64("id", lit(config.seed))).limit(
        config.sample_queries
    )
    sample = sample.toArrow()
    if not dimension or not len(sample):
        return _rank_top_k(corpus.sparkSession.createDataFrame([], _TOP_K_SCHEMA), k)

    curves = ShiftedCurves(dimension, max_norm, config.curves, config.axes, config.seed)
    query_positions, corpus_positions = _compute_curve_positions(
        queries, corpus, curves, dimension
    )
    ground_truth = _rank_top_k(
        corpus.mapInArrow(partial(_scan_all, sample, k, dimension), _TOP_K_SCHEMA), k
    )
    window = max(
        k + 1,
        _calibrate_window(
            ground_truth, query_positions, corpus_positions, config.recall
        ),
    )
    _LOG.info(
        "searching %d rows to either side on each of %d curves", window, config.curves
    )

    rows_per_task = max(config.task_values // (dimension + _ROW_OVERHEAD), 1)
    curves_per_pass = max(
        config.pass_values // (num_rows * (dimension + _ROW_OVERHEAD)), 1
    )
    top_k = None
    for first_curve in range(0, config.curves, curves_per_pass):
        in_pass = col("curve").between(first_curve, first_curve + curves_per_pass - 1)
        positions = query_positions.filter(in_pass), corpus_positions.filter(in_pass)
        tasks = _build_search_tasks(
            *positions, queries, corpus, window, rows_per_task
        ).groupBy("curve", "block", "run")
        candidates = tasks.applyInArrow(
            lambda task: _scan_windows(task, k, dimension, window), _TOP_K_SCHEMA
        )
        top_k = pin(
            _rank_top_k(
                candidates if top_k is None else candidates.union(top_k.drop("rank")), k
            )
        )
    return top_k


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = df.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    renamed = valid.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    return renamed.groupBy("id").agg(F.min("vector").alias("vector"))


def _compute_curve_positions(
    queries: DataFrame, corpus: DataFrame, curves: ShiftedCurves, dimension: int
) -> tuple[DataFrame, DataFrame]:
    """Return the position (``place``) of each ``id`` on each ``curve``, for queries and corpus.

    The position is the number of preceding corpus rows. A query sorts before corpus rows with the
    same key, which are ordered by ascending id. Queries also get a ``number`` in curve order.
    """

    def compute_curve_keys(df: DataFrame, is_query: bool) -> DataFrame:
        @arrow_udf("array<binary>")
        def curve_keys_udf(vectors: pa.Array) -> pa.Array:
            keys = curves.keys(_to_matrix(vectors, dimension), is_query)
            return pa.array(keys, pa.list_(pa.binary()))

        exploded_keys = posexplode(curve_keys_udf.asNondeterministic()("vector")).alias(
            "curve", "key"
        )
        return df.select(exploded_keys, lit(not is_query).alias("is_row"), "id")

    all_keys = pin(
        compute_curve_keys(queries, True).union(compute_curve_keys(corpus, False))
    )
    sorted_keys = all_keys.repartitionByRange(*all_keys.columns).sortWithinPartitions(
        *all_keys.columns
    )
    numbered = number_sorted(sorted_keys.drop("key"), "order")
    query_positions = number_sorted(numbered.filter("NOT is_row"), "number")
    return (
        query_positions.selectExpr(
            "id", "curve", "`order` - number AS place", "number"
        ),
        number_sorted(numbered.filter("is_row").select("id", "curve"), "place"),
    )


def _calibrate_window(
    ground_truth: DataFrame,
    query_positions: DataFrame,
    corpus_positions: DataFrame,
    recall: float,
) -> int:
    """Return the smallest window that reaches ``recall`` on ``ground_truth``, all curves combined."""
    pairs = ground_truth.select(col("query_id").alias("id"), "vec_id")
    positioned_pairs = attach(query_positions, pairs, ["id"], "inner").selectExpr(
        "id AS query_id", "vec_id AS id", "curve", "place AS query_place"
    )
    offset = col("place") - col("query_place")
    min_windows = (
        attach(corpus_positions, positioned_pairs, ["id", "curve"], "inner")
        .groupBy("query_id", "id")
        .agg(F.min(greatest(offset + 1, -offset)).alias("window"))
    )
    return min_windows.agg(ceil(percentile("window", recall))).first()[0] or 0


def _build_search_tasks(
    query_positions: DataFrame,
    corpus_positions: DataFrame,
    queries: DataFrame,
    corpus: DataFrame,
    window: int,
    rows_per_task: int,
) -> DataFrame:
    """Replicate query and corpus vectors to each search task that needs them.

    A task pairs a ``run`` of queries with a ``block`` of corpus rows that their windows overlap.
    """

    def block_index(offset: int) -> Column:
        return floor(greatest(col("place") + offset, lit(0)) / rows_per_task)

    query_blocks = query_positions.withColumns(
        {
            "run": floor(col("number") / rows_per_task),
            "block": explode(sequence(block_index(-window), block_index(window - 1))),
        }
    )
    run_ranges = query_blocks.groupBy("curve", "block").agg(
        F.min("run").alias("from"), F.max("run").alias("to")
    )
    corpus_rows = (
        attach(
            corpus_positions.withColumn("block", block_index(0)),
            run_ranges,
            ["curve", "block"],
            "inner",
        )
        .join(corpus, "id")
        .withColumn("run", explode(sequence("from", "to")))
    )
    columns = ["curve", "block", "run", "id", "place", "vector"]
    query_rows = query_blocks.join(queries, "id").select(
        *columns, lit(True).alias("is_query")
    )
    return query_rows.union(corpus_rows.select(*columns, lit(False)))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` distinct candidates. Spark prunes the rest before the shuffle."""
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = dense_rank().over(nearest_first).alias("rank")
    return (
        candidates.select("query_id", rank, "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _scan_all(
    queries: pa.Table, k: int, dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _select_top_k(queries, batch, k, dimension).to_batches()


def _scan_windows(task: pa.Table, k: int, dimension: int, window: int) -> pa.Table:
    queries = task.filter(task["is_query"])
    corpus = task.filter(pc.invert(task["is_query"]))
    return _select_top_k(queries, corpus, k, dimension, window)


def _select_top_k(
    queries: pa.Table,
    corpus: pa.Table | pa.RecordBatch,
    k: int,
    dimension: int,
    window: int | None = None,
) -> pa.Table:
    """Return each query's top ``k`` corpus rows, searching only within ``window`` positions if set."""
    if window is None:
        spans = np.tile([0, len(corpus)], (len(queries), 1))
    else:
        queries = queries.sort_by("place")
        corpus = corpus.sort_by("place")
        window_bounds = queries["place"].to_numpy()[:, None] + [-window, window]
        spans = np.searchsorted(corpus["place"].to_numpy(), window_bounds)
    corpus_ids = corpus["id"].to_numpy()
    corpus_vectors = _to_matrix(corpus["vector"], dimension)
    query_ids = queries["id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"], dimension)
    # Matmul can round identical rows differently, so only use it to shortlist, with a tolerance.
    tolerance = (
        1e-9 * np.abs(query_vectors).sum(axis=1) * np.abs(corpus_vectors).max(initial=0)
    )

    results = [(query_ids[:0], corpus_ids[:0], np.empty(0))]
    batch_size = max(_MAX_SCORES_PER_MATMUL // max(len(corpus), 1), 1)
    for offset in range(0, len(query_vectors), batch_size):
        low = spans[offset : offset + batch_size].min()
        high = spans[offset : offset + batch_size].max()
        for query_index, scores in enumerate(
            query_vectors[offset : offset + batch_size] @ corpus_vectors[low:high].T,
            offset,
        ):
            start, end = spans[query_index]
            scores = scores[start - low : end - low]
            # Keep k + 1 candidates, since the query's own row may be among them.
            threshold = (
                np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
            )
            candidates = start + np.flatnonzero(
                scores >= threshold - tolerance[query_index]
            )
            candidates = candidates[corpus_ids[candidates] != query_ids[query_index]]
            exact_scores = (
                corpus_vectors[candidates] * query_vectors[query_index]
            ).sum(axis=1)
            order = np.lexsort((corpus_ids[candidates], -exact_scores))[:k]
            results.append(
                (
                    np.full(len(order), query_ids[query_index]),
                    corpus_ids[candidates[order]],
                    exact_scores[order],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to ``dimension``."""
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimension]
