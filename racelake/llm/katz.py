"""An n-gram language model with Good-Turing discounts and backoff, after Katz (1987).

    P(w | h) = d(c) * c / c(h)                            if h w was seen c > 0 times
    P(w | h) = alpha(h) * P(w | h minus its first word)   otherwise, with alpha = 1 for an unseen h

``alpha(h)`` is the probability mass freed by discounting, divided by the mass that the lower-order context assigns
to the words never seen after ``h``, so each context's distribution sums to exactly 1. The mass freed from unigrams
is assigned to the unknown token. If discounting frees no mass for a context, it gets one pseudo-count. N-grams are
never pruned.

Each order has a counts table and a contexts table, both sharded by the hash of the context. A skewed context is
salted by its next word to spread it over several shards, and its partial sums are aggregated across them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from racelake.llm.arrays import concat_ranges, run_offsets
from racelake.llm.packed_rows import (
    PAYLOAD_SCHEMA,
    ShardRouter,
    group_by_shard,
    find_rows,
    iter_unpacked_batches,
    sort_deterministically,
    pack_columns,
    hash_rows,
    encode_row_keys,
    sum_by_key,
    unpack_columns,
)
from racelake.llm.texts import ColumnBatch, map_batches
from racelake.llm.vocabulary import (
    TokenFrequencies,
    iter_blocks,
    encode_blocks,
    learn_vocabulary,
    split_into_blocks,
)
from racelake.operators.rows import union_all
from racelake.sources.scratch import (
    WIDE_ROW_PARQUET_OPTIONS,
    ScratchDirectory,
    write_table,
)

NGRAM_ORDER = 2
SHARD_TOKENS = 1 << 20
# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Caps the number of salted contexts and replicated shards, which bounds the data sent to each task. Anything past
# the cap holds less than a millionth of the tokens, and gives the same result from a single shard.
_MAX_SKEWED_CONTEXTS = 1 << 20
# Scores are summed in fixed point, as integer multiples of 1 / _HASH_SPACE_SIZE, so summation order has no effect.
_HASH_SPACE_SIZE = 1 << 32
_COUNTS, _CONTEXTS, _TOKENS, _SCORES = range(4)
_COUNTS_SCHEMA = (
    f"{PAYLOAD_SCHEMA}, covered BINARY, tokens BIGINT, partial ARRAY<STRUCT<crowd: INT, sums: ARRAY<DOUBLE>>>, "
    "frequent ARRAY<STRUCT<words: ARRAY<BIGINT>, count: BIGINT>>"
)


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Compute the discount ``d`` for each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    ``count_of_counts`` holds the number of n-grams seen once, twice and so on. Where it is too sparse or too noisy
    to give a discount in (0, 1], the count is not discounted.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(all="ignore"):
        correction = (
            (MAX_DISCOUNTED_COUNT + 1)
            * count_of_counts[MAX_DISCOUNTED_COUNT]
            / count_of_counts[0]
        )
        discounts = (
            (counts + 1) * count_of_counts[1:] / (counts * count_of_counts[:-1])
            - correction
        ) / (1 - correction)
    return np.concatenate(
        [[1.0], np.where((discounts > 0) & (discounts <= 1), discounts, 1.0), [1.0]]
    )


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def _compute_context_sums(
    counts: np.ndarray, offsets: np.ndarray, lower_order_mass: np.ndarray
) -> np.ndarray:
    """Return each context's total count, the lower-order mass of its successors, and its count-of-counts."""
    count_of_counts = [
        np.add.reduceat(counts == count, offsets, dtype=np.int64)
        for count in range(1, MAX_DISCOUNTED_COUNT + 2)
    ]
    return np.vstack(
        [np.add.reduceat(counts, offsets), lower_order_mass, *count_of_counts]
    )


def _compute_backoff_weights(
    sums: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and backoff weight ``alpha``."""
    total = sums[0]
    lower_order_mass = sums[1]
    count_of_counts = sums[2:]
    freed_mass = (np.arange(len(discounts)) * (1 - discounts))[1:] @ count_of_counts
    denominator = total + (freed_mass == 0)
    return denominator, (freed_mass + (freed_mass == 0)) / denominator / (
        1 - lower_order_mass
    )


def _unigram_probabilities(
    frequencies: TokenFrequencies, token_ids: np.ndarray
) -> np.ndarray:
    count_of_counts = [
        frequencies.sizes[frequencies.counts == count].sum()
        for count in range(1, MAX_DISCOUNTED_COUNT + 2)
    ]
    discounts = good_turing_discounts(np.array(count_of_counts))
    denominator, unknown_prob = _compute_backoff_weights(
        np.array([frequencies.tokens, 0, *count_of_counts], float), discounts
    )
    counts = frequencies[token_ids]
    return np.where(
        counts > 0, _apply_discounts(counts, discounts) / denominator, unknown_prob
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Shard assignment for one n-gram order. The skewed context ``crowded[:, i]`` spans ``spreads[i]`` shards."""

    shards: int
    unknown: int
    crowded: np.ndarray
    spreads: np.ndarray

    @property
    def order(self) -> int:
        return len(self.crowded) + 1

    def route(self, skip: int = 0) -> ShardRouter:
        """Return a router for rows whose n-gram starts after the first ``skip`` columns."""
        return ShardRouter(self.shards, lambda columns: self._shard_of(columns[skip:]))

    def _shard_of(self, columns: np.ndarray) -> np.ndarray:
        contexts = columns[: self.order - 1]
        words = columns[self.order - 1 : self.order]
        hashes = hash_rows(contexts)
        skew_idx = find_rows(self.crowded, contexts)
        skewed_rows = np.flatnonzero(skew_idx >= 0)
        hashes[skewed_rows] += (
            hash_rows(words[:, skewed_rows]) % self.spreads[skew_idx[skewed_rows]]
        )
        # A context with an out-of-vocabulary word is always unseen, so any shard can handle it.
        oov_rows = np.flatnonzero((contexts == self.unknown).any(axis=0))
        hashes[oov_rows] = hash_rows(columns[:, oov_rows])
        return hashes % self.shards


@dataclass(frozen=True)
class _OrderParams:
    """Parameters of one n-gram order, sent to every task. The weights cover only the skewed contexts."""

    layout: _ShardLayout
    discounts: np.ndarray
    denominators: np.ndarray
    alphas: np.ndarray

    def look_up(
        self, counts: np.ndarray, contexts: np.ndarray, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``ngrams`` in one shard. Return a seen mask and each probability, or ``alpha`` if unseen."""
        ngram_idx = find_rows(counts[:-1], ngrams)
        context_idx = find_rows(contexts[:-2], ngrams[:-1])
        denominators, alphas = contexts[-2:].view(np.float64)
        factors = np.append(alphas, 1.0)[context_idx]
        unmatched = np.flatnonzero(context_idx < 0)
        factors[unmatched] = np.append(self.alphas, 1.0)[
            find_rows(self.layout.crowded, ngrams[:-1, unmatched])
        ]
        seen = ngram_idx >= 0
        factors[seen] = (
            _apply_discounts(counts[-1], self.discounts)[ngram_idx[seen]]
            / denominators[context_idx[seen]]
        )
        return seen, factors


_LookupFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    folder: str,
    order: int = NGRAM_ORDER,
    *,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Fit a model on the rows where ``is_training`` is true, save it to a new ``folder`` and score all rows.

    Returns the same columns as ``KatzModel.score``. Rows are not deduplicated. With no training rows, every token
    is unknown and has probability 1. Null text is treated as empty and a null ``is_training`` as false. Empty input
    gives empty output, and other columns are not read. ``shard_tokens`` sets the approximate shard size and does
    not affect the scores.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    scratch = ScratchDirectory(spark, "katz")
    blocks = scratch.table(
        split_into_blocks(docs, is_training), WIDE_ROW_PARQUET_OPTIONS
    )
    write_table(learn_vocabulary(blocks, scratch), f"{folder}/vocabulary")
    write_table(
        spark.sql(f"SELECT {order:d} AS order, {shard_tokens:d} AS shard_tokens"),
        f"{folder}/settings",
    )

    model = KatzModel(spark, folder)
    corpus = encode_blocks(blocks, model.vocabulary, model.frequencies, scratch)
    scratch.drop(blocks)
    for n in range(2, order + 1):
        model._fit(corpus, n)
    return model._score(corpus, scratch)


class KatzModel:
    """A Katz backoff model loaded from a folder written by ``fit_and_score``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._levels: dict[int, _OrderParams] = {}
        self.order, self._shard_tokens = spark.read.parquet(
            f"{folder}/settings"
        ).first()
        self.vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        self.frequencies = TokenFrequencies.of(self.vocabulary)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the text including its end token, so an empty text has one token.
        ``base_score`` is the same measure under an add-one unigram baseline. The result also has ``train_tokens``,
        the number of tokens the model was trained on.
        """
        scratch = ScratchDirectory(self._spark, "katz")
        blocks = scratch.table(
            split_into_blocks(docs, lit(False)), WIDE_ROW_PARQUET_OPTIONS
        )
        corpus = encode_blocks(blocks, self.vocabulary, self.frequencies, scratch)
        scratch.drop(blocks)
        return self._score(corpus, scratch)

    def _path(self, n: int, table_name: str) -> str:
        return f"{self._folder}/{table_name}/order={n}"

    def _table(self, n: int, table_name: str) -> DataFrame:
        return self._spark.read.parquet(self._path(n, table_name))

    def _layout(self, n: int, skewed: pa.Table) -> _ShardLayout:
        contexts = (
            skewed["words"].combine_chunks().flatten().to_numpy().reshape(-1, n - 1).T
        )
        salt_buckets = -(-4 * skewed["count"].to_numpy() // self._shard_tokens)
        num_shards = math.ceil(self.frequencies.tokens / self._shard_tokens) or 1
        return _ShardLayout(num_shards, self.frequencies.words, contexts, salt_buckets)

    def _level(self, n: int) -> _OrderParams:
        if n not in self._levels:
            skewed = self._table(n, "crowded").toArrow()
            discounts = (
                self._table(n, "discounts").toArrow().sort_by("count")["discount"]
            )
            weights = (
                column.to_numpy()
                for column in (discounts, skewed["denominator"], skewed["alpha"])
            )
            self._levels[n] = _OrderParams(self._layout(n, skewed), *weights)
        return self._levels[n]

    def _crowded_contexts(self, n: int) -> pa.Table:
        """Return the ``words`` and ``count`` of skewed order-``n`` contexts: those over a quarter of a shard."""
        if n == 2:
            frequent = self.vocabulary.select(array("id").alias("words"), "count")
        else:
            frequent = self._table(n - 1, "counts").select(inline("frequent"))
        # Texts are padded with start tokens, so the all-start context has the same count as the end token.
        start_context = array_repeat(
            lit(self.frequencies.words + 1).cast("long"), n - 1
        ).alias("words")
        contexts = frequent.union(
            self.vocabulary.filter(length("word") == 0).select(start_context, "count")
        )
        skewed = contexts.filter(4 * col("count") > self._shard_tokens)
        return (
            skewed.orderBy(desc("count"), "words").limit(_MAX_SKEWED_CONTEXTS).toArrow()
        )

    def _fit(self, corpus: DataFrame, n: int) -> None:
        """Compute and write the tables for order ``n``. The lower-order tables must already exist."""
        skewed = self._crowded_contexts(n)
        counts = write_table(
            self._count(corpus, self._layout(n, skewed)),
            self._path(n, "counts"),
            WIDE_ROW_PARQUET_OPTIONS,
        )

        # One column per skewed context, plus a final column (crowd = -1) for the total over all contexts.
        sums = np.zeros((MAX_DISCOUNTED_COUNT + 3, len(skewed) + 1))
        sum_exprs = [F.sum(col("sums")[i]) for i in range(len(sums))]
        skew_idx, *totals = (
            counts.select(inline("partial"))
            .groupBy("crowd")
            .agg(*sum_exprs)
            .toArrow()
            .columns
        )
        sums[:, skew_idx.to_numpy()] = [total.to_numpy() for total in totals]
        discounts = good_turing_discounts(sums[2:, -1])
        denominators, alphas = _compute_backoff_weights(sums[:, :-1], discounts)
        for name, table in {
            "discounts": pa.table(
                {"count": range(len(discounts)), "discount": discounts}
            ),
            "crowded": skewed.append_column(
                "denominator", [denominators]
            ).append_column("alpha", [alphas]),
        }.items():
            write_table(
                self._spark.createDataFrame(table).coalesce(1), self._path(n, name)
            )
        params = self._level(n)

        def compute_context_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnBatch]:
            for shard, (row,) in group_by_shard(batches):
                ngrams, (lower_order_mass,) = unpack_columns(
                    row["payload"]
                ), unpack_columns(row["covered"]).view(np.float64)
                offsets = run_offsets(encode_row_keys(ngrams[: n - 1]))[:-1]
                contexts = ngrams[: n - 1, offsets]
                weights = np.array(
                    _compute_backoff_weights(
                        _compute_context_sums(ngrams[n], offsets, lower_order_mass),
                        params.discounts,
                    )
                )
                skew_idx = find_rows(params.layout.crowded, contexts)
                weights[:, skew_idx >= 0] = np.array(
                    [params.denominators, params.alphas]
                )[:, skew_idx[skew_idx >= 0]]
                yield _pack_shard_payload(
                    shard, np.vstack([contexts, weights.view(np.int64)])
                )

        contexts = map_batches(
            counts.select("shard", "payload", "covered"),
            compute_context_weights,
            PAYLOAD_SCHEMA,
        )
        write_table(contexts, self._path(n, "contexts"), WIDE_ROW_PARQUET_OPTIONS)

    def _count(self, corpus: DataFrame, layout: _ShardLayout) -> DataFrame:
        """Return one row per shard with its n-gram counts and the partial sums needed for the backoff weights."""
        n = layout.order
        frequencies = self.frequencies
        shard_tokens = self._shard_tokens
        # Above order 2, route each n-gram to the shard of its suffix first, to look up its lower-order probability.
        initial_router = (
            layout.route() if n == 2 else self._level(n - 1).layout.route(skip=1)
        )

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnBatch]:
            for block in iter_blocks(batches):
                columns = _extract_ngrams(block, n, layout.unknown + 1)
                columns = columns[
                    :,
                    block["training"]
                    .flatten()
                    .to_numpy(zero_copy_only=False)[columns[n]],
                ]
                columns[n] = 1
                yield initial_router.parcels(sum_by_key(columns, n))

        def add_lower_order_probs(
            lookup_fn: _LookupFunction, columns: np.ndarray
        ) -> Iterator[ColumnBatch]:
            lower_probs = lookup_fn(columns[1:n])[1].view(np.int64)
            yield layout.route().parcels(np.vstack([columns, lower_probs]))

        def build_shard_row(shard: int, columns: np.ndarray) -> ColumnBatch:
            counts = columns[n]
            offsets = run_offsets(encode_row_keys(columns[: n - 1]))[:-1]
            lower_probs = (
                _unigram_probabilities(frequencies, columns[1])
                if n == 2
                else columns[n + 1].view(np.float64)
            )
            lower_order_mass = np.add.reduceat(lower_probs, offsets)
            sums = _compute_context_sums(counts, offsets, lower_order_mass)
            skew_idx = find_rows(layout.crowded, columns[: n - 1, offsets])
            is_frequent = 4 * counts > shard_tokens
            return {
                **_pack_shard_payload(shard, columns[: n + 1]),
                "covered": [pack_columns(lower_order_mass.view(np.int64)[None])],
                "tokens": [counts.sum()],
                "partial": [
                    [
                        (-1, sums.sum(axis=1)),
                        *zip(skew_idx[skew_idx >= 0], sums.T[skew_idx >= 0].tolist()),
                    ]
                ],
                "frequent": [
                    list(zip(columns[:n, is_frequent].T.tolist(), counts[is_frequent]))
                ],
            }

        payloads = map_batches(
            corpus.select("n_tokens", "training", "tokens"),
            emit_partial_counts,
            PAYLOAD_SCHEMA,
        )
        if n > 2:
            totals = initial_router.sum_up(
                payloads, n, _pack_shard_payload, PAYLOAD_SCHEMA
            )
            payloads = self._visit(
                n - 1, totals, frequencies.tokens, add_lower_order_probs, PAYLOAD_SCHEMA
            )
        return layout.route().sum_up(payloads, n, build_shard_row, _COUNTS_SCHEMA)

    def _visit(
        self,
        n: int,
        payloads: DataFrame,
        num_tokens: int,
        process_batch: Callable[[_LookupFunction, np.ndarray], Iterator[ColumnBatch]],
        schema: str,
    ) -> DataFrame:
        """Co-partition ``payloads`` with the order-``n`` tables by shard and stream them through ``process_batch``.

        ``num_tokens`` is the approximate total number of packed rows. Hot shards, such as one that holds a very
        frequent n-gram, are replicated to spread the load.
        """
        params = self._level(n)
        counts = self._table(n, "counts")
        load_factor = (
            num_tokens / max(self.frequencies.tokens, 1) / (4 * self._shard_tokens)
        )
        hot_shards = counts.select(
            "shard", ceil(col("tokens") * load_factor).alias("copies")
        ).filter("copies > 1")
        tables = {
            _COUNTS: counts,
            _CONTEXTS: self._table(n, "contexts"),
            _TOKENS: payloads,
        }
        df = union_all(
            table.select("shard", "payload", lit(kind).alias("kind"))
            for kind, table in tables.items()
        )
        df = df.join(
            broadcast(
                hot_shards.orderBy(desc("copies"), "shard").limit(_MAX_SKEWED_CONTEXTS)
            ),
            "shard",
            "left",
        )
        num_replicas = coalesce("copies", lit(1))
        one_replica = array(pmod(xxhash64("payload"), num_replicas))
        all_replicas = sequence(lit(0), num_replicas - 1)
        df = df.withColumn(
            "copy",
            explode(when(col("kind") == _TOKENS, one_replica).otherwise(all_replicas)),
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnBatch]:
            for _, shard_rows in group_by_shard(batches):
                lookup_tables = dict.fromkeys(
                    (_COUNTS, _CONTEXTS), np.zeros((n + 1, 0), np.int64)
                )
                for kind, group in groupby(shard_rows, itemgetter("kind")):
                    if kind in lookup_tables:
                        lookup_tables[kind] = unpack_columns(next(group)["payload"])
                        continue
                    for columns in iter_unpacked_batches(group):
                        yield from process_batch(
                            partial(params.look_up, *lookup_tables.values()), columns
                        )

        return map_batches(
            sort_deterministically(df.repartition("shard", "copy"), "shard", "kind"),
            process_partition,
            schema,
        )

    def _score(self, corpus: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        n = self.order
        layout = self._level(self.order).layout
        doc_stats = arrays_zip(
            "doc_id", "training", "n_tokens", "n_known", "base_score"
        )
        documents = corpus.select("first_doc", posexplode(doc_stats)).selectExpr(
            "first_doc + pos AS doc", "col.*"
        )
        documents = scratch.table(documents)
        num_tokens = documents.agg(F.sum("n_tokens")).first()[0] or 0
        num_doc_shards = math.ceil(num_tokens / self._shard_tokens) or 1
        doc_router = ShardRouter(
            num_doc_shards, lambda columns: hash_rows(columns[:1]) % num_doc_shards
        )

        def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for block in iter_blocks(batches):
                columns = _extract_ngrams(block, n, layout.unknown + 1)
                columns[n] += block["first_doc"][0].as_py()
                yield layout.route().parcels(columns)

        def decode_scores(_: int, sums: np.ndarray) -> ColumnBatch:
            return {"doc": sums[0], "score": -sums[1] / _HASH_SPACE_SIZE}

        payloads = map_batches(
            corpus.select("first_doc", "n_tokens", "tokens"),
            emit_ngrams,
            PAYLOAD_SCHEMA,
        )
        scores = doc_router.sum_up(
            self._evaluate(n, payloads, num_tokens, doc_router, scratch),
            1,
            decode_scores,
            "doc BIGINT, score DOUBLE",
        )
        scores = scratch.table(scores)
        scratch.drop(corpus)
        train_tokens = lit(self.frequencies.tokens).cast("long")
        return (
            documents.join(scores, "doc")
            .drop("doc")
            .withColumn("train_tokens", train_tokens)
        )

    def _evaluate(
        self,
        n: int,
        payloads: DataFrame,
        num_tokens: int,
        doc_router: ShardRouter,
        scratch: ScratchDirectory,
    ) -> DataFrame:
        """Map packed (n-gram, document) rows to packed per-document costs, as fixed-point negative log10 values.

        A seen n-gram contributes its probability. An unseen one contributes ``alpha`` and backs off to the next
        lower order by dropping its first word.
        """
        frequencies = self.frequencies
        backoff_router = self._level(n - 1).layout.route() if n > 2 else None

        def score_batch(
            lookup_fn: _LookupFunction, columns: np.ndarray
        ) -> Iterator[ColumnBatch]:
            seen, factors = lookup_fn(columns[:n])
            backoff_ngrams = columns[1:, ~seen]
            if backoff_router:
                yield _with_kind(_TOKENS, backoff_router.parcels(backoff_ngrams))
            else:
                factors[~seen] *= _unigram_probabilities(frequencies, backoff_ngrams[0])
            costs = np.rint(np.log10(factors) * -_HASH_SPACE_SIZE).astype(np.int64)
            yield _with_kind(
                _SCORES,
                doc_router.parcels(sum_by_key(np.array([columns[n], costs]), 1)),
            )

        routed = self._level(n).layout.route().deliver(payloads)
        results = self._visit(
            n, routed, num_tokens, score_batch, f"kind INT, {PAYLOAD_SCHEMA}"
        )
        if not backoff_router:
            return results
        results = scratch.table(results, WIDE_ROW_PARQUET_OPTIONS)
        backoff_scores = self._evaluate(
            n - 1,
            results.filter(col("kind") == _TOKENS),
            num_tokens,
            doc_router,
            scratch,
        )
        return results.filter(col("kind") == _SCORES).union(backoff_scores)


def _pack_shard_payload(shard: int, columns: np.ndarray) -> ColumnBatch:
    return {"shard": [shard], "payload": [pack_columns(columns)]}


def _with_kind(kind: int, batch: ColumnBatch) -> ColumnBatch:
    return {"kind": [kind] * len(batch["shard"]), **batch}


def _extract_ngrams(block: pa.RecordBatch, n: int, start_token: int) -> np.ndarray:
    """Return the n-gram ending at each token of a block, followed by its document's index within the block."""
    (tokens,), lengths = (
        unpack_columns(block["tokens"][0].as_py()),
        block["n_tokens"].flatten().to_numpy(),
    )
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    context_words = [
        np.where(positions < lag, start_token, np.roll(tokens, lag))
        for lag in reversed(range(1, n))
    ]
    return np.array(
        [*context_words, tokens, np.repeat(np.arange(len(lengths)), lengths)]
    )
