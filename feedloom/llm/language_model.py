"""A hierarchical Pitman-Yor language model of a corpus, and the score it gives each document.

The token before is the context. Texts are packed into blocks. What a block must know of the whole corpus (how often a
pair of words occurs, how many tables a word has) is added up by key in buckets: each block sends one parcel of
keys and numbers to each bucket and gets the sums back in the same order. There are as many buckets as blocks, and a
block sends a key once, so neither grows with the corpus or with the frequency of a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.text import id_remainder, words
from feedloom.session import discard, stored

#: Tokens of whole documents that one block holds; a longer document is a block of its own.
BLOCK_TOKENS = 600_000
STRENGTH = 1.0
BURN_IN, SAMPLES = 1, 2
_ODD = 0x9E3779B97F4A7C15
_PARCEL = "block long, bucket long, keys binary, numbers binary"
_REPLY = "block long, bucket long, numbers binary, totals array<long>"


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers: all first bytes, then all second ones, and so on, since small numbers then give runs of zeros."""
    return zstandard.compress(np.frombuffer(values.tobytes(), np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order of appearance, where each appears first, and the place of every value among them."""
    place, distinct = pd.factorize(values)
    first = np.empty(len(distinct), dtype=np.int64)
    first[place[::-1]] = np.arange(len(place))[::-1]
    return distinct, first, place


class _Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _blocks(docs: DataFrame, most: int) -> DataFrame:
    """Documents in blocks of numbered words: codes number the distinct words of the block.

    Every text ends with the empty word. Words go by their 64-bit hash.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, codes, rows, number = _Vocabulary(), [], [], TaskContext.get().partitionId() << 32

        def block() -> pd.DataFrame:
            ids, learned = zip(*rows)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), dtype=np.uint64, count=len(vocabulary))
            return pd.DataFrame([{"block": number, "doc_id": ids, "learned": learned, "sizes": [len(c) for c in codes],
                                  "codes": _pack(np.concatenate(codes)), "words": _pack(hashes)}])

        held = 0
        for batch in batches:
            ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            for doc_id, text, learned in zip(ids, batch["text"], batch["learned"]):
                tokens = [*words(text), b""]
                codes.append(np.fromiter(map(vocabulary.__getitem__, tokens), dtype=np.int32, count=len(tokens)))
                rows.append((None if doc_id is None else int(doc_id), bool(learned)))
                held += len(tokens)
                if held >= most:
                    yield block()
                    vocabulary, codes, rows, number, held = _Vocabulary(), [], [], number + 1, 0
        if rows:
            yield block()

    return docs.mapInPandas(encode, "block long, doc_id array<long>, learned array<boolean>, sizes array<int>, codes binary, words binary")


@dataclass
class Pairs:
    """Distinct pairs of a word and the one before, as numbers of a block's words, and how often the corpus has them."""

    context: np.ndarray
    word: np.ndarray
    keys: np.ndarray
    count: np.ndarray | None = None


class Block:
    """The texts of one block, and its pairs."""

    def __init__(self, row: dict):
        self.number, self.doc_id, self.learned = row["block"], row["doc_id"], row["learned"]
        self.sizes, self.codes, self.words = np.array(row["sizes"]), _unpack(row["codes"], np.int32), _unpack(row["words"], np.uint64)
        self.learning = np.repeat(np.array(self.learned, dtype=bool), self.sizes)
        # Each text ends with the empty word, the last one too, so that a text's first word follows it.
        pairs, _, place = _distinct(np.roll(self.codes, 1).astype(np.int64) * len(self.words) + self.codes)
        order, rank = np.argsort(pairs), np.empty(len(pairs), dtype=np.int64)  # sorted pairs compress better
        rank[order] = np.arange(len(pairs))
        pairs, self.place = pairs[order], rank[place]
        context, word = np.divmod(pairs, len(self.words))
        self.pairs = Pairs(context, word, _pair_keys(self.words, context, word))


def _pair_keys(words: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return words[context] * np.uint64(_ODD) + words[word]


def _parcels(block: int, keys: np.ndarray, numbers: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One parcel of keys and their numbers for each bucket."""
    bucket, order = _dealt(keys, buckets)
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    keys, numbers = keys[order], np.stack(numbers).astype(np.int64)[:, order]
    parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
    return pa.RecordBatch.from_pydict({
        "block": np.full(len(parts), block), "bucket": bucket[order][starts], "keys": [_pack(keys[p]) for p in parts],
        "numbers": [_pack(numbers[:, p]) for p in parts]})


def _received(replies: pa.Table, sweep: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The numbers that a sweep's replies hold, a column for each key."""
    bucket, order = _dealt(keys, buckets)
    replies, sizes = replies.filter(pc.equal(replies["sweep"], sweep)).sort_by("bucket"), np.bincount(bucket)
    parts = [_unpack(numbers.as_py(), np.int64).reshape(-1, n) for numbers, n in zip(replies["numbers"], sizes[sizes > 0])]
    numbers = np.empty((len(parts[0]), len(keys)), dtype=np.int64)
    numbers[:, order] = np.concatenate(parts, axis=1)
    return numbers


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key, and the order by bucket and key."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    by_key = np.argsort(keys)
    return bucket, by_key[np.argsort(bucket[by_key].astype(np.min_scalar_type(buckets)), kind="stable")]


def _answered(parcels: DataFrame, answer: Callable, name: str) -> DataFrame:
    """Replies to all parcels, stored: what ``answer`` makes of each key's sums, and 1 for one sender of each key.

    ``answer`` also gives totals of its bucket, which stand in one of the bucket's rows.
    """
    def reply(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        parts = [_unpack(keys.as_py(), np.uint64) for keys in rows["keys"]]
        numbers = np.concatenate([_unpack(n.as_py(), np.int64).reshape(-1, len(p)) for n, p in zip(rows["numbers"], parts)], axis=1)
        keys, first, place = _distinct(np.concatenate(parts))
        found, totals = answer(keys, [np.bincount(place, weights=row).astype(np.int64) for row in numbers])
        chosen = np.zeros(len(place), dtype=np.int64)
        chosen[first] = 1
        replies = np.split(np.vstack([chosen, np.stack(found)[:, place]]), np.cumsum([len(p) for p in parts])[:-1], axis=1)
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "numbers": [_pack(r) for r in replies],
                         "totals": pa.array([[int(t) for t in totals]] + [None] * (len(parts) - 1), pa.list_(pa.int64()))})

    return stored(parcels.groupBy("bucket").applyInArrow(reply, _REPLY), name)


def _totals(replies: DataFrame, count: int) -> list[int]:
    return [n or 0 for n in replies.agg(*(F.sum(F.get("totals", F.lit(i))) for i in range(count))).first()]


def _chance(keys: np.ndarray, step: int) -> np.ndarray:
    """Evenly spread numbers from 0 to 1 that depend on key and step alone."""
    x = keys + np.uint64((step + 1) * _ODD % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    x >>= np.uint64(11)
    return x / float(1 << 53)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, keys: np.ndarray, sweep: int) -> np.ndarray:
    """Tables that each dish gets when its customers enter one by one.

    A new one opens a table with weight ``opening`` and joins one of the dish with the number seated less
    ``discount`` for each of its tables. From the 64th on, as many as a thirty-second of those seated enter at once. Draws
    depend on the key and the sweep, so that every block that has a pair seats it alike.
    """
    several = np.flatnonzero(customers > 1)
    order = several[np.argsort(-customers[several], kind="stable")]  # so that those still waiting are the first ones
    waiting, opening, keys = customers[order], opening[order], keys[order]
    tables, inside, step = np.ones_like(waiting), 1, sweep << 32
    while more := int(np.searchsorted(-waiting, -inside)):
        group = max(inside // 32, 1)
        weight = opening[:more]
        share = weight / (weight + inside - discount * tables[:more])
        if group > 1:
            share *= np.minimum(waiting[:more] - inside, group)
        tables[:more] += (share + _chance(keys[:more], step)).astype(np.int64)
        inside, step = inside + group, step + 1
    seated = np.minimum(customers, 1)
    seated[order] = tables
    return seated


@dataclass
class Restaurants:
    """What the driver keeps of the model after a sweep: its discounts, and totals of the restaurant that all contexts share."""

    discount: float
    root_discount: float
    words: int
    tokens: int
    customers: int
    tables: int

    def opening(self) -> float:
        """Weight of a new table in the shared restaurant; each word is as likely, and one more stands for all new ones."""
        return (STRENGTH + self.root_discount * self.tables) / (self.words + 1)

    def share(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability of words in the shared restaurant."""
        return (customers - self.root_discount * tables + self.opening()) / (STRENGTH + self.customers)


@dataclass
class Seating:
    """The restaurants after a sweep as far as one block's words go."""

    totals: Restaurants
    count: np.ndarray
    tables: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray

    def from_above(self, pairs: Pairs) -> np.ndarray:
        """By pair: the weight with which its context asks the shared restaurant for the word."""
        return ((STRENGTH + self.totals.discount * self.tables)[pairs.context]
                * self.totals.share(self.root_customers, self.root_tables)[pairs.word])

    def seated(self, pairs: Pairs, sweep: int) -> np.ndarray:
        """The next sweep's tables of every pair."""
        return seat(pairs.count, self.from_above(pairs), self.totals.discount, pairs.keys, sweep)


def _discount(once: int, twice: int) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)


class Model:
    """Gibbs samples of the seating of a two-level hierarchical Pitman-Yor process over the learned texts of ``blocks``.

    Each word is the restaurant of what follows it, and the tables there are customers of one restaurant that all
    share. A sweep seats all customers anew, given the totals of the last one. Discounts come from the numbers of
    pairs, and of words, met once and twice.
    """

    def __init__(self, blocks: DataFrame):
        self.blocks, self.buckets = blocks, max(blocks.count(), 1)
        buckets = self.buckets

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    block = Block(batch.slice(i, 1).to_pylist()[0])
                    yield _parcels(block.number, block.pairs.keys, [np.bincount(block.place, weights=block.learning)], buckets)

        def pairs(_: np.ndarray, sums: list[np.ndarray]) -> tuple:
            return sums, [(sums[0] == k).sum() for k in (1, 2)]

        self.pairs = _answered(blocks.mapInArrow(count, _PARCEL), pairs, "pairs")
        self.discount = _discount(*_totals(self.pairs, 2))
        self.repeated = stored(self._repeated(), "repeated-pairs")
        self.sweeps: list[tuple[int, DataFrame, Restaurants]] = []
        for sweep in range(BURN_IN + SAMPLES + 1):
            self._sweep(sweep)

    def _repeated(self) -> DataFrame:
        """What the sweeps need of each block: the pairs met more than once, each in one block only.

        A pair met once always has one table; ``sums`` has these by word, behind the word's count in the block.
        """
        buckets = self.buckets

        def choose(rows: pa.Table, replies: pa.Table) -> pa.Table:
            block = Block(rows.to_pylist()[0])
            own, n = _received(replies, -1, block.pairs.keys, buckets)
            many, once = (own == 1) & (n > 1), (own == 1) & (n == 1)
            sums = [np.bincount(part, minlength=len(block.words)) for part in (
                block.codes[block.learning], block.pairs.context[once], block.pairs.word[once])]
            return pa.table({"block": [block.number], "words": [_pack(block.words)], "sums": [_pack(np.stack(sums))], "count": [_pack(n[many])],
                             "context": [_pack(block.pairs.context[many])], "word": [_pack(block.pairs.word[many])]})

        return self._with_replies(self.blocks, [(-1, self.pairs)], choose, "block long, words binary, sums binary, count binary, context binary, word binary")

    @staticmethod
    def _with_replies(table: DataFrame, replies: list[tuple[int, DataFrame]], work: Callable, schema: str) -> DataFrame:
        """What ``work`` makes of each block's row and the replies to it."""
        sent = reduce(DataFrame.unionByName, (r.select("block", "bucket", "numbers", F.lit(sweep).alias("sweep")) for sweep, r in replies))
        return table.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(work, schema)

    def _sweep(self, sweep: int) -> None:
        """Seat all customers; at first every pair has one table."""
        buckets, before = self.buckets, self.sweeps[-1][2] if self.sweeps else None

        def ask(rows: pa.Table, replies: pa.Table | None = None) -> pa.Table:
            row = rows.to_pylist()[0]
            words, context, word = _unpack(row["words"], np.uint64), *(_unpack(row[name], np.int64) for name in ("context", "word"))
            pairs = Pairs(context, word, _pair_keys(words, context, word), _unpack(row["count"], np.int64))
            tables = np.ones(len(word)) if replies is None else Seating(
                before, *_received(replies, sweep - 1, words, buckets)[1:]).seated(pairs, sweep)
            sums = _unpack(row["sums"], np.int64).reshape(3, -1)
            sums[1:] += np.stack([np.bincount(of, weights=tables, minlength=len(words)) for of in (context, word)]).astype(np.int64)
            return pa.Table.from_batches([_parcels(row["block"], words, list(sums), buckets)])

        def root(keys: np.ndarray, sums: list[np.ndarray]) -> tuple:
            count, _, customers = sums
            tables = np.minimum(customers, 1) if before is None else seat(
                customers, np.full(len(keys), before.opening()), before.root_discount, keys, sweep)
            return [*sums, tables], [(count > 0).sum(), count.sum(), customers.sum(), tables.sum(), (customers == 1).sum(), (customers == 2).sum()]

        asked = (self._with_replies(self.repeated, [self.sweeps[-1][:2]], ask, _PARCEL) if self.sweeps
                 else self.repeated.groupBy("block").applyInArrow(lambda rows: ask(rows), _PARCEL))
        replies = _answered(asked, root, "seats")
        *totals, once, twice = _totals(replies, 6)
        self.sweeps.append((sweep, replies, Restaurants(self.discount, before.root_discount if before else _discount(once, twice), *totals)))
        if 0 < sweep <= BURN_IN:
            discard(self.sweeps.pop(0)[1])

    def scores(self) -> DataFrame:
        """The scores of every document, from the average of the samples' probabilities."""
        discard(self.repeated)
        buckets, sweeps = self.buckets, [(sweep, now) for sweep, _, now in self.sweeps]

        def score(rows: pa.Table, replies: pa.Table) -> pa.Table:
            block = Block(rows.to_pylist()[0])
            pairs, before = block.pairs, None
            pairs.count, chance = _received(replies, -1, pairs.keys, buckets)[1], np.zeros(len(pairs.keys))
            for sweep, totals in sweeps:
                now = Seating(totals, *_received(replies, sweep, block.words, buckets)[1:])
                if before:
                    own = pairs.count - totals.discount * before.seated(pairs, sweep)
                    chance += (own + now.from_above(pairs)) / (STRENGTH + now.count[pairs.context])
                before = now
            starts = np.cumsum(block.sizes) - block.sizes
            base = np.log10((now.count + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))
            known = (now.count > 0).astype(np.int64)
            return pa.table({
                "doc_id": pa.array(block.doc_id, pa.int64()), "held_out": [not learned for learned in block.learned],
                "n_tokens": block.sizes.astype(np.int64), "n_known": np.add.reduceat(known[block.codes], starts),
                "train_tokens": np.full(len(starts), totals.tokens), "base_score": np.add.reduceat(base[block.codes], starts),
                "score": np.add.reduceat(np.log10(chance / SAMPLES)[block.place], starts)})

        return self._with_replies(self.blocks, [(-1, self.pairs), *(s[:2] for s in self.sweeps)], score, (
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def score_documents(docs: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The model's log10 probability of every text, learned from the rows that aren't held out.

    Held out are ids whose crc32 is divisible by 10. A text is its words and one end. Beside ``score`` stand n_tokens,
    n_known (tokens met in learning), train_tokens, and base_score, that of single words with 0.1 added to each
    count. The probability of a token is averaged over the samples of the seating; 10 to the power of
    -score / n_tokens is the perplexity. NULL and empty texts are one end. With nothing to learn from all scores are 0.
    """
    learned = id_remainder("doc_id", 10) != 0
    return Model(stored(_blocks(docs.select("doc_id", "text", learned.alias("learned")), block_tokens), "blocks")).scores()


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a language model of nine tenths of them."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
