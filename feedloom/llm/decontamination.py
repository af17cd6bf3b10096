"""Benchmark passages inside training documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.text import words

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which the SimHash of a window may differ from that of an item.
MAX_BITS = 23
#: Windows that are fingerprinted at once, so that a very long text needs little memory.
STRETCH = 1 << 14
#: Items whose index goes to the tasks at once; a larger benchmark takes more passes.
ITEMS_AT_ONCE = 50_000
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, SHINGLE + 1)], dtype=np.uint64)


def _word_bits(word: bytes) -> np.ndarray:
    """+1 and -1 by bit of the word's hash."""
    return np.unpackbits(np.array([xxhash.xxh64_intdigest(word)], dtype="<u8").view(np.uint8)).astype(np.int32) * 2 - 1


def _simhashes(totals: np.ndarray) -> np.ndarray:
    return np.packbits(totals > 0, axis=1).view(np.uint64)[:, 0]


class Benchmark:
    """Items by fingerprint: the SimHash of their words, of which those outside the benchmark weigh nothing."""

    def __init__(self, items: list[tuple[int, str | None]]):
        tokens = [(item, words(text)) for item, text in items]
        self.items = [(item, found) for item, found in tokens if len(found) >= SHINGLE]
        self.ids = {word: i for i, word in enumerate(sorted({word for _, found in self.items for word in found}), 1)}
        self.weights = [Counter(self.keys(self.numbers(found)).tolist()) for _, found in self.items]
        self.shingles = np.array(sorted({key for weights in self.weights for key in weights}), dtype=np.uint64)
        self.bits = np.array([np.zeros(64, dtype=np.int32), *map(_word_bits, self.ids)])
        by_size = defaultdict(list)
        for place, (_, found) in enumerate(self.items):
            by_size[len(found)].append(place)
        self.tables = {size: self._tables(np.array(places)) for size, places in sorted(by_size.items())}

    def numbers(self, tokens: list[bytes]) -> np.ndarray:
        """The word's number in the benchmark, or 0."""
        return np.fromiter(map(self.ids.get, tokens, repeat(0)), dtype=np.uint64, count=len(tokens))

    @staticmethod
    def keys(numbers: np.ndarray) -> np.ndarray:
        """A number for each shingle; 0 if it has a word from outside the benchmark."""
        size = len(numbers) - SHINGLE + 1
        inside, key = np.ones(size, dtype=bool), np.ones(size, dtype=np.uint64)
        for i, factor in enumerate(_FACTORS):
            part = numbers[i:i + size]
            inside &= part != 0
            key += part * factor
        return np.where(inside, key, np.uint64(0))

    def _tables(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places and fingerprints of items, and for each byte of a fingerprint and each value which of them are within two bits there.

        ``MAX_BITS`` over eight bytes leave one byte with two differing bits at most, so the eight tables together
        hold every item within that distance.
        """
        fingerprints = _simhashes(np.array([self.bits[self.numbers(self.items[place][1])].sum(axis=0) for place in places]))
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= MAX_BITS // 8
        return places, fingerprints, np.array([near[:, block] for block in fingerprints.view(np.uint8).reshape(-1, 8).T])

    def near(self, windows: np.ndarray, size: int) -> list[int]:
        """Places of all items of ``size`` words whose fingerprint differs from one of ``windows`` in ``MAX_BITS`` bits or fewer."""
        places, fingerprints, tables = self.tables[size]
        found, at_once = np.zeros(len(places), dtype=bool), max(1, (1 << 22) // len(places))
        for first in range(0, len(windows), at_once):
            part = windows[first:first + at_once]
            values = part.view(np.uint8).reshape(-1, 8)
            met = np.zeros((len(part), len(places)), dtype=bool)
            for block in range(8):
                met |= tables[block][values[:, block]]
            window, item = np.nonzero(met)
            found[item[np.bitwise_count(part[window] ^ fingerprints[item]) <= MAX_BITS]] = True
        return places[found].tolist()

    def candidates(self, numbers: np.ndarray, held: np.ndarray) -> set[int]:
        """Places of the items that are near a window of their size.

        ``held`` tells where the text has a shingle of the benchmark. Windows with too few of these for a similarity of 0.8 aren't
        fingerprinted.
        """
        before, found, largest = np.concatenate([[0], np.cumsum(held)]), set(), max(self.tables)
        for first in range(0, len(held), STRETCH):
            last, totals = min(first + STRETCH, len(held)), None
            most = before[min(last + largest, len(held))] - before[first]
            for size in self.tables:
                shingles = size - SHINGLE + 1
                if most < SIMILARITY * shingles:
                    break  # larger items need even more
                ends = np.minimum(np.arange(first, last) + shingles, len(held))
                starts = np.flatnonzero(before[ends] - before[first:last] >= SIMILARITY * shingles)
                if not len(starts):
                    continue
                if totals is None:
                    totals = np.zeros((min(last + largest, len(numbers)) - first + 1, 64), dtype=np.int32)
                    np.cumsum(self.bits[numbers[first:last + largest]], axis=0, out=totals[1:])
                windows = _simhashes(totals[np.minimum(starts + size, len(totals) - 1)] - totals[starts])
                found.update(self.near(np.unique(windows), size))
        return found

    def matches(self, text: str | None) -> list[dict]:
        """The best window of the text for each item that it holds."""
        tokens = words(text)
        if len(tokens) < SHINGLE or not self.items:
            return []
        numbers = self.numbers(tokens)
        keys = self.keys(numbers)
        held = np.flatnonzero(keys)
        place = np.searchsorted(self.shingles, keys[held])
        held = held[self.shingles[np.minimum(place, len(self.shingles) - 1)] == keys[held]]
        in_benchmark = np.zeros(len(keys), dtype=bool)
        in_benchmark[held] = True
        places = defaultdict(list)
        for at, key in zip(held.tolist(), keys[held].tolist()):
            places[key].append(at)
        found = []
        for i in sorted(self.candidates(numbers, in_benchmark)):
            similarity, start = self._best_window(self.weights[i], places, len(keys))
            if similarity >= SIMILARITY:
                item, own = self.items[i]
                found.append({"item_id": item, "similarity": similarity, "start_word": start, "n_words": min(len(own), len(tokens) - start)})
        return found

    @staticmethod
    def _best_window(weights: Counter, places: dict[int, list[int]], size: int) -> tuple[float, int]:
        """Similarity and start of the first most similar window among all of a text of ``size`` shingles.

        A shingle counts in the windows that reach it, except where they hold as many of its kind before it as the item has.
        """
        total = weights.total()
        if sum(min(n, len(places.get(key, ()))) for key, n in weights.items()) / total < SIMILARITY:
            return 0.0, 0
        change = np.zeros(size + 1, dtype=np.int64)
        for key, n in weights.items():
            at = places.get(key, ())
            for j, end in enumerate(at):
                change[max(end - total, at[j - n] if j >= n else -1, -1) + 1] += 1
                change[end + 1] -= 1
        shared = np.cumsum(change[:-1])
        similarity = shared / (np.minimum(total, size - np.arange(size)) + total - shared)
        start = int(similarity.argmax())
        return float(similarity[start]), start


def benchmark_passages(text: Column, benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> list[Column]:
    """Arrays of (item_id, similarity, start_word, n_words): the items that a text holds.

    A text holds an item if one of its windows of the item's size has a weighted similarity of 0.8 or
    more in five-word shingles, each weighing as often as it occurs. The SimHash of every window that has enough of the
    benchmark's shingles finds the items within 23 bits, in tables by byte; the exact similarity of these items to the text's windows decides.
    At the end of a text windows are shorter. Items of fewer than five words have no shingle and are never found.

    The index of ``at_once`` items goes to the tasks; there is one column, and so one more run over
    the texts, for each block of a larger benchmark.
    """
    blocks = max(1, -(-benchmark.count() // at_once))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return [_passages(text, [tuple(row) for row in benchmark.filter(block == i).select("item_id", "text").collect()])
            for i in range(blocks)]


def _passages(text: Column, items: list[tuple]) -> Column:
    @F.pandas_udf("array<struct<item_id: long, similarity: double, start_word: int, n_words: int>>")
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Benchmark(items)
        for texts in batches:
            yield pd.Series([index.matches(text) for text in texts], dtype=object)

    return matches(text)


def find_contamination(docs: DataFrame, benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """doc_id, item_id, similarity, start_word, n_words: one row for each item that a document holds.

    start_word and n_words give the most similar window, the first of equals. Rows of ``docs`` that repeat are
    each reported; NULL and short texts hold nothing.
    """
    parts = [docs.select("doc_id", F.inline(found)) for found in benchmark_passages(F.col("text"), benchmark, at_once)]
    return reduce(DataFrame.unionByName, parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    for found in benchmark_passages(F.col("text"), benchmark):
        docs = docs.filter(F.size(found) == 0)
    return docs


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all benchmark items inside all documents."""
    read = spark.read.parquet
    return find_contamination(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/benchmark.parquet"))
