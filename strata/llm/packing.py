"""Packing tokenised documents into training sequences with little waste.

Documents are dealt into blocks of bounded size, and every block is packed by a grouping
genetic algorithm: a solution is a set of sequences, and crossover passes on whole
well-filled ones.  Each block evolves on several islands, in tasks of their own, whose best
solutions migrate between epochs.  A block ends with at most one sequence more than needed
in nearly all cases, so larger blocks waste less.
"""

from __future__ import annotations

import random
import re
from base64 import b64decode
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from strata.llm.columns import unused

PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))


# How the byte-level vocabulary splits a text before merging.
SPLIT = r""" ?\p{L}++|'(?:[sdmt]|ll|ve|re)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
# The splitter gives up on white space of about a million characters.
LONG_SPACE = re.compile(r"(?<!\s)[ \t\r\n\f\v]{100000,}(?!\s)")


def byte_vocabulary(path: str) -> Encoding:
    """A byte-level vocabulary from a ``.tiktoken`` rank file; the id after its last ends a text."""
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(vocabulary: Encoding, text: str) -> np.ndarray:
    """The ids of a text.  Very long white space is encoded by itself, as the splitter would cut it:
    its last character belongs to the word that follows."""
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() if space.end() == len(text) else space.end() - 1
        ids.append(vocabulary.encode_to_numpy(text[at : space.start()], allowed_special="all"))
        ids.append(vocabulary._encode_single_piece(text[space.start() : end]))
        at = end
    return np.concatenate([*ids, vocabulary.encode_to_numpy(text[at:], allowed_special="all")]).astype(np.uint32)


def cut_into_pieces(
    docs: DataFrame, ranks: str, end_id: int, capacity: int = 1024, text: str = "text"
) -> DataFrame:
    """Tokenise each text by the rank file ``ranks`` and cut it into pieces of at most ``capacity`` tokens.

    Adds ``piece`` (from 0), ``start`` (the document's tokens before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers) and drops the text.  Every document ends
    with ``end_id``, so a null or empty one is a single piece with that token.  Only a longer
    one is cut; its first piece takes what does not fill a whole one.  Other columns stay;
    one that has a name of the new ones is replaced.
    """
    new = ["piece", "start", "length", "ids"]
    kept = [c for c in docs.columns if c.lower() not in {*new, text.lower()}]

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = byte_vocabulary(ranks)

        def pieces(body: str) -> list[dict]:
            ids = np.append(encode(vocabulary, body), np.uint32(end_id))
            ids, count = ids.astype("<u4").tobytes(), len(ids)
            cuts = [0, *range(count % capacity or capacity, count + 1, capacity)] if count > capacity else [0, count]
            return [
                {"piece": i, "start": a, "length": b - a, "ids": ids[4 * a : 4 * b]}
                for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
            ]

        for batch in batches:
            yield pa.array([pieces(x.as_py() or "") for x in batch], PIECES)

    (cut,) = unused(docs, "cut")
    found = docs.select(*(F.col(f"`{c}`") for c in kept), F.explode(run(F.col(text))).alias(cut))
    return found.select(*(F.col(f"`{c}`") for c in kept), *(F.col(f"{cut}.{c}") for c in new))


class Bins:
    """Open sequences by free room, for best fit in constant time."""

    def __init__(self, capacity: int, bins: list[list[int]], sizes: list[int]):
        self.capacity, self.sizes, self.bins = capacity, sizes, bins
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0
        for i, held in enumerate(bins):
            self._file(i, capacity - sum(sizes[x] for x in held))

    def _file(self, i: int, room: int) -> None:
        self.by_room[room].append(i)
        self.open |= 1 << room

    def add(self, items: list[int]) -> None:
        """Put each item, largest first, where it leaves least room."""
        for x in sorted(items, key=self.sizes.__getitem__, reverse=True):
            size = self.sizes[x]
            fitting = self.open >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                i = self.by_room[room].pop()
                if not self.by_room[room]:
                    self.open &= ~(1 << room)
                self.bins[i].append(x)
            else:
                i, room = len(self.bins), self.capacity
                self.bins.append([x])
            self._file(i, room - size)


def fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, int]:
    """Fewer sequences are better, then fuller ones."""
    return -len(bins), sum(sum(sizes[x] for x in held) ** 2 for held in bins)


def cross(a: list[list[int]], b: list[list[int]], sizes: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    """Inject well-filled sequences of ``b`` into ``a`` and best-fit what they displace."""
    good = [held for held in b if sum(sizes[x] for x in held) >= capacity - rng.randrange(1, 9)]
    given = [held for held in good if rng.random() < 0.5]
    moved = {x for held in given for x in held}
    kept, displaced = [list(held) for held in given], []
    for held in a:
        if moved.isdisjoint(held) and rng.random() > 0.02:
            kept.append(list(held))
        else:
            displaced += [x for x in held if x not in moved]
    child = Bins(capacity, kept, sizes)
    child.add(displaced)
    return child.bins


def evolve(
    sizes: list[int], capacity: int, seed: int, immigrants: list[list[int]], population: int = 4, births: int = 12
) -> list[int]:
    """The best solution found on one island, as the sequence number of each item.

    Starts from best fit over shuffled and sorted items and from the immigrants, and stops
    early at the lower bound, the total size over the capacity.
    """
    rng = random.Random(seed)
    least = -(-sum(sizes) // capacity)

    def grouped(places: list[int]) -> list[list[int]]:
        bins = [[] for _ in range(max(places) + 1)]
        for x, i in enumerate(places):
            bins[i].append(x)
        return bins

    people = [grouped(p) for p in immigrants]
    while len(people) < population and not (people and len(people[-1]) == least):
        bins = Bins(capacity, [], sizes)
        order = rng.sample(range(len(sizes)), len(sizes) * min(len(people), 3) // 8)
        bins.add(order)
        bins.add(list(set(range(len(sizes))).difference(order)))
        people.append(bins.bins)
    ranked = sorted(((fitness(bins, sizes, capacity), bins) for bins in people), key=itemgetter(0), reverse=True)
    for _ in range(births):
        if len(ranked[0][1]) == least:
            break
        (_, a), (_, b) = rng.sample(ranked, 2)
        child = cross(a, b, sizes, capacity, rng)
        ranked[-1] = (fitness(child, sizes, capacity), child)
        ranked.sort(key=itemgetter(0), reverse=True)
    places = [0] * len(sizes)
    for i, held in enumerate(ranked[0][1]):
        for x in held:
            places[x] = i
    return places


def pack(
    pieces: DataFrame, capacity: int = 1024, length: str = "length", block_size: int = 8192, islands: int = 2, epochs: int = 2
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    The pieces of a sequence lie one after the other from offset 0 and fit its capacity.
    Those that fill one alone need no search.
    Every row is placed, repeated ones too; an existing column with a new name is replaced.
    Block sizes vary around ``block_size`` by chance only.
    """
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    stored = pieces.select(*(F.col(f"`{c}`") for c in columns)).checkpoint()
    # The stored partitions do not change, so neither do the row numbers that deal them out.
    (number,) = unused(stored, "number")
    stored = stored.withColumn(number, F.monotonically_increasing_id())
    whole, rest = stored.where(F.col(f"`{length}`") == capacity), stored.where(F.col(f"`{length}`") < capacity)
    blocks = max(1, -(-rest.count() // block_size))
    block = F.pmod(F.xxhash64(number), F.lit(blocks)).alias("block")
    row = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    dealt = rest.select(block, F.struct(F.col(f"`{length}`").cast("int").alias("size"), row).alias("item"))
    problems = dealt.groupBy("block").agg(F.collect_list("item").alias("items")).checkpoint()

    @F.arrow_udf("array<int>")
    def island(sizes: pa.Array, seeds: pa.Array, immigrants: pa.Array) -> pa.Array:
        rows = zip(sizes.to_pylist(), seeds.to_pylist(), immigrants.to_pylist())
        return pa.array([evolve(s, capacity, seed, come) for s, seed, come in rows], pa.list_(pa.int32()))

    spread = F.explode(F.sequence(F.lit(1), F.lit(islands))).alias("island")
    sizes = problems.select("block", F.col("items.size").alias("sizes"))
    elite = F.array().cast("array<array<int>>")
    state = sizes.withColumn("elite", elite)
    for epoch in range(epochs):
        seed = F.xxhash64("block", "island", F.lit(epoch))
        # A set number of partitions: islands are small in bytes but not in work.
        tried = state.select("block", "sizes", "elite", spread).repartition(blocks * islands, "block", "island")
        solved = tried.select("block", island("sizes", seed, "elite").alias("places"))
        state = sizes.join(solved.groupBy("block").agg(F.collect_list("places").alias("elite")), "block")

    @F.arrow_udf("array<struct<sequence:int,offset:long>>")
    def settle(sizes: pa.Array, elites: pa.Array) -> pa.Array:
        """The solution with fewest sequences, and each item's offset in its sequence."""
        rows = []
        for held, elite in zip(sizes.to_pylist(), elites.to_pylist()):
            places = min(elite, key=max)
            filled = [0] * (max(places) + 1)
            rows.append([])
            for size, i in zip(held, places):
                rows[-1].append({"sequence": i, "offset": filled[i]})
                filled[i] += size
        return pa.array(rows, pa.list_(pa.struct([("sequence", pa.int32()), ("offset", pa.int64())])))

    best = state.select("block", settle("sizes", "elite").alias("places"))
    placed = problems.join(best, "block").select("block", F.explode(F.arrays_zip("items", "places")).alias("z"))
    shared = placed.select(
        "z.items.row.*",
        (F.col("block") * (1 << 32) + F.col("z.places.sequence")).alias("sequence_id"),
        F.col("z.places.offset").alias("offset"),
    )
    alone = whole.withColumns({"sequence_id": -1 - F.col(number), "offset": F.lit(0).cast("long")}).drop(number)
    return shared.unionByName(alone)
