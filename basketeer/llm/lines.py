"""Near-duplicate lines: keep the first, remove later matches.

Two lines match if the Jaccard similarity of their word sets is at least a
threshold. All matches are found exactly, by a set-similarity join with prefix
filtering (PPJoin):

- The words of each line are ordered by rarity. Two lines that match share a word
  in their short prefixes of rarest words, so only these words are indexed.
- A pair that shares such a word is dropped if the lengths of the lines, or the
  positions of the word in them, leave too little room for the overlap needed.
- A pair whose signatures differ in more bits than two matching sets can differ in
  words is dropped. Each word flips one of 128 bits, so a signature never fills up.
- The remaining pairs are verified on their full word sets.

Different word sets are numbered in the order in which they first appear. Each line is first
compared with the closest earlier one alone, by signature. Only lines that do not match it are
compared with the other earlier ones. So a group of near copies takes one comparison per line.
The first search also notes the words whose lists hold several candidates for a line; only these
lists are searched again.

Any fixed order of the words gives the same matches; rarity only makes the index
small. It is therefore enough to rank words by the counts of ``RARITY_BUCKETS``
hash buckets, a table of a fixed size that all tasks can hold.

Lines of few words can only match a line with one word more or less. These are found
by the keys of their word sets with each word left out, without the index.

Groups of copies are handled without pairing their members: lines with equal word
sets are one entry of the index, and where many lines share a word, each is first
compared with the earliest of them. Lines that do not match these are compared with
those that share a second word as well, in prefixes one word longer. No task holds
all lines of a frequent word: what is left is dealt into blocks, and every two blocks
meet in a cell of their own.

A line goes if any earlier line matches it; documents come in ascending order of
their ids, null ids first. Lines without words always stay, and so do lines with fewer than
``min_words`` distinct words if that is raised. Rows that are equal in id and text count as one document
and get the same result. A null text stays null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketeer.llm.hashing import MULTIPLIER, lower_bytes, mixed, word_bounds, word_hashes
from basketeer.operators.mining import semi_join
from basketeer.session import checkpointed, discard, stored

RARITY_BUCKETS = 1 << 18
LONG_LIST = 1024
BLOCK = 2048
# lines of more words are not keyed on pairs of words, of which they have too many
PAIRED_WORDS = 64
BROADCAST_ROWS = 200_000
HELD_ROWS = 1 << 17
PORTION = 1 << 20
KEY_BUCKETS = 1 << 22
REMEMBERED = 1 << 19


def _portions(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in lower case, about ``PORTION`` bytes at a time, with the number of the first."""
    data, first, held = [], 0, 0
    for i, text in enumerate(texts):
        data.append(lower_bytes(text.as_py()))
        held += len(data[-1])
        if held >= PORTION or i == len(texts) - 1:
            yield first, data
            data, first, held = [], i + 1, 0


def _bucket_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """Occurrences of words by hash bucket, over all documents."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, texts in _portions(batch.column(0)):
                data = b"\n".join(texts)
                found = word_hashes(data, *word_bounds(data)) & np.uint64(RARITY_BUCKETS - 1)
                total += np.bincount(found.astype(np.int64), minlength=RARITY_BUCKETS)
        # groups of neighbouring buckets travel together
        parts = total.reshape(-1, 4096)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array(parts.tolist())], ["part", "counts"])

    def summed(key, table):
        total = np.sum([np.array(c) for c in table.column("counts").to_pylist()], axis=0)
        return pa.table({"part": [key[0].as_py()], "counts": [total.tolist()]})

    kind = "part long, counts array<long>"
    rows = docs.select(text_col).mapInArrow(counted, kind).groupBy("part").applyInArrow(summed, kind).collect()
    out = np.zeros((RARITY_BUCKETS // 4096, 4096), dtype=np.int64)
    for row in rows:
        out[row["part"]] = row["counts"]
    return out.ravel()


@dataclass(frozen=True)
class Sets:
    """Word hashes of many lines, rarest first: line ``i`` of text ``row[i]`` holds ``codes[start[i]:start[i] + size[i]]``."""

    row: np.ndarray
    line: np.ndarray
    start: np.ndarray
    size: np.ndarray
    codes: np.ndarray

    def keys(self) -> np.ndarray:
        """A 63-bit key of each set."""
        return self._key(self._reduced(np.add, self._spread()), self.size)

    def shorter_keys(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the wanted sets, the keys they would have without each of their words, and how many these are."""
        spread, count = self._spread(), np.where(wanted, self.size, 0)
        chosen = np.repeat(wanted, self.size)
        total = np.repeat(self._reduced(np.add, spread), count)
        return self._key(total - spread[chosen], np.repeat(self.size, count) - 1), count

    def _spread(self) -> np.ndarray:
        return mixed(self.codes + np.uint64(MULTIPLIER))

    @staticmethod
    def _key(total: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (mixed(total ^ size.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """Two halves of 64 bits, in which each word flips one: sets differ in at least as many words as in bits."""
        spread = mixed(self.codes)
        bits, second = np.uint64(1) << (spread & np.uint64(63)), (spread & np.uint64(64)) > 0
        return tuple(self._reduced(np.bitwise_xor, np.where(half, bits, np.uint64(0))).view(np.int64)
                     for half in (~second, second))

    def _reduced(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        return how.reduceat(values, self.start) if len(self.start) else np.zeros(0, np.uint64)

    def first(self, count: np.ndarray) -> np.ndarray:
        """Half of the first ``count[i]`` codes of each set, one after the other: enough to bring lines together."""
        before = np.cumsum(count) - count
        return (self.codes[np.arange(count.sum()) - np.repeat(before - self.start, count)] >> np.uint64(32)) \
            .astype(np.uint32)


class LineSets:
    """Cuts texts into lines and these into sets of word codes, rarest first."""

    def __init__(self, counts: np.ndarray):
        # the logarithm of the count
        self.rank = np.minimum(np.log2(counts + 1.0) * 6, 255).astype(np.uint64)

    def of(self, texts: pa.Array, min_words: int) -> Iterator[Sets]:
        """The lines with enough distinct words, in portions of about ``PORTION`` bytes of text."""
        for first, data in _portions(texts):
            yield self._cut(data, first, min_words)

    def _cut(self, texts: list[bytes], first: int, min_words: int) -> Sets:
        data = b"\n".join(texts)
        starts, ends = word_bounds(data)
        hashes = word_hashes(data, starts, ends)
        line = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)
        # by line, then rarity, then as much of the hash as there is room for
        room = np.uint64(56 - max(int(line[-1]).bit_length(), 1) if len(line) else 0)
        rank = self.rank[(hashes & np.uint64(RARITY_BUCKETS - 1)).astype(np.int64)]
        place = (line.astype(np.uint64) << np.uint64(8) | rank) << room | hashes >> np.uint64(64) - room
        order = np.argsort(place)
        place, codes = place[order], hashes[order]
        same = place[1:] == place[:-1]
        if (same & (codes[1:] != codes[:-1])).any():
            order = np.lexsort((hashes, place[np.argsort(order)]))
            codes = hashes[order]
            same = (codes[1:] == codes[:-1]) & same
        new = np.r_[True, ~same][:len(codes)]
        line, codes = line[order][new], codes[new]
        start = np.flatnonzero(np.r_[True, line[1:] != line[:-1]]) if len(line) else line
        size = np.diff(np.r_[start, len(line)])
        enough = size >= min_words
        codes, line, size = codes[np.repeat(enough, size)], line[start[enough]], size[enough]
        of_text = np.cumsum([0, *(t.count(b"\n") + 1 for t in texts)])
        row = np.searchsorted(of_text, line, side="right") - 1
        return Sets(first + row, line - of_text[row], np.cumsum(size) - size, size, codes)


def prefix_length(size, thousandths: int):
    """How many of the rarest words to index, so that no match is missed."""
    return size - -(-size * thousandths // 1000) + 1


def fits(size_a, at_a, size_b, at_b, thousandths: int, least=np.minimum):
    """Whether two entries that share a word can match, by length and by the word's positions.

    The words before the shared one, itself and those after it bound the overlap.
    Works on numpy arrays and, with ``least=F.least``, on Spark columns.
    """
    overlap = least(at_a, at_b) + 1 + least(size_a - at_a, size_b - at_b) - 1
    return (1000 * size_a >= thousandths * size_b) & (1000 * size_b >= thousandths * size_a) \
        & ((1000 + thousandths) * overlap >= thousandths * (size_a + size_b))


def fits_first(size_a, at_a, size_b, at_b, thousandths: int, least=np.minimum):
    """As :func:`fits`, for the first word that the two share: no word before it counts.

    Each matching pair passes at one of its words at least, and most pairs pass at few.
    """
    return (1000 + thousandths) * least(size_a - at_a, size_b - at_b) >= thousandths * (size_a + size_b)


def _closest(word: np.ndarray, key: np.ndarray, size: np.ndarray, at: np.ndarray,
             signatures: tuple[np.ndarray, np.ndarray], thousandths: int,
             count: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each entry, the earlier one of its list that can match and is the fewest bits apart, if there is any.

    Gives the later keys, the earlier keys and the bits apart. The arrays are sorted by word and size.
    Adds to ``count`` how many earlier ones can match each entry.
    """
    cuts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    lengths = np.diff(np.r_[cuts, len(word)])
    end = np.repeat(cuts + lengths, lengths)
    bits, closest = np.full(len(word), 255), np.zeros(len(word), dtype=np.int64)
    count = np.zeros(len(word), dtype=np.int64) if count is None else count
    i = np.arange(len(word))
    for distance in range(1, int(lengths.max(initial=0))):
        i = i[i + distance < end[i]]
        # sizes ascend: an entry that is too short for this one is too short for all that follow
        i = i[1000 * size[i] >= thousandths * size[i + distance]]
        if not len(i):
            break
        a, b = i, i + distance
        # sets that match differ in few words, so their signatures differ in few bits
        apart = sum(np.bitwise_count((half[a] ^ half[b]).view(np.uint64)).astype(np.int64) for half in signatures)
        good = (1000 + thousandths) * apart <= (1000 - thousandths) * (size[a] + size[b])
        a, b, apart = a[good], b[good], apart[good]
        good = fits_first(size[a], at[a], size[b], at[b], thousandths)
        a, b, apart = a[good], b[good], apart[good]
        for later, earlier in ((a, b), (b, a)):
            in_order = key[later] > key[earlier]
            count[later[in_order]] += 1
            better = in_order & ((apart < bits[later]) | (apart == bits[later]) & (key[earlier] < closest[later]))
            bits[later[better]], closest[later[better]] = apart[better], key[earlier[better]]
    found = bits < 255
    return key[found], closest[found], bits[found]


def _bits_apart() -> Column:
    return F.bit_count(F.col("x.half").bitwiseXOR(F.col("y.half"))) \
        + F.bit_count(F.col("x.other").bitwiseXOR(F.col("y.other")))


def _can_match(thousandths: int) -> Column:
    """Whether the entry ``x`` can match the earlier ``y`` of the same word, by length, position and signature."""
    return (F.col("x.key") > F.col("y.key")) \
        & fits(F.col("x.size"), F.col("x.at"), F.col("y.size"), F.col("y.at"), thousandths, F.least) \
        & ((1000 + thousandths) * _bits_apart() <= (1000 - thousandths) * (F.col("x.size") + F.col("y.size")))


def _by_word_pairs(entries: DataFrame, thousandths: int) -> DataFrame:
    """Entries of frequent words by ``group``: the word and a second one of the line's ``words``.

    Matches that share two words or more share two in prefixes that are one word longer.
    Long lines, and lines that may share a single word, are grouped by the word alone.
    """
    size = F.col("size")
    pairs = F.transform(F.array_remove("words", F.col("word")), lambda other: F.xxhash64("word", other))
    alone = (thousandths * size <= 1000) | (1000 * size >= thousandths * (PAIRED_WORDS + 1))
    groups = F.concat(F.when(size <= PAIRED_WORDS, pairs).otherwise(F.array().cast("array<long>")),
                      F.when(alone, F.array(F.xxhash64("word"))).otherwise(F.array().cast("array<long>")))
    return entries.select(F.explode(groups).alias("group"), "key", "half", "other", "size", "at")


def _in_cells(some: DataFrame, every: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``group, row, column``, where each of ``some`` meets each of its group in ``every`` once.

    A cell holds about ``BLOCK`` rows of each table at most.
    """
    blocks = checkpointed(
        some.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("rows"))
        .join(every.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "group")
        .select("group", "rows", F.ceil(F.col("n") / BLOCK).alias("columns")))

    def dealt(members: DataFrame, own: str, of: str, other: str, others: str) -> DataFrame:
        return members.join(blocks, "group").withColumn(own, F.pmod(F.xxhash64("key"), F.col(of))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))).drop("rows", "columns")

    return dealt(some, "row", "rows", "column", "columns"), dealt(every, "column", "columns", "row", "rows")


def _sets_of(docs: DataFrame, text_col: str, counts, involved: DataFrame, min_words: int) -> DataFrame:
    """``hash, codes`` of lines, with all those of ``involved (hash, text_key)``; a line may come more than once.

    Only texts that hold one of them are cut.
    """
    context = docs.sparkSession.sparkContext
    wanted, wanted_texts = (context.broadcast(_wanted_buckets(involved, c)) for c in ("hash", "text_key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = LineSets(counts.value)
        for batch in batches:
            holds = wanted_texts.value[batch.column(1).to_numpy() % KEY_BUCKETS]
            for found in sets.of(batch.column(0).filter(pa.array(holds)), min_words):
                keys = found.keys()
                at = np.flatnonzero(wanted.value[keys % KEY_BUCKETS])
                at = at[np.unique(keys[at], return_index=True)[1]]
                codes = [found.codes[a:a + n].tobytes() for a, n in zip(found.start[at], found.size[at])]
                yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array(codes, pa.binary())],
                                                 names=["hash", "codes"])

    return docs.select(text_col, F.xxhash64(text_col)).mapInArrow(cut, "hash long, codes binary")


def _wanted_buckets(hashes: DataFrame, name: str) -> np.ndarray:
    """A fixed-size table of the hash buckets in use; more hashes only make it less selective."""
    flags = np.zeros(KEY_BUCKETS, dtype=bool)
    bucket = F.pmod(name, F.lit(KEY_BUCKETS)).cast("int")
    for row in hashes.select(bucket.alias("b")).distinct().groupBy((F.col("b") / 65536).cast("int")) \
            .agg(F.collect_list("b").alias("b")).toLocalIterator():
        flags[row["b"]] = True
    return flags


def _verified(pairs: DataFrame, sets: DataFrame, thousandths: int) -> DataFrame:
    """The ``later`` keys of the pairs that match."""
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x, y):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(x) + len(y) - len(np.union1d(x, y))
            return 1000 * both >= thousandths * (len(x) + len(y) - both)
        return pd.Series([one(x, y) for x, y in zip(a, b)])

    pairs = checkpointed(pairs)
    later, earlier = pairs.select("later", "earlier"), pairs.select("earlier").distinct()
    if pairs.count() <= BROADCAST_ROWS:  # then only the sets of these pairs are shuffled
        later, earlier = F.broadcast(later), F.broadcast(earlier)
    sides = [sets.select(F.col("key").alias(side), F.col("codes").alias(f"{side}_codes")) for side in ("later", "earlier")]
    return (sides[0].join(later, "later").join(sides[1].join(earlier, "earlier", "left_semi"), "earlier")
            .where(similar("later_codes", "earlier_codes")).select(F.col("later").alias("key")).distinct())


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                   min_words: int = 1) -> DataFrame:
    """``id, text_key, lines``: for documents that lose lines, the numbers of those, from 0."""
    spark, thousandths = docs.sparkSession, round(similarity * 1000)
    counts = spark.sparkContext.broadcast(_bucket_counts(docs, text_col))
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                         F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, sent = LineSets(counts.value), np.zeros(REMEMBERED, dtype=np.int64)
        for batch in batches:
            for found in sets.of(batch.column("text"), min_words):
                keys = found.keys()
                # the words of a copy add nothing to the index
                slot = keys % REMEMBERED
                new = sent[slot] != keys
                new[new] = np.isin(np.flatnonzero(new), np.unique(keys, return_index=True)[1])
                sent[slot] = keys
                # below some size, matches differ in one word at most, which the longer line has
                several = 1000 * found.size >= thousandths * (found.size + 2)
                one = (1000 * (found.size - 1) < thousandths * (found.size + 1)) \
                    & (1000 * (found.size - 1) >= thousandths * found.size) & (found.size > 1)
                shorter, left_out = found.shorter_keys(new & one)
                new &= several
                indexed = np.where(new, np.minimum(prefix_length(found.size, thousandths) + 1, found.size), 0)
                words = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(indexed)], pa.int32()),
                                                 pa.array(found.first(indexed).view(np.int32)))
                at = pa.array(found.row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(at), batch.column("text_key").take(at),
                     pa.array(found.line.astype(np.int32)), pa.array(keys),
                     *(pa.array(np.where(new, half, 0)) for half in found.signatures()),
                     pa.array(found.size.astype(np.int32)), words,
                     pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(left_out)], pa.int32()), pa.array(shorter))],
                    names=["id", "text_key", "line", "hash", "half", "other", "size", "words", "shorter"])

    lines, lines_path = stored(
        source.mapInArrow(cut, f"id {kind}, text_key long, line int, hash long, half long, other long, size int, "
                               "words array<int>, shorter array<long>"), "line-index")
    place = F.struct("id", "text_key", "line")
    sets, sets_path = stored(
        lines.groupBy("hash").agg(F.min(place).alias("place"), F.max(F.struct("words", "half", "other", "size")).alias("set"))
        .orderBy("place").select(F.monotonically_increasing_id().alias("key"), "hash", "place", "set.*"), "line-sets")

    # the last of the words is not indexed, unless they are all the line has and one of them is enough
    indexed = F.size("words") - F.when(thousandths * F.col("size") > 1000, 1).otherwise(0)
    entries = sets.select("key", "half", "other", "size", "words", F.posexplode("words").alias("at", "word")) \
        .where(F.col("at") < indexed)
    frequent = checkpointed(entries.groupBy("word").count().where(F.col("count") > LONG_LIST).select("word"))
    few = frequent.count() <= BROADCAST_ROWS
    frequent = F.broadcast(frequent) if few else frequent
    rare = entries.join(frequent, "word", "left_anti")
    # Spark sorts by a single number much faster than by two
    index = rare.repartition("word") \
        .select((F.col("word") * F.lit(1 << 32) + F.col("size")).alias("spot"), "key", "half", "other", "at") \
        .sortWithinPartitions("spot")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            spot, key, half, other, at = (c.to_numpy() for c in table.columns)
            word, count = (spot >> 32).astype(np.int32), np.zeros(len(spot), dtype=np.int64)
            pairs = _closest(word, key, spot & 0xFFFFFFFF, at.astype(np.int64), (half, other), thousandths, count)
            found = count > 0
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (word[found], *pairs, count[found] > 1)],
                                              names=["word", "later", "earlier", "apart", "several"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            if sum(map(len, held)) >= HELD_ROWS:
                words = batch.column("spot").to_numpy() >> 32
                last = int(np.searchsorted(words, words[-1]))
                # the lists that end here are complete
                if last or held[-1].column("spot")[-1].as_py() >> 32 != words[0]:
                    yield done([*held, batch.slice(0, last)])
                    held, batch = [], batch.slice(last)
            held.append(batch)
        if held:
            yield done(held)

    long = entries.join(frequent, "word")
    earliest = long.groupBy("word", F.pmod("key", F.lit(4))) \
        .agg(F.min(F.struct("key", "half", "other", "size", "at")).alias("first")).select("word", "first.*")
    earliest = F.broadcast(earliest) if few else earliest
    x_and_y = F.col("x.key").alias("later"), F.col("y.key").alias("earlier")
    with_earliest = long.alias("x").join(earliest.alias("y"), (F.col("x.word") == F.col("y.word")) & _can_match(thousandths)) \
        .select(F.lit(None).cast("int").alias("word"), *x_and_y, _bits_apart().cast("long").alias("apart"), F.lit(False))
    # beside the closest line, what the lists of rare words hold for each line
    found = checkpointed(
        index.mapInArrow(candidates, "word int, later long, earlier long, apart long, several boolean").union(with_earliest)
        .groupBy("later").agg(F.min(F.struct("apart", "earlier")).alias("to"),
                              F.collect_set(F.when(F.col("word").isNotNull(), F.col("earlier"))).alias("known"),
                              F.collect_set(F.when(F.col("several"), F.col("word"))).alias("crowded")))
    closest = found.select("later", "to.earlier")

    def matches(pairs: DataFrame) -> DataFrame:
        """Verify pairs on the word sets of their own lines, which are cut from the texts again."""
        involved = checkpointed(pairs.select(F.col("later").alias("key")).union(pairs.select("earlier")).distinct()
                                .join(sets.select("key", "hash", "place.text_key"), "key"))
        codes = checkpointed(_sets_of(docs, text_col, counts, involved, min_words)
                             .join(involved, "hash").dropDuplicates(["key"]).select("key", "codes"))
        return checkpointed(_verified(pairs, codes, thousandths))

    one_less = lines.select(F.col("hash").alias("a"), F.explode("shorter").alias("b")) \
        .join(sets.select(F.col("hash").alias("b"), F.col("key").alias("key_b")), "b") \
        .join(sets.select(F.col("hash").alias("a"), F.col("key").alias("key_a")), "a") \
        .select(F.greatest("key_a", "key_b").alias("key"))
    matched = checkpointed(matches(closest).union(one_less).distinct())
    # what did not match the closest line is compared with all other earlier ones
    unsettled = checkpointed(found.select(F.col("later").alias("key"), "known", "crowded").join(matched, "key", "left_anti"))
    crowded = unsettled.where(F.size("crowded") > 0).select("key", "crowded")
    some = checkpointed(
        semi_join(sets, crowded, ["key"], crowded.count(), how="inner")
        .select("key", "half", "other", "size", "crowded", F.posexplode("words").alias("at", "word"))
        .where(F.array_contains("crowded", F.col("word"))).drop("crowded"))
    some = F.broadcast(some) if some.count() <= BROADCAST_ROWS else some
    others = checkpointed(
        some.alias("x").join(rare.alias("y"), (F.col("x.word") == F.col("y.word")) & _can_match(thousandths)
                             & fits_first(F.col("x.size"), F.col("x.at"), F.col("y.size"), F.col("y.at"), thousandths, F.least))
        .select(*x_and_y)
        .union(unsettled.select("key", F.explode("known"))).distinct())
    # an anti-join would be moved before the choice of frequent words, and shuffle the entries of all words
    unmatched = long.join(matched.withColumn("matched", F.lit(True)), "key", "left").where(F.col("matched").isNull())
    x, y = _in_cells(_by_word_pairs(unmatched, thousandths), _by_word_pairs(long, thousandths))
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("group", "row", "column")]
    others = checkpointed(others.union(x.alias("x").join(y.alias("y"), [*same, _can_match(thousandths)]).select(*x_and_y))
                          .distinct().join(closest, ["later", "earlier"], "left_anti"))
    if not others.isEmpty():
        matched = matched.union(matches(others)).distinct()
    matched = matched.withColumn("matched", F.lit(True))

    doomed = checkpointed(
        lines.select("id", "text_key", "line", "hash").join(sets.select("hash", "key", "place"), "hash")
        .join(matched, "key", "left").where(F.col("matched") | (place > F.col("place")))
        .groupBy("id", "text_key").agg(F.collect_set("line").alias("lines")))
    discard(spark, lines_path, sets_path)
    return doomed


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           **options) -> DataFrame:
    """``docs`` with the later matches taken out of the text, and all other columns as they are."""
    doomed = repeated_lines(docs, id_col, text_col, **options)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    text = F.col(f"row.{text_col}")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("lines", i)), "\n")
    joined = rows.join(doomed.select(F.col("id").alias("of"), F.col("text_key").alias("with"), "lines"),
                       F.col("id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("with")), "left")
    return joined.select(*[F.when(F.col("lines").isNull(), text).otherwise(kept).alias(c) if c == text_col
                           else F.col(f"row.{c}").alias(c) for c in docs.columns])
