"""Removal of lines that repeat, or nearly repeat, anywhere in a corpus.

Short lines are removed only where they are equal. Longer ones are compared in a normal
form: case folded, digits and punctuation dropped, with each character of a script that is
written without spaces as a word of its own. Equal forms are one line.

A changed word breaks at most two of a line's pairs of neighbouring words, so near repeats
have most of these pairs in common. Put in any order that is the same for all lines, the
first pairs of two near repeats then meet several times. The order starts with rare pairs,
so few other lines do. Lines that meet so often are compared by edit distance, and one
occurrence per connected group stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.filters import is_marked, mark_keys
from tessera.llm.similar_documents import key_runs
from tessera.llm.tables import load, materialize
from tessera.llm.words import HASH_BASE, Words, buffer_of, find_words, mix, order_in_rows, powers, slices, window_hashes

#: Lines of fewer words or letters are compared as they stand: their digits and signs matter,
#: and one changed word is much of the line.
LEAST_WORDS = 5
LEAST_LETTERS = 10

#: Bits of a line's summary, one for each class of words that it has an odd number of.
SUMMARY_BITS = 256

#: Characters of scripts that are written without spaces.
UNSPACED = "([\\x{0E00}-\\x{0EFF}\\x{1000}-\\x{109F}\\x{1780}-\\x{17FF}\\x{3040}-\\x{30FF}\\x{3400}-\\x{9FFF}\\x{20000}-\\x{3FFFF}])"

#: Bits of the filter that marks lines whose words must be compared (4 MB).
FILTER_BITS = 1 << 25

#: Different codes of words; each is a character of its own in UTF-16.
MOST_CODES = 55_000

#: About so many lines show which runs of words are frequent, counted in so many classes (4 MB). Any
#: choice gives the same result, only at another speed.
LINES_COUNTED = 1 << 16
COUNT_BITS = 22

#: A run of words in a line: part of its hash, the line, and the line's size and the run's place in it as far as they fit.
RUN = np.dtype([("block", "<u4"), ("line", "<i8"), ("size", "u1"), ("place", "u1")])
NOT_SHOWN = 255

#: Runs that near repeats must share among their first ones, if they share so many at all.
LEAST_MET = 3

#: Runs are shuffled in packs, one for each bucket of hashes.
BUCKETS = 1024
PACKED = 1 << 18

#: Pairs of lines that go on to the next step together.
PAIRS_AT_A_TIME = 1 << 16

#: Lines cut into runs at a time.
LINES_AT_A_TIME = 1024

#: Pairs of summaries compared at once, and lines whose words are compared with another's at once.
COMPARED_AT_ONCE = 1 << 18
LINES_COMPARED = 256

#: Classes of words that are counted before lines are compared word by word.
CLASSES = 1024

#: Lines with a run in common up to which all their pairs are listed.
SMALL_GROUP = 128

#: Normal form of each byte: ASCII letters lower-cased, line feeds kept, other ASCII as space.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[:128] = 32
_NORMAL[10] = 10
_NORMAL[97:123] = np.arange(97, 123)
_NORMAL[65:91] = np.arange(97, 123)

#: Text handled at a time; temporaries take about thirty times as much.
SLICE_BYTES = 1 << 18


def _line_starts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words, row and line number of every line that has a word."""
    rows = words.rows()
    feeds = np.flatnonzero(words.data == 10)
    line = np.searchsorted(feeds, words.starts) - np.searchsorted(feeds, words.offsets[:-1])[rows]
    start = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (rows[1:] != rows[:-1])][:len(rows)])
    return start, np.diff(np.r_[start, len(rows)]), rows[start], line[start]


def _keys(words: Words, start: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Hash of the words of each line; lines follow each other."""
    place = np.arange(len(words.hashes)) - np.repeat(start, size)
    return mix(np.add.reduceat(words.hashes * powers(int(size.max()))[place], start), seed)


def _normal_lines(texts: pa.Array):
    """Words of the normal form, line starts as in ``_line_starts``, and which lines are long enough to be compared."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    data, offsets = buffer_of(texts)
    if (data >= 0xE0).any():
        data, offsets = buffer_of(pc.replace_substring_regex(texts, UNSPACED, " \\1 "))
    words = find_words(pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_NORMAL[data])]))
    start, size, row, line = _line_starts(words)
    letters = np.r_[0, np.cumsum((words.data & 0xC0 != 0x80) & (words.data > 32))]
    last = start + size - 1
    long = (size >= LEAST_WORDS) & (letters[words.ends[last]] - letters[words.starts[start]] >= LEAST_LETTERS)
    return words, start, size, row, line, long


def _other_lines(texts: pa.Array, row: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, line number and key of every line with a word, as it stands, but for the given lines."""
    data, offsets = buffer_of(texts)
    feeds = np.flatnonzero(data == 10)
    lines = np.diff(np.searchsorted(feeds, offsets)) + 1
    first = np.cumsum(lines) - lines
    # A line ends after its line feed or with its text.
    size = np.diff(np.sort(np.r_[0, feeds + 1, offsets[1:]]))
    other = np.ones(len(size), dtype=bool)
    other[first[row] + line] = False
    words = find_words(pa.Array.from_buffers(pa.large_string(), int(other.sum()), [
        None, pa.py_buffer(np.r_[0, np.cumsum(size[other])]), pa.py_buffer(data[np.repeat(other, size)])]))
    filled = np.flatnonzero(words.counts)
    if len(filled) == 0:
        return filled, filled, np.empty(0, np.uint64)
    found = np.flatnonzero(other)[filled]
    row = np.repeat(np.arange(len(texts)), lines)[found]
    return row, found - first[row], _keys(words, words.first[filled], words.counts[filled], 1)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with a word: document, line number, key and, for long lines, a 16-bit code for each word.

    Of equal lines in a slice of texts only one has the codes.
    """
    for batch in slices(batches, max_bytes=SLICE_BYTES):
        ids = batch.column("doc_id").to_numpy()
        words, start, size, row, line, long = _normal_lines(batch.column("text"))
        if long.any():
            near = _keys(words, start, size, 0)[long]
            codes = (words.hashes % np.uint64(MOST_CODES) + np.uint64(1)).astype("<u2")
            shown = np.zeros(len(near), dtype=bool)
            shown[np.unique(near, return_index=True)[1]] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row[long]]), pa.array(line[long].astype(np.int32)), pa.array(near.view(np.int64)),
                 pa.array([codes[s:s + n].tobytes() if first else None
                           for s, n, first in zip(start[long], size[long], shown)], pa.binary())],
                ["doc_id", "line", "key", "words"])
        row, line, key = _other_lines(batch.column("text"), row[long], line[long])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row]), pa.array(line.astype(np.int32)), pa.array(key.view(np.int64)), pa.nulls(len(key), pa.binary())],
            ["doc_id", "line", "key", "words"])


def _allowed(size, percent: int):
    """Words that may change in a line of ``size`` words."""
    return size * (100 - percent) // 100


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words of all lines, and each line's first word and size."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 2
    return (np.frombuffer(column.buffers()[2], "<u2")[ends[0]:ends[-1]], (ends[:-1] - ends[0]).astype(np.int64),
            np.diff(ends).astype(np.int64))


def _run_words(percent: int) -> int:
    """Words of a run: two, or one where so much may change that near repeats need not share two in a row."""
    sizes = np.arange(LEAST_WORDS, 200)
    return 2 if (sizes - 1 > 2 * _allowed(sizes, percent)).all() else 1


def _shared_runs(size: np.ndarray, words: int, percent: int) -> np.ndarray:
    """Runs that near repeats have in common at least, the longer of them having ``size`` words."""
    return size - words * (_allowed(size, percent) + 1) + 1


def _first_runs(size: np.ndarray, words: int, percent: int) -> np.ndarray:
    """Of a line's runs in the common order, how many must be looked at to meet every near repeat often enough."""
    # A line of m words can be near lines of up to longest[m] words.
    sizes = np.arange(int(size.max()) * 100 // max(percent, 1) + 102)
    longest = np.searchsorted(sizes - _allowed(sizes, percent), np.arange(int(size.max()) + 1), side="right") - 1
    shared = _shared_runs(sizes, words, percent)
    least = np.zeros(len(longest), np.int64)
    for m in np.unique(size):
        least[m] = shared[m:longest[m] + 1].min()
    runs = size - words + 1
    return np.minimum(runs, runs - least[size] + LEAST_MET)


def _runs(codes: np.ndarray, start: np.ndarray, size: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, line and place of every run of ``words`` words of each line."""
    runs = size - words + 1
    line = np.repeat(np.arange(len(size)), runs)
    place = np.arange(len(line)) - (np.cumsum(runs) - runs)[line]
    return window_hashes(codes.astype(np.uint64), words)[start[line] + place], line, place


def _frequencies(lines: DataFrame, words: int) -> np.ndarray:
    """Rough frequency of each class of runs, on a logarithmic scale, from some of the ``lines``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes, _, _ = _runs(*_codes(batch.column("words")), words)
                found, n = np.unique(hashes >> np.uint64(64 - COUNT_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["class", "n"])

    some = lines.where(F.pmod("key", F.lit(max(1, lines.count() // LINES_COUNTED))) == 0)
    counts = some.mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    levels = np.zeros(1 << COUNT_BITS, np.uint8)
    levels[counts.column("class").to_numpy()] = 4 * np.log2(counts.column("n").to_numpy())
    return levels


def _rare_runs(percent: int, words: int, levels):
    """The first runs of every line, rare ones first, packed by bucket."""

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        bucket, found = (np.concatenate(x) for x in zip(*held))
        found = found[np.argsort(bucket, kind="stable")]
        counts = np.bincount(bucket, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        ends = np.r_[0, np.cumsum(counts[filled])] * RUN.itemsize
        rows = pa.Array.from_buffers(pa.binary(), len(filled), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found.tobytes())])
        return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), rows], ["bucket", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, LINES_AT_A_TIME):
                batch = whole.slice(at, LINES_AT_A_TIME)
                codes, start, size = _codes(batch.column("words"))
                hashes, line, place = _runs(codes, start, size, words)
                # The upper 40 bits of a hash stand for the run: they give its class, its place in the order and its bucket.
                level = levels.value[hashes >> np.uint64(64 - COUNT_BITS)].astype(np.uint64)
                ranks = (level << np.uint64(56)) | (hashes >> np.uint64(8))
                order = order_in_rows(ranks, line)
                ranks, keys, place = ranks[order] >> np.uint64(16), hashes[order] >> np.uint64(24), place[order]
                new = np.r_[True, (ranks[1:] != ranks[:-1]) | (line[1:] != line[:-1])]
                alone = new & np.r_[new[1:], True]
                # The second time that a line has a run counts as another run, and so on.
                time = np.arange(len(line)) - np.flatnonzero(new)[np.cumsum(new) - 1]
                keys = np.where(time > 0, mix(keys, 29) + time.astype(np.uint64) * np.uint64(HASH_BASE), keys << np.uint64(24))
                runs = size - words + 1
                chosen = np.flatnonzero(np.arange(len(line)) - (np.cumsum(runs) - runs)[line] < _first_runs(size, words, percent)[line])
                found = np.empty(len(chosen), RUN)
                found["block"] = keys[chosen] >> np.uint64(32)
                found["line"] = batch.column("key").to_numpy()[line[chosen]]
                found["size"] = np.minimum(size, NOT_SHOWN)[line[chosen]]
                # A run that a line repeats may meet another at any of its places.
                found["place"] = np.where(alone, np.minimum(place, NOT_SHOWN), NOT_SHOWN)[chosen]
                held.append((((keys[chosen] >> np.uint64(24)) % np.uint64(BUCKETS)).astype(np.int16), found))
                count += len(found)
                if count >= PACKED:
                    yield packed(held)
                    held, count = [], 0
        if count:
            yield packed(held)

    return run


def _meetings(percent: int):
    """Pairs of lines that share a run at places that fit; of large groups only neighbours, and the members.

    ``met`` is 1, or ``LEAST_MET`` where the pair is to be compared in any case.
    """
    words = _run_words(percent)

    def pairs(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        # By run, then by size; lines of one size in any order that keeps a line's own runs together.
        key = ((found["block"].astype(np.uint64) << np.uint64(32)) | (found["size"].astype(np.uint64) << np.uint64(24))
               | (found["line"].view(np.uint64) >> np.uint64(40)))
        order = np.argsort(key)
        key = key[order] >> np.uint64(32)
        new = np.r_[True, key[1:] != key[:-1], True]
        several = np.flatnonzero(~(new[1:] & new[:-1]))
        if len(several) == 0:
            return
        key, found = key[several], found[order[several]]
        line = found["line"].copy()
        once = np.r_[True, (key[1:] != key[:-1]) | (line[1:] != line[:-1])]
        key, line, found = key[once], line[once], found[once]
        size, place = found["size"].astype(np.int64), found["place"].astype(np.int64)
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        count = np.diff(np.r_[start, len(key)])
        ends, large = np.repeat(start + count, count), np.repeat(count > SMALL_GROUP, count)
        unplaced, allowed = (size == NOT_SHOWN) | (place == NOT_SHOWN), _allowed(size, percent)
        met = np.where(large | (_shared_runs(size, words, percent) < LEAST_MET), LEAST_MET, 1)

        def met_by(i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(line[i], line[j])), pa.array(np.maximum(line[i], line[j])),
                 pa.array(np.zeros(len(i), bool)), pa.array(met[j])], ["a", "b", "large", "met"])

        here, step, held, rows = np.arange(len(key)), 1, [], 0
        while len(here := here[here + step < ends[here]]):
            i, j = here, here + step
            # Words that were added or left out before the run, and after it.
            later, longer = place[j] - place[i], size[j] - size[i]
            moved = np.where(unplaced[i] | unplaced[j], longer, np.abs(later) + np.abs(longer - later))
            meet = moved <= allowed[j]
            held.append((i[meet], j[meet]))
            rows += len(held[-1][0])
            if rows >= PAIRS_AT_A_TIME:
                yield met_by(*map(np.concatenate, zip(*held)))
                held, rows = [], 0
            here = here[~large[here]]
            step += 1
        if rows:
            yield met_by(*map(np.concatenate, zip(*held)))
        if large.any():
            # Runs of other buckets may have the same block; their lines are compared as well.
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[large].view(np.int64)), pa.array(line[large]), pa.array(large[large]),
                 pa.array(np.full(large.sum(), LEAST_MET))], ["a", "b", "large", "met"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            for bucket, runs in zip(batch.column("bucket").to_pylist(), batch.column("runs")):
                if held and bucket != last:
                    yield from pairs(np.concatenate(held))
                    held = []
                held.append(np.frombuffer(runs.as_buffer(), RUN))
                last = bucket
        if held:
            yield from pairs(np.concatenate(held))

    return run


def _summaries(codes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """``SUMMARY_BITS`` bits for each line; a changed word changes at most two of them."""
    place = codes.astype(np.uint64) % np.uint64(SUMMARY_BITS)
    bit = np.uint64(1) << (place & np.uint64(63))
    return np.stack([np.bitwise_xor.reduceat(np.where(place >> np.uint64(6) == part, bit, np.uint64(0)), start)
                     for part in range(SUMMARY_BITS // 64)], axis=1)


def _edits(line: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Edit distance in words between a line and each of ``others``."""
    sizes = np.array([len(x) for x in others])
    words = np.zeros((len(others), sizes.max()), np.uint16)
    for row, other in zip(words, others):
        row[:len(other)] = other
    places = np.arange(sizes.max() + 1, dtype=np.int32)
    last = np.tile(places, (len(others), 1))
    for i, word in enumerate(line, 1):
        row = last + 1
        row[:, 0] = i
        np.minimum(row[:, 1:], last[:, :-1] + (words != word), out=row[:, 1:])
        last = np.minimum.accumulate(row - places, axis=1) + places
    return last[np.arange(len(others)), sizes]


def _words_apart(line: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Words that a line and each of ``others`` do not have in common, or fewer; order does not matter."""
    row = np.repeat(np.arange(len(others)), [len(x) for x in others])
    counts = np.bincount(np.concatenate(others) % CLASSES + row * CLASSES, minlength=len(others) * CLASSES)
    return np.abs(counts.reshape(-1, CLASSES) - np.bincount(line % CLASSES, minlength=CLASSES)).sum(axis=1)


def _near_across(percent: int):
    """Links between the lines of a large group that no link joins yet.

    Only lines outside the largest part of the group look for partners, and lines that are
    joined on the way are not compared again.
    """

    def links(line: np.ndarray, lines: list[np.ndarray], part: np.ndarray) -> Iterator[tuple[int, int]]:
        size = np.array([len(x) for x in lines])
        bits = _summaries(np.concatenate(lines), np.cumsum(size) - size)
        _, group, counts = np.unique(part, return_inverse=True, return_counts=True)
        largest = int(np.argmax(counts))
        outside = np.flatnonzero(group != largest)
        step = max(1, COMPARED_AT_ONCE // len(line))
        for low in range(0, len(outside), step):
            rows = outside[low:low + step]
            differing = np.zeros((len(rows), len(line)), np.uint16)
            for word in bits.T:
                differing += np.bitwise_count(word[rows, None] ^ word)
            allowed, apart = _allowed(np.maximum(size[rows, None], size), percent), np.abs(size[rows, None] - size)
            close = (group[rows, None] != group) & (apart <= allowed) & (differing <= 2 * allowed - apart)
            for row in np.flatnonzero(close.any(axis=1)):
                at, other = rows[row], np.flatnonzero(close[row])
                for i in range(0, len(other), LINES_COMPARED):
                    some = other[i:i + LINES_COMPARED]
                    some = some[(group[some] != group[at]) & (group[at] != largest)]
                    if len(some):
                        some = some[_words_apart(lines[at], [lines[j] for j in some]) <= (2 * allowed - apart)[row, some]]
                    if len(some):
                        near = some[_edits(lines[at], [lines[j] for j in some]) <= allowed[row, some]]
                        met, first = np.unique(group[near], return_index=True)
                        yield from ((line[at], line[j]) for j in near[first])
                        group[np.isin(group, np.r_[met, group[at]])] = largest if largest in met else group[at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, line, words, part in key_runs(batches):
            start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            mixed = np.minimum.reduceat(part, start) < np.maximum.reduceat(part, start)
            for s, e in zip(start[mixed], np.r_[start[1:], len(key)][mixed]):
                found = list(links(line[s:e], [np.frombuffer(x, "<u2") for x in words[s:e]], part[s:e]))
                if found:
                    a, b = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _lines_that_meet(lines: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of keys of lines that may be near repeats.

    Where ``large`` is set, ``b`` is instead a member of group ``a``, whose lines are still to be compared.
    """
    words = _run_words(percent)
    levels = lines.sparkSession.sparkContext.broadcast(_frequencies(lines, words))
    return (lines.mapInArrow(_rare_runs(percent, words, levels), "bucket int, runs binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_meetings(percent), "a long, b long, large boolean, met long")
            .groupBy("a", "b", "large").agg(F.sum("met").alias("met")).where(F.col("met") >= LEAST_MET).drop("met"))


def repeated_lines(texts: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that repeats or nearly repeats an earlier one.

    Earlier means a smaller doc_id, then a smaller line number. Near repeats have normal
    forms whose edit distance, in words, leaves at least ``percent`` per cent of the longer
    line unchanged.
    """
    spark = texts.sparkSession
    lines = materialize(texts.mapInArrow(_lines, "doc_id long, line int, key long, words binary"), "lines")
    long = lines.where("words is not null").select("key", "words")
    met = materialize(_lines_that_meet(long, percent), "line-meetings")
    pairs, large = met.where("not large").select("a", "b"), met.where("large").select(F.col("a").alias("group"), F.col("b").alias("key"))

    # One character for each word makes the edit distance count words.
    members = (pairs.select(F.explode(F.array("a", "b")).alias("key"), F.lit(True).alias("paired"))
               .union(large.select("key", F.lit(False))).groupBy("key").agg(F.max("paired").alias("paired")))
    members = materialize(members, "near-line-keys")
    marked = spark.sparkContext.broadcast(mark_keys(members.select("key"), FILTER_BITS))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(marked.value, batch.column("key").to_numpy().view(np.uint64))))

    shown = materialize(long.mapInArrow(wanted, long.schema).join(members, "key")
                        .groupBy("key").agg(F.first("words").alias("words"), F.first("paired").alias("paired")), "near-line-words")
    forms = shown.where("paired").select("key", F.decode("words", "UTF-16LE").alias("form"))
    allowed = F.floor(F.greatest(F.length("x"), F.length("y")) * (100 - percent) / 100).cast("int")
    both = pairs.join(forms.toDF("a", "x"), "a").join(forms.toDF("b", "y"), "b")
    links = materialize(both.where(F.call_function("levenshtein", "x", "y", allowed) >= 0).select("a", "b"), "line-links")
    groups = connected_components(links)

    # In large groups only neighbours were compared; now lines that are still apart are.
    # Most large groups are joined by then: only the others need their words.
    of_group = Window.partitionBy("group")
    apart = (large.join(groups, F.col("key") == F.col("node"), "left")
             .select("group", "key", F.coalesce("component", "key").alias("part"))
             .withColumn("mixed", F.min("part").over(of_group) < F.max("part").over(of_group)).where("mixed")
             .join(shown, "key").select("group", "key", "words", "part"))
    across = materialize(apart.repartition("group").sortWithinPartitions("group")
                         .mapInArrow(_near_across(percent), "a long, b long"), "line-links")
    if not across.isEmpty():
        groups = connected_components(groups.union(across))

    grouped = lines.join(groups, lines["key"] == groups["node"], "left").select(
        "doc_id", "line", F.coalesce("component", "key").alias("group"))
    kept = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("kept"), F.count("*").alias("n"))
    return (grouped.join(kept.where("n > 1"), "group").where(F.struct("doc_id", "line") > F.col("kept"))
            .select("doc_id", "line"))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, lines in zip(batch.column("text"), batch.columns[-1]):
            gone = set(lines.as_py() or ())
            text = text.as_py()
            removed.append(len(gone))
            texts.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in batch.schema.names[:-1]]
            + [pa.array(removed, pa.int64())], [*batch.schema.names[:-1], "lines_removed"])


def remove_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one occurrence of each group of equal or nearly equal lines in the whole corpus.

    Returns ``documents`` with the remaining lines as ``text`` and a count
    ``lines_removed``; other columns pass through. Short lines go only where they are equal
    but for spacing. Blank lines and null texts stay as they are, as do rows without a doc_id. A text may end up
    empty. Rows that repeat a doc_id count as one document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    repeated = repeated_lines(texts, percent).groupBy("doc_id").agg(F.collect_set("line").alias("repeated"))
    documents = documents.drop("lines_removed")
    # Names that no column of the documents has.
    of_doc, lines = ("_" * max(map(len, documents.columns)) + name for name in ("of_doc", "repeated"))
    marked = documents.join(repeated.toDF(of_doc, lines), F.col("doc_id") == F.col(of_doc), "left").drop(of_doc)
    schema = documents.select("*", F.lit(0).cast("long").alias("lines_removed")).schema
    return marked.mapInArrow(_without_lines, schema)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without lines that repeat or nearly repeat elsewhere."""
    return remove_repeated_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
