"""Passages that repeat across documents, word for word or edited: find them, cut all but one."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.llm.common import discard, slices, stored
from supplyline.llm.components import connected_components

#: Words in a shingle, and the Jaccard similarity of the shingles from which passages are equal.
SHINGLE = 5
SIMILARITY = 0.8
#: The least number of words in a repeated passage.
PASSAGE = 20
#: Words in a paragraph. One starts at the least shingle of every ``CLOSE`` in a row, so an equal
#: run of ``PASSAGE`` words always holds an equal paragraph. A near copy has such a run too: with
#: fewer equal words in a row, its shingles can't reach similarity 0.8.
PARAGRAPH = 12
CLOSE = PASSAGE - PARAGRAPH + 1
#: Paragraphs at the least shingle of every ``APART`` in a row have MinHash bands as well.
APART = 24
#: MinHash bands of a paragraph, and the signature values in each. Paragraphs with similarity 0.8
#: share one of them in 87 of 100 cases, and a passage holds several paragraphs.
BANDS = 2
BAND_ROWS = 2
#: The longest edit, in words, that a near copy can hold in one place.
EDIT = 30
#: Words of a text that are sent together to compare them with another text, and how many words
#: around its equal paragraphs a passage can reach.
PAGE = 128
AROUND = 100
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_IS_GAP = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FACTOR = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that each order of them is as good as random."""
    x = x + np.uint64((seed + 1) * _FACTOR % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value in each window of ``width`` values, or in all where they are fewer."""
    width = min(width, len(x))
    size, out = 1, x
    while 2 * size <= width:
        out, size = np.minimum(out[:-size], out[size:]), 2 * size
    return np.minimum(out[: len(out) - (width - size)], out[width - size :]) if size < width else out


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2^64, as many as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            self.up, self.down = np.full((2, size), 1, np.uint64)
            self.up[1:], self.down[1:] = _FACTOR, pow(_FACTOR, -1, 1 << 64)
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)
        return self.up, self.down


_powers = _Powers()


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word; letters A to Z count as lower case."""
    return _hashed((text or "").encode())[0]


def _hashed(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and where it starts."""
    letters = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_IS_GAP[letters], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters + np.uint64(1)) * up[: len(letters)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * down[starts]), starts


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five words."""
    n = max(0, len(words) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE if n else 0):
        total = _mixed(total + words[i : i + n], i)
    return total


def _picked(x: np.ndarray, left: np.ndarray, width: int) -> np.ndarray:
    """Which values are the least in any window of ``width`` values that they lie in.

    ``left`` tells how many values each text has from there on; no window reaches beyond its end.
    A text with fewer values than ``width`` is one window.
    """
    edge = np.zeros(width - 1, np.uint64)
    least = _least(np.concatenate([x, edge]), width)
    least[left < width] = 0
    out = (x == ~_least(~np.concatenate([edge, least, edge]), width)[: len(x)]) & (left > 0)
    begins = np.flatnonzero((left > 0) & (np.append(0, left[:-1]) <= 0))
    for i in begins[left[begins] < width].tolist():
        short = x[i : i + left[i]]
        out[i : i + left[i]] = short == short.min()
    return out


def _ends(keys: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Which places to keep, in order: of equal keys with the same ``near``, the first and the last."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys) + 1, bool)
    again[1:-1] = (np.diff(keys[order]) == 0) & (np.diff(near[order]) == 0)
    return np.sort(order[~(again[:-1] & again[1:])])


def paragraphs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The paragraphs of some texts: their text's number, first words, a row of keys for each, and which have bands.

    The first key stands for the paragraph's exact words, the others are its MinHash bands. Where
    a paragraph begins depends on the words around it only, so shared passages are cut alike
    wherever they stand. Of equal ones close to each other, the first and the last stand for all.
    """
    coded = [(text or "").encode() for text in texts]
    words, starts = _hashed(b"\n".join(coded))
    ends = np.searchsorted(starts, np.cumsum([len(c) + 1 for c in coded]))
    counts = np.diff(ends, prepend=0)
    s = shingles(words)
    inside = PARAGRAPH - SHINGLE + 1
    first = s[: max(0, len(s) - inside + 1)]
    text = np.repeat(np.arange(len(texts)), counts)[: len(first)]
    left = ends[text] - np.arange(len(first)) - PARAGRAPH + 1
    at = np.flatnonzero(_picked(first, left, CLOSE))
    content = np.zeros(len(at), np.uint64)
    for i in range(inside):
        content += _mixed(s[at + i] + np.uint64(i * _FACTOR % (1 << 64)))
    word = at - (ends - counts)[text[at]]
    kept = _ends(content, text[at] * len(words) + word // APART)
    at, word, banded = at[kept], word[kept], _picked(first, left, APART)[at[kept]]
    keys = np.zeros((len(at), 1 + BANDS), np.uint64)
    keys[:, 0] = content[kept]
    held = s[at[banded][:, None] + np.arange(inside)]
    for band in range(BANDS):
        key = np.full(len(held), band, np.uint64)
        for row in range(BAND_ROWS):
            key = _mixed(key + _mixed(held, 2 + band * BAND_ROWS + row).min(1), 1)
        keys[banded, 1 + band] = key
    return text[at], word, keys.view(np.int64), banded


def runs(text: str | None, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``PASSAGE`` words that hold a paragraph which starts at ``at``, or an equal one near it.

    Returns their first words, a key for each, and the number of the paragraph.
    """
    s = shingles(word_hashes(text))
    if len(s) <= PASSAGE - SHINGLE:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    near = at[:, None] + np.arange(APART)
    which, _ = alike = np.nonzero(s.take(near, mode="clip") == s.take(at, mode="clip")[:, None])
    starts, first_of = np.unique(near[alike], return_index=True)
    first = np.unique(starts[:, None] - np.arange(CLOSE))
    first = first[(first >= 0) & (first < len(s) - (PASSAGE - SHINGLE))]
    keys = np.zeros(len(first), np.uint64)
    for i in [*range(0, PASSAGE - SHINGLE, SHINGLE), PASSAGE - SHINGLE]:
        keys = _mixed(keys + s[first + i], i)
    kept = _ends(keys, first // PASSAGE)
    return first[kept], keys[kept].view(np.int64), which[first_of][np.searchsorted(starts, first[kept])]


def _type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def signatures(docs: DataFrame) -> DataFrame:
    """The paragraphs of all documents: ``doc_id``, ``at`` (first word), ``content`` and the bands.

    Bands are null where a paragraph has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            which, at, keys, banded = paragraphs(batch["text"].to_pylist())
            names = ["doc_id", "at", "content", *(f"band_{i}" for i in range(BANDS))]
            bands = [pa.array(keys[:, 1 + i], mask=~banded) for i in range(BANDS)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(which)), pa.array(at.astype(np.int32)), pa.array(keys[:, 0]), *bands], names)

    bands = "".join(f", band_{i} long" for i in range(BANDS))
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {_type(docs)}, at int, content long{bands}")


def _followed(at: np.ndarray, home: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From where to where the words around each paragraph are known to equal those of its home."""
    split = np.flatnonzero((np.diff(at) > PARAGRAPH) | (home[1:] != home[:-1]) | (np.diff(at - there) != 0)) + 1
    starts, ends = np.append(0, split), np.append(split, len(at))
    return np.repeat(at[starts], ends - starts), np.repeat(at[ends - 1] + PARAGRAPH, ends - starts)


def _runs(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The runs of ``PASSAGE`` words that hold one of the paragraphs in ``places``, with their keys.

    Runs that are known to stand in the first document with the paragraph are left out.
    """
    columns = ["at", "content", "banded", F.col("first.doc_id").alias("home"), F.col("first.at").alias("there")]
    places = places.select("doc_id", F.struct(*columns).alias("place")).groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for i, text in enumerate(batch["text"]):
                places, doc_id = batch["places"][i].values, batch["doc_id"][i]
                at, home, there = (places.field(c).to_numpy(zero_copy_only=False) for c in ("at", "home", "there"))
                first, keys, which = runs(text.as_py(), at)
                low, high = _followed(at, home, there)
                new = (home[which] == doc_id.as_py()) | (first < low[which]) | (first + PASSAGE > high[which])
                held = places.take(pa.array(which[new]))
                columns = [pa.repeat(doc_id, len(held)), pa.array(first[new].astype(np.int32)), held.field("content"), held.field("banded"), pa.array(keys[new])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "content", "banded", "key"])

    return docs.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(run, f"doc_id {_type(docs)}, at int, content long, banded boolean, key long")


def _met(keyed: DataFrame, name: str) -> DataFrame:
    """The rows whose ``key`` several documents have, each with the ``first`` of its key's ``rows``."""
    firsts = keyed.groupBy("key").agg(F.min(F.struct("doc_id", "at", "content")).alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("rows"))
    firsts = stored(firsts.where("first.doc_id != last").drop("last"), f"first-{name}")
    out = stored(keyed.join(firsts, "key"), name)
    discard(firsts)
    return out


def candidates(docs: DataFrame) -> DataFrame:
    """Stretches of each document that may repeat what a document with a smaller id has.

    Every paragraph is joined with the first one of each key that it has, so a key's rows grow
    with its paragraphs, not with their pairs. Where more than two paragraphs are equal, the first
    may go on otherwise than a later one does. There, each run of ``PASSAGE`` words is joined with
    the first equal one, so no run is lost that any earlier document has. Matches that are as far
    apart in both documents make one stretch. Returns ``doc_id``, ``home`` (the other document),
    ``shift`` (words that the stretch starts later than there), ``low`` and ``high`` (first and
    last match), ``content`` (of the first paragraph, one with bands if there is any) and ``links``
    (pairs of contents that differ).
    """
    signed = stored(signatures(docs), "paragraph-signatures")
    banded = F.col("band_0").isNotNull()
    # exact words are a key themselves, so those rows need no other column for them; the bands come
    # after them, so that less is shuffled at a time
    same = _met(signed.select("doc_id", "at", F.lit(None).cast("long").alias("content"), banded.alias("banded"), F.col("content").alias("key")), "paragraphs")
    bands = F.explode(F.array(*(f"band_{i}" for i in range(BANDS)))).alias("key")
    alike = _met(signed.where(banded).select("doc_id", "at", "content", F.lit(True).alias("banded"), bands), "paragraph-bands")
    discard(signed)
    near = same.unionByName(alike)
    equal = _met(_runs(docs, same.where("rows > 2").withColumn("content", F.col("key"))), "runs")
    link = F.when(F.col("content") != F.col("first.content"), F.struct(F.col("content").alias("a"), F.col("first.content").alias("b")))
    columns = ["doc_id", "at", "banded", "first", F.coalesce("content", "key").alias("content")]
    met = near.select(*columns, link.alias("link")).unionByName(equal.select(*columns, F.when(F.lit(False), link).alias("link")))
    stretches = met.where("doc_id != first.doc_id").groupBy("doc_id", F.col("first.doc_id").alias("home"), (F.col("at") - F.col("first.at")).alias("shift")).agg(
        F.min("at").alias("low"), F.max("at").alias("high"), F.min_by("content", F.struct(~F.col("banded"), "at")).alias("content"), F.collect_set("link").alias("links")
    )
    out = stored(stretches, "passage-candidates")
    discard(same)
    discard(alike)
    discard(equal)
    return out


def _pages(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """The needed pages (``home``, ``page``) of the documents, with four bytes for each word."""
    wanted = needed.select("home", "page").distinct().groupBy(F.col("home").alias("doc_id")).agg(F.collect_list("page").alias("pages"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, numbers, words = [], [], []
            for i, (text, pages) in enumerate(zip(batch["text"].to_pylist(), batch["pages"].to_pylist())):
                hashes = word_hashes(text).astype("<u4").tobytes()
                rows += [i] * len(pages)
                numbers += pages
                words += [hashes[4 * PAGE * p : 4 * PAGE * (p + 1)] for p in pages]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(words, pa.binary())], ["home", "page", "words"])

    found = docs.join(wanted, "doc_id").select("doc_id", "text", "pages").mapInArrow(run, f"home {_type(docs)}, page int, words binary")
    return found.dropDuplicates(["home", "page"])


def _continued(ours: bytes, theirs: bytes, equal: int, n: int, m: int) -> tuple[int, int, int]:
    """How far a near copy goes on beyond its edge.

    So far it has ``n`` words here, ``m`` in the other document and ``equal`` shingles in both.
    Returns the three numbers for the longest stretch that ends in equal words and is similar
    enough as a whole.
    """
    best, i, j = (equal, n, m), 0, 0
    while True:
        a, b = _next_equal(ours, theirs, i, j)
        if b < 0:
            return best
        length = _equal_words(ours, theirs, a, b)
        equal += length - (SHINGLE - 1) * (a > i or b > j)
        i, j = a + length, b + length
        if equal >= SIMILARITY * (n + i + m + j - 2 * (SHINGLE - 1) - equal):
            best = equal, n + i, m + j


def _next_equal(ours: bytes, theirs: bytes, i: int, j: int) -> tuple[int, int]:
    """The first shingle from word ``i`` on that the other text has too, at most an edit behind word ``j``.

    Returns its place in both texts, the second is -1 where there is none. Each shingle holds one
    of the word pairs that start at every fourth word, so only those around an equal pair are tried.
    """
    low, high = 4 * j, 4 * (j + EDIT + SHINGLE)
    last = min(i + EDIT, len(ours) // 4 - SHINGLE)
    for pair in range(i + SHINGLE - 2, last + SHINGLE - 1, SHINGLE - 1):
        if theirs.find(ours[4 * pair : 4 * pair + 8], low, high) >= 0:
            for a in range(pair - SHINGLE + 2, min(pair, last) + 1):
                b = theirs.find(ours[4 * a : 4 * (a + SHINGLE)], low, high)
                if b >= 0 and b % 4 == 0:
                    return a, b // 4
    return i, -1


def _equal_words(ours: bytes, theirs: bytes, i: int, j: int) -> int:
    """How many words are equal from word ``i`` here and word ``j`` there on."""
    n, end, step = 0, min(len(ours) // 4 - i, len(theirs) // 4 - j), 16
    while n < end:
        size = min(step, end - n)
        a, b = ours[4 * (i + n) : 4 * (i + n + size)], theirs[4 * (j + n) : 4 * (j + n + size)]
        if a != b:
            differ = int.from_bytes(a, "little") ^ int.from_bytes(b, "little")
            return n + ((differ & -differ).bit_length() - 1) // 32
        n, step = n + size, min(4 * step, 1024)
    return n


def near_copies(ours: np.ndarray, theirs: np.ndarray, offset: int, low: int, high: int) -> list[tuple[int, int, int, int]]:
    """Passages of one text that another has too, word for word or nearly so.

    ``ours`` and ``theirs`` hold 32-bit word hashes. Word ``i`` here is compared with word
    ``i - offset`` there; only passages with equal words between ``low`` and ``high`` count. Each
    starts from equal words and reaches as far to both sides as its shingles have Jaccard
    similarity 0.8 or more as a whole. Returns first and end word here and there.
    """
    start, end = max(0, offset), min(len(ours), len(theirs) + offset)
    if end - start < SHINGLE:
        return []
    breaks = np.concatenate([[start - 1], start + np.flatnonzero(ours[start:end] != theirs[start - offset : end - offset]), [end]])
    long = np.flatnonzero((np.diff(breaks) > SHINGLE) & (breaks[1:] > low) & (breaks[:-1] < high))
    out: list[tuple[int, int, int, int]] = []
    found = zip((breaks[long] + 1).tolist(), breaks[long + 1].tolist())
    # the longest run first: it carries a passage over more edits than a short one does
    for first, last in sorted(found, key=lambda run: run[0] - run[1]):
        if any(a <= first and last <= b for a, b, *_ in out):
            continue
        n = last - first
        reach = len(theirs) + EDIT
        after = _continued(ours[last : last + reach].tobytes(), theirs[last - offset :].tobytes(), n - SHINGLE + 1, n, n)
        both = _continued(ours[max(0, first - reach) : first][::-1].tobytes(), theirs[: first - offset][::-1].tobytes(), *after)
        left, other = both[1] - after[1], both[2] - after[2]
        if both[1] >= PASSAGE:
            out.append((first - left, first - left + both[1], first - offset - other, first - offset - other + both[2]))
    return out


def verified(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Compare candidates word by word, and give the passages to their true ends.

    Returns ``doc_id``, ``first_word``, ``end_word``, ``home``, ``home_first``, ``home_end``,
    ``content`` and ``links``. The other document's words come in pages, and only those around
    the candidates are sent.
    """
    page = lambda word: F.floor(F.greatest(word, F.lit(0)) / PAGE).cast("int")
    first, last = page(F.col("low") - F.col("shift") - AROUND), page(F.col("high") - F.col("shift") + PARAGRAPH + AROUND)
    needed = found.select("doc_id", "home", F.explode(F.sequence(first, last)).alias("page")).distinct()
    pages = stored(_pages(docs, needed), "passage-pages")
    sent = needed.join(pages, ["home", "page"]).groupBy("doc_id").agg(F.collect_list(F.struct("home", "page", "words")).alias("pages"))
    tried = found.groupBy("doc_id").agg(F.collect_list(F.struct("home", "shift", "low", "high", "content", "links")).alias("tried"))
    kind = _type(docs)
    schema = f"doc_id {kind}, first_word int, end_word int, home {kind}, home_first int, home_end int, content long, links array<struct<a:long,b:long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows = []
            for i, (text, pages, tried) in enumerate(zip(*(batch[c].to_pylist() for c in ("text", "pages", "tried")))):
                ours, held = word_hashes(text).astype("<u4"), defaultdict(dict)
                for p in pages:
                    held[p["home"]][p["page"]] = p["words"]
                for t in tried:
                    low = max(0, t["low"] - t["shift"] - AROUND) // PAGE
                    high = max(0, t["high"] - t["shift"] + PARAGRAPH + AROUND) // PAGE
                    theirs = np.frombuffer(b"".join(held[t["home"]].get(p, b"") for p in range(low, high + 1)), "<u4")
                    for a, b, c, d in near_copies(ours, theirs, t["shift"] + low * PAGE, t["low"], t["high"] + PARAGRAPH):
                        rows.append((i, a, b, t["home"], c + low * PAGE, d + low * PAGE, t["content"], t["links"]))
            which, *columns = zip(*rows) if rows else [[]] * 8
            id_type, number = batch["doc_id"].type, pa.int32()
            types = [number, number, id_type, number, number, pa.int64(), pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))]
            names = ["doc_id", "first_word", "end_word", "home", "home_first", "home_end", "content", "links"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(which, pa.int64())), *map(pa.array, columns, types)], names)

    out = stored(docs.join(tried, "doc_id").join(sent, "doc_id").select("doc_id", "text", "pages", "tried").mapInArrow(run, schema), "shared-passages")
    discard(pages)
    return out


def clustered(passages: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest document that a passage's first paragraph leads to.

    It leads there through near copies of that paragraph in passages that were compared. Equal
    paragraphs are one node, so only edited ones need links.
    """
    links = passages.select(F.explode("links").alias("link")).select("link.a", "link.b").distinct()
    groups = connected_components(links)
    heads = passages.select("content", "home").distinct().join(groups, F.col("content") == F.col("node"))
    heads = heads.groupBy("component").agg(F.min("home").alias("least"))
    least = groups.join(heads, "component").select(F.col("node").alias("content"), "least")
    return passages.join(least, "content", "left").withColumn("component_id", F.least("home", "least")).drop("least", "links", "content")


def shared_passages(docs: DataFrame) -> DataFrame:
    """All passages that a document shares with one of a smaller id, with their ends in both."""
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = candidates(docs)
    out = verified(docs, found)
    discard(found)
    return out


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find every passage that stands in more than one document, word for word or nearly so.

    ``docs`` needs ``doc_id`` and ``text``; null texts are empty, and rows without an id are
    left out. Returns one row for each run of repeated words in a document: ``doc_id``,
    ``first_word`` and ``end_word`` (exclusive, counted from 0), ``component_id`` (smallest
    ``doc_id`` that the first paragraph leads to through near copies) and ``removed`` (false where the
    document keeps it for others). Documents that share nothing do not appear. Rows with the same
    id count as one document. Very long texts are compared as a whole.

    Texts are cut into paragraphs at places that their own words choose. Paragraphs that share a
    MinHash band are compared word by word, and both texts are followed from there to where the
    likeness ends. No word of a document is both removed and kept: what a document keeps for
    others ends where its own words are removed.
    """
    found = clustered(shared_passages(docs))
    removed = found.select("doc_id", "first_word", "end_word", "component_id", F.lit(True).alias("removed"))
    # for each place where a kept passage starts, the longest one
    kept = found.groupBy(F.col("home").alias("doc_id"), F.col("home_first").alias("first_word")).agg(F.max("home_end").alias("end_word"), F.min("component_id").alias("component_id"))
    rows = removed.distinct().unionByName(kept.withColumn("removed", F.lit(False)))
    spans = rows.groupBy("doc_id").agg(F.collect_list(F.struct(*rows.columns[1:])).alias("spans"))
    kind, names = _type(docs), rows.columns

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = [(i, *span) for i, found in enumerate(batch["spans"].to_pylist()) for span in settled([tuple(s.values()) for s in found])]
            which, *columns = zip(*out) if out else [[]] * 5
            types = [pa.int32(), pa.int32(), batch["doc_id"].type, pa.bool_()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(which, pa.int64())), *map(pa.array, columns, types)], names)

    return spans.mapInArrow(settle, f"doc_id {kind}, first_word int, end_word int, component_id {kind}, removed boolean")


def settled(spans: list[tuple]) -> list[tuple]:
    """Join the spans of a document that overlap, and cut its removed words out of those it keeps.

    A span is its first and end word, its component and whether it is removed.
    """
    joined: dict[tuple, list[list[int]]] = defaultdict(list)
    for first, end, component, gone in sorted(spans):
        runs = joined[gone, component]
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    removed = sorted((*run, component, True) for (gone, component), runs in joined.items() if gone for run in runs)
    out = list(removed)
    for (gone, component), runs in joined.items():
        for first, end in [] if gone else runs:
            for low, high, *_ in removed:
                if low >= end:
                    break
                if high > first:
                    if low > first:
                        out.append((first, low, component, False))
                    first = high
            if first < end:
                out.append((first, end, component, False))
    return out


def cut(text: str | None, runs: list[tuple[int, int]]) -> str | None:
    """Cut runs of words (first, end) out of a text, with the white space behind them."""
    if text is None:
        return None
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    out, at = [], 0
    for first, end in sorted(runs):
        out.append(text[at : max(at, starts[min(first, len(starts) - 1)])])
        at = max(at, starts[min(end, len(starts) - 1)])
    return "".join(out) + text[at:]


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of the texts of ``docs``; one document keeps each of them.

    All rows and columns are returned; ``n_chars``, where it exists, is counted anew for the
    texts that change. Rows without an id stay as they are.
    """
    found = shared_passages(docs).select("doc_id", "first_word", "end_word").distinct()
    runs = found.groupBy(F.col("doc_id").alias("_cut_id")).agg(F.collect_list(F.struct("first_word", "end_word")).alias("_cut_runs"))

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([cut(t, [(r["first_word"], r["end_word"]) for r in runs]) for t, runs in zip(texts, found)], dtype=object)

    joined = docs.join(runs, docs["doc_id"] == runs["_cut_id"], "left")
    kept = joined.where("_cut_id IS NULL").select(*(docs[c] for c in docs.columns))
    changed = joined.where("_cut_id IS NOT NULL").select(*(shortened(docs[c], F.col("_cut_runs")).alias(c) if c == "text" else docs[c] for c in docs.columns))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.unionByName(changed)
