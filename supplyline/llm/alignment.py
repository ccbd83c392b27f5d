"""Align the tokens of two tokenizers on the same texts, and count which tokens go together."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from supplyline.llm.common import slices

#: Pieces of text whose alignment a Python worker remembers.
REMEMBERED = 150_000
#: Pieces that are encoded as one text.
TOGETHER = 4096


def coalesce(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Group the byte ranges (starts, ends) of two tokenizers; returns each token's group number.

    All ranges are sorted by start. A group ends where a range starts at or behind the furthest
    end so far, so no range of one group overlaps a range of another.
    """
    starts, ends = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group[: len(a[0])], group[len(a[0]) :]


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens, as positions in ``a`` and in ``b``, whose byte ranges overlap."""
    first = np.searchsorted(b[1], a[0], "right")
    n = np.maximum(np.searchsorted(b[0], a[1], "left") - first, 0)
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)


def _lists(values: pa.Array, ends: np.ndarray, join: str) -> pa.Array:
    """Join texts up to each of ``ends``."""
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), join)


class Aligner:
    """Aligns a byte-level tokenizer (A) with a SentencePiece model (B) that adds a leading space."""

    def __init__(self, byte_level: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = a_tokens(self.a)
        self.b_bytes = b_tokens(self.b)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x], np.int64) for x in (self.a_bytes, self.b_bytes))
        self.known: dict[str, tuple | None] = {}

    def pieces(self, pieces: list[str]) -> list[tuple] | None:
        """Align pieces that follow each other with one space before each.

        Returns for each piece the number of its A tokens, B tokens and groups, its links (A id
        times 2**32 plus B id, for tokens that end together) as bytes, and its groups as text.
        The result is None where the tokens' bytes don't give the text.
        """
        text = " ".join(pieces)
        plain = b" " + text.encode()
        a_ids, b_ids = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != plain or b"".join(map(self.b_bytes.__getitem__, b_ids)) != plain:
            return None
        a_ids, b_ids = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a, b = (a_ends - self.a_sizes[a_ids], a_ends), (b_ends - self.b_sizes[b_ids], b_ends)
        a_group, b_group = coalesce(a, b)
        a_of, b_of = overlaps(a, b)
        linked = a_ends[a_of] == b_ends[b_of]
        a_of, b_of = a_of[linked], b_of[linked]
        links = (a_ids[a_of] << 32) | b_ids[b_of]

        n = int(a_group[-1]) + 1
        sides = [_lists(pa.array(ids).cast(pa.string()), np.searchsorted(g, np.arange(n), "right"), ",") for ids, g in ((a_ids, a_group), (b_ids, b_group))]
        groups = pc.binary_join_element_wise(*sides, "|")
        ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        a_to, b_to, link_to = (np.searchsorted(x, ends, "right") for x in (a_ends, b_ends, a_ends[a_of]))
        group_to = a_group[a_to - 1] + 1
        counts = (np.diff(x, prepend=0).tolist() for x in (a_to, b_to, group_to))
        cut = [links[i:j].tobytes() for i, j in zip([0, *link_to[:-1]], link_to)]
        return list(zip(*counts, cut, _lists(groups, group_to, ";").to_pylist()))

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces; those that can't stand alone are remembered as None."""
        loose = [p for p in pieces if not p or p != p.strip() or "▁" in p]
        self.known.update(dict.fromkeys(loose))
        new = [p for p in pieces if p not in self.known]
        for i in range(0, len(new), TOGETHER):
            part = new[i : i + TOGETHER]
            found = self.pieces(part)
            self.known.update(zip(part, found if found else ((self.pieces([p]) or [None])[0] for p in part)))

    def texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
        """Align whole texts; gives positions of texts and their columns, in up to two parts.

        Neither tokenizer has tokens that reach from a word across the space behind it. So the
        pieces between spaces are aligned on their own, each distinct one once. Texts with other
        white space beside a space are aligned as a whole.
        """
        words = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([w for w in distinct if w not in self.known])
        found = [self.known[w] for w in distinct]
        ends = words.offsets.to_numpy().astype(np.int64)
        loose = np.array([f is None for f in found], bool)[coded.indices.to_numpy()]
        whole = np.diff(np.concatenate([[0], np.cumsum(loose)])[ends]) > 0

        alone = np.flatnonzero(whole)
        if len(alone):
            rows = [(self.pieces([t]) or [None])[0] if t else None for t in (texts[i].as_py() for i in alone)]
            columns = list(zip(*(r or (0, 0, 0, b"", "") for r in rows)))
            links = pa.array([np.frombuffer(x, np.int64) for x in columns[3]], pa.list_(pa.int64()))
            yield alone, [*(pa.array(c, pa.int64()) for c in columns[:3]), links, pa.array(columns[4], pa.string())]

        plain = np.flatnonzero(~whole)
        if len(plain):
            used = np.repeat(~whole, np.diff(ends))
            which = coded.indices.to_numpy()[used]
            to = np.concatenate([[0], np.cumsum(np.diff(ends)[plain])])
            na, nb, ng, links, groups = zip(*(f or (0, 0, 0, b"", "") for f in found))
            sums = [np.diff(np.concatenate([[0], np.cumsum(np.array(n, np.int64)[which])])[to]) for n in (na, nb, ng)]
            taken = pa.array(links, pa.binary()).take(pa.array(which))
            link_ends = np.frombuffer(taken.buffers()[1], np.int32)[: len(which) + 1][to] // 8
            flat = pa.array(np.frombuffer(taken.buffers()[2], np.int64, link_ends[-1]))
            yield plain, [
                *(pa.array(s, pa.int64()) for s in sums), pa.ListArray.from_arrays(pa.array(link_ends, pa.int32()), flat),
                _lists(pa.array(groups, pa.string()).take(pa.array(which)), to[1:], ";"),
            ]


def a_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level tokenizer.

    Its tokens hold one character for each byte: printable characters of Latin-1 stand for
    themselves, the other bytes for the characters from 256 on, in order.
    """
    same = {c: ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
    rest = [b for b in range(256) if b not in same.values()]
    byte = same | {chr(256 + i): b for i, b in enumerate(rest)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return tokens


def b_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece of a SentencePiece model, with spaces as such."""
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


@lru_cache(maxsize=1)
def aligner(byte_level: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_level, piece_model)


def align_documents(docs: DataFrame, byte_level_file: str, piece_model_file: str) -> DataFrame:
    """Align two tokenizers on every whole text, with a space put before it.

    ``docs`` needs ``doc_id`` and ``text``; the files are read here and sent to the executors.
    Returns for each row ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``links`` (A id
    times 2**32 plus B id, for each two tokens that end at the same byte) and ``groups`` (text:
    ``a1,a2|b1;a3|b2``). Special tokens in a text are plain text. A text that is null, empty or
    changed by a tokenizer has no tokens. Rows that share an id each get their own row.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_model_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    names = ["doc_id", "n_a", "n_b", "n_groups", "links", "groups"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*files.value)
        for batch in slices(batches):
            for rows, columns in tool.texts(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), *columns], names)

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, links array<long>, groups string")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of token ids is linked in the whole corpus: ``link``, ``n`` and ``best``.

    ``best`` tells whether no other A id is linked more often with the pair's B id. Of two
    tokens that end together one ends with all of the other. So there are no more pairs than the
    two vocabularies have bytes, about half a million for the usual sizes, however large the
    corpus is.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = counts.withColumn("b", F.col("link").bitwiseAND(0xFFFFFFFF))
    return counts.join(counts.groupBy("b").agg(F.max("n").alias("most")), "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """For each ``key``, a unique column of ``aligned``: links that are ``best``, and the sum of all links' counts.

    ``counts`` is broadcast, as the vocabularies bound its size.
    """
    links = aligned.select(key, F.explode("links").alias("link")).join(F.broadcast(counts), "link")
    return links.groupBy(key).agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
