"""Token ids as flat binary files that can be memory-mapped.

The documents, in the order of their ids, are cut into parts.  A part has three files:
``tokens`` (unsigned 16-bit ids, or 32-bit ones if the vocabulary needs them), ``docs`` (64-bit
document ids) and ``offsets`` (64-bit positions of the documents' first tokens among those of
all parts, and the end).  All numbers are little-endian.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import keep
from tallyhouse.llm.words import BLANKS, WordBatch, slices

NO_ID = np.iinfo(np.int64).min
# Pieces of text whose ids a worker remembers.
REMEMBERED = 1_000_000
# Pieces that are encoded as one text.
CHAIN = 1024
# The blanks that part words, as bytes.
SPLITS = tuple(bytes([ord(c)]) for c in BLANKS)
# White space outside ASCII, which the tokenizer joins with the blanks beside it.
WIDE_BLANKS = re.compile("[" + "".join(map(chr, [
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]")
PART = "part int, path string, documents long, tokens long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there; local files are memory-mapped."""
    if re.match("file:|/", uri):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(uri)


def id_type(tokenizer_path: str, end_id: int) -> str:
    size = max(_tokenizer(tokenizer_path).get_vocab_size(with_added_tokens=True), end_id + 1)
    return "<u2" if size <= 1 << 16 else "<u4"


@lru_cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # a text that spells an end mark doesn't become one
    return tokenizer


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces.

    A piece is a run of blanks with the word after it.  A byte-level tokenizer never joins a
    word with the blanks that follow, so a text's ids are those of its pieces in a row.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer, self.end_id, self.known = _tokenizer(path), end_id, {}
        # A byte-level vocabulary writes each byte of a token as one character.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def pieces(self, keys: list[bytes]) -> list[np.ndarray]:
        new = [k for k in keys if k not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, keys
        # Blanks at both sides of a seam would be joined, and so would words: only a word before a blank makes a seam.
        chained = [k[:1] in SPLITS and k[-1:] not in SPLITS and (k.isascii() or not WIDE_BLANKS.search(k.decode()))
                   for k in new]
        rows = [i for i, c in enumerate(chained) if c]
        for low in range(0, len(rows), CHAIN):
            self.chain([new[i] for i in rows[low:low + CHAIN]])
        self.single([k for k, c in zip(new, chained) if not c])
        return [self.known[k] for k in keys]

    def single(self, keys: list[bytes]) -> None:
        """Encode each piece by itself."""
        encoded = self.tokenizer.encode_batch_fast([k.decode() for k in keys], add_special_tokens=False)
        self.known.update(zip(keys, (np.array(e.ids, np.uint32) for e in encoded)))

    def chain(self, keys: list[bytes]) -> None:
        """Encode pieces as one text, which costs less, and part the ids where the pieces end."""
        ids = np.array(self.tokenizer.encode_batch_fast([b"".join(keys).decode()], add_special_tokens=False)[0].ids, np.uint32)
        reached, ends = np.cumsum(self.widths[ids]), np.cumsum([len(k) for k in keys])
        cuts = np.searchsorted(reached, ends)
        if len(ids) == 0 or reached[-1] != ends[-1] or (reached[cuts] != ends).any():
            self.single(keys)  # this tokenizer changes texts, or joins pieces
            return
        cuts = (cuts + 1).tolist()
        self.known.update((k, ids[a:b]) for k, a, b in zip(keys, [0, *cuts], cuts))

    def encode(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and how many each text has."""
        # A text is cut after each word, and at its end; the cut at a text's end stands for the end id, too.
        texts = len(words.offsets) - 1
        owner = np.concatenate([words.owner(), np.arange(texts)])
        cuts = np.concatenate([words.ends, words.offsets[1:]])
        order = np.argsort(owner, kind="stable")
        ends, owner = cuts[order], owner[order]
        starts = np.concatenate([words.offsets[:1], ends[:-1]])
        hashes = words.hash_spans(starts, ends)
        last = np.append(owner[1:] != owner[:-1], True)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        data = words.data.tobytes()
        ids = self.pieces([data[starts[i]:ends[i]] for i in first])
        lengths = np.array([len(x) for x in ids])
        pool, begins = np.concatenate([*ids, np.zeros(1, np.uint32)]), np.cumsum(lengths) - lengths
        taken = lengths[which]
        room = taken + last
        at = np.cumsum(room) - room
        out = np.full(int(room.sum()), self.end_id, np.uint32)
        filled = np.ones(len(out), bool)
        filled[(at + taken)[last]] = False
        out[filled] = pool[np.repeat(begins[which] - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())]
        return out, np.bincount(owner, room, texts).astype(np.int64)

    def whole(self, text: str) -> np.ndarray:
        return np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, self.end_id], np.uint32)


@lru_cache
def _encoder(path: str, end_id: int) -> Encoder:
    return Encoder(path, end_id)


def encode_batches(batches: Iterator[pa.RecordBatch], path: str, end_id: int):
    """Ids and lengths of the texts of each slice, with the slice."""
    encoder = _encoder(path, end_id)
    for batch, words in slices(batches, "text", lower=False):
        ids, lengths = encoder.encode(words)
        wide = [i for i, text in enumerate(batch.column("text").to_pylist())
                if text and not text.isascii() and WIDE_BLANKS.search(text)]
        if wide:
            parts = np.split(ids, np.cumsum(lengths)[:-1])
            for i in wide:
                parts[i] = encoder.whole(batch.column("text")[i].as_py())
            ids, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        yield batch, ids, lengths


def _write(folder: str, path: str, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        part = TaskContext.get().partitionId()
        # Each attempt has a folder of its own; the table of parts names the one that counts.
        own = f"{part:06d}-{uuid.uuid4().hex[:8]}"
        store.create_dir(f"{root}/{own}", recursive=True)
        documents = tokens = 0
        with (store.open_output_stream(f"{root}/{own}/tokens") as out,
              store.open_output_stream(f"{root}/{own}/docs") as ids_out,
              store.open_output_stream(f"{root}/{own}/lengths") as lengths_out):
            for batch, ids, lengths in encode_batches(batches, path, end_id):
                out.write(ids.astype(kind).tobytes())
                ids_out.write(batch.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                lengths_out.write(lengths.astype("<i8").tobytes())
                documents, tokens = documents + len(lengths), tokens + len(ids)
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([f"{folder}/{own}"]),
                               pa.array([documents]), pa.array([tokens])], ["part", "path", "documents", "tokens"])
    return run


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            store, root = open_folder(path)
            with store.open_input_file(f"{root}/lengths") as lengths:
                lengths = np.frombuffer(lengths.read_buffer(), "<i8")
            with store.open_output_stream(f"{root}/offsets") as out:
                out.write((start + np.concatenate([[0], np.cumsum(lengths)])).astype("<i8").tobytes())
        yield batch


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files under ``folder``, which all machines must share.

    Documents stand in ascending order of doc_id, NULL first; each ends with ``end_id``.  A NULL text
    is an empty one.  Returns the table of parts, ``part, path, documents, tokens, start``: a part's
    start is the sum of the tokens of those before it.
    """
    kind = id_type(tokenizer_path, end_id)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = keep(ordered.mapInArrow(_write(folder, tokenizer_path, end_id, kind), PART), "parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    placed = parts.select("*", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keep(placed.repartition(spread, "part").mapInArrow(_place, PART + ", start long"), "parts")


def _read(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, root = open_folder(path)
            with (store.open_input_file(f"{root}/tokens") as tokens, store.open_input_file(f"{root}/docs") as docs,
                  store.open_input_file(f"{root}/offsets") as offsets):
                docs, offsets = np.frombuffer(docs.read_buffer(), "<i8"), np.frombuffer(offsets.read_buffer(), "<i8")
                width, at = np.dtype(kind).itemsize, 0
                while at < len(docs):
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (1 << 20), "right")) - 1)
                    cuts = offsets[at:to + 1] - offsets[at]
                    ids = np.frombuffer(tokens.read_at(int(cuts[-1]) * width, int(offsets[at] - offsets[0]) * width), kind)
                    bounds = pa.py_buffer((cuts * 4).astype(np.int32).tobytes())
                    yield pa.record_batch(
                        [pa.array(docs[at:to], mask=docs[at:to] == NO_ID), pa.array(offsets[at:to]), pa.array(np.diff(cuts)),
                         pa.Array.from_buffers(pa.binary(), to - at, [None, bounds, pa.py_buffer(ids.astype("<u4").tobytes())])],
                        ["doc_id", "start", "n_tokens", "ids"])
                    at = to
    return run


def read_token_files(parts: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the document's ids as unsigned 32-bit numbers.
    """
    spread = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(spread, "part").mapInArrow(
        _read(id_type(tokenizer_path, end_id)), "doc_id long, start long, n_tokens long, ids binary")
