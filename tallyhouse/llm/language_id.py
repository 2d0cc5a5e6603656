"""Tell the language of a text with a bidirectional gated recurrent network over its bytes.

The network reads spans of bytes from both ends and gives each position a probability for every
language; a text's probabilities are the means over all its positions.  It is trained by
backpropagation through time on pieces of labelled texts, a bounded number for each language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import text_slices

# Bytes that are read in one go, and spans that are read side by side.
SPAN = 64
TOGETHER = 1024
# Numbers that each direction remembers.
UNITS = 8
# Texts a language that training learns from, and pieces of each.
TEXTS = 400
PIECES = 8
PARTS = 16
ROUNDS = 6
BATCH = 128
RATE = 0.02
# Stands in for the bytes that a short span lacks.
PAD = 256


@dataclass
class Network:
    """Weights of the network.

    For both directions and the gates that keep, reset and renew the memory: what a byte and what the memory adds to them.
    Then those of the output.
    """

    languages: list[str]
    bytes_in: np.ndarray
    memory_in: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.bytes_in, self.memory_in, self.out, self.bias]


def new_network(languages: list[str]) -> Network:
    """A network with small random weights, the same for the same languages."""
    draw = np.random.default_rng(1)
    shapes = (2, 3, PAD + 1, UNITS), (2, 3, UNITS, UNITS), (2, UNITS, len(languages))
    scales = 0.3, UNITS ** -0.5, 0.3
    return Network(languages, *((draw.standard_normal(s) * k).astype(np.float32) for s, k in zip(shapes, scales)),
                   np.zeros(len(languages), np.float32))


def read(spans: np.ndarray, bytes_in: np.ndarray, memory_in: np.ndarray, steps: list | None = None) -> np.ndarray:
    """What one direction remembers after each byte of ``spans`` (position, span); ``steps`` collects its gates."""
    memory = np.zeros((len(spans) + 1, spans.shape[1], UNITS), memory_in.dtype)
    added, passed = (np.empty((3, spans.shape[1], UNITS), memory_in.dtype) for _ in range(2))
    for t, now in enumerate(spans):
        np.take(bytes_in, now, axis=1, out=added, mode="clip")
        np.matmul(memory[t], memory_in, out=passed)
        gates = added[:2] + passed[:2]
        gates *= 0.5  # the logistic function by way of the faster tanh
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        keep, reset = gates
        fresh = reset * passed[2]
        fresh += added[2]
        np.tanh(fresh, out=fresh)
        after = np.subtract(memory[t], fresh, out=memory[t + 1])
        after *= keep
        after += fresh
        if steps is not None:
            steps.append((keep, reset, fresh, passed[2].copy()))
    return memory


def _label(network: Network, forth: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Probabilities (position, language, span), from what both directions remember at each position."""
    scores = network.out[0].T @ forth[1:].transpose(0, 2, 1)
    scores += network.out[1].T @ back[:0:-1].transpose(0, 2, 1)
    scores += network.bias[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def label_positions(network: Network, spans: np.ndarray) -> np.ndarray:
    """Probabilities of the languages (position, language, span)."""
    forth = read(spans, network.bytes_in[0], network.memory_in[0])
    return _label(network, forth, read(spans[::-1], network.bytes_in[1], network.memory_in[1]))


def gradients(network: Network, spans: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean surprise at the wanted languages over all positions that hold a byte."""
    steps = [], []
    memories = [read(s, network.bytes_in[i], network.memory_in[i], steps[i]) for i, s in enumerate((spans, spans[::-1]))]
    error = _label(network, *memories).transpose(0, 2, 1)
    error[:, np.arange(len(wanted)), wanted] -= 1
    error *= (spans != PAD)[:, :, None] / max((spans != PAD).sum(), 1)
    change = [np.zeros_like(w) for w in network.weights()]
    change[3][:] = error.sum(axis=(0, 1))
    for i, (memory, seen) in enumerate(zip(memories, (spans, spans[::-1]))):
        here = error if i == 0 else error[::-1]
        change[2][i] = np.tensordot(memory[1:], here, ((0, 1), (0, 1)))
        arriving = here @ network.out[i].T
        later = np.zeros_like(memory[0])
        at_gates = np.empty((3, *seen.shape, UNITS), memory.dtype)
        for t in range(len(seen) - 1, -1, -1):
            keep, reset, fresh, passed = steps[i][t]
            total = arriving[t] + later
            at_fresh = total * (1 - keep) * (1 - fresh ** 2)
            at_gates[:, t] = total * (memory[t] - fresh) * keep * (1 - keep), at_fresh * passed * reset * (1 - reset), at_fresh
            through = np.stack([at_gates[0, t], at_gates[1, t], at_fresh * reset])
            change[1][i] += memory[t].T @ through
            later = total * keep + (through @ network.memory_in[i].transpose(0, 2, 1)).sum(axis=0)
        order = np.argsort(seen, axis=None, kind="stable")
        used, first = np.unique(seen.ravel()[order], return_index=True)
        change[0][i][:, used] = np.add.reduceat(at_gates.reshape(3, -1, UNITS)[:, order], first, axis=1)
    return change


def cut_spans(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the spans of some texts start, and the text of each."""
    counts = -(-np.diff(offsets) // SPAN)
    owner = np.repeat(np.arange(len(counts)), counts)
    return offsets[owner] + SPAN * (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]), owner


def span_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes (position, span) from each start on, with ``PAD`` after the end of the text."""
    places = start + np.arange(SPAN)[:, None]
    return np.where(places < end, data[np.minimum(places, len(data) - 1)], PAD)


def train(languages: np.ndarray, spans: np.ndarray) -> Network:
    """Fit a network to ``spans`` (position, span) with the given languages; the same input gives the same network."""
    names, wanted = np.unique(languages, return_inverse=True)
    network = new_network(names.tolist())
    mean, square = ([np.zeros_like(w) for w in network.weights()] for _ in range(2))
    draw, step = np.random.default_rng(2), 0
    updates = ROUNDS * -(-len(wanted) // BATCH)
    for _ in range(ROUNDS):
        order = draw.permutation(len(wanted))
        for low in range(0, len(order), BATCH):
            part = order[low:low + BATCH]
            step += 1
            rate = RATE * (1 - step / (updates + 1))
            for w, g, m, s in zip(network.weights(), gradients(network, spans[:, part], wanted[part]), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    if table.num_rows:
        parts = [text.as_py().encode() for text in table["piece"]]
        offsets = np.cumsum([0, *map(len, parts)])
        spans = span_bytes(np.frombuffer(b"".join(parts), np.uint8), offsets[:-1], offsets[1:])
        yield pa.record_batch([pa.array([pickle.dumps(train(np.array(table["lang"].to_pylist()), spans))])], ["network"])


def learn(docs: DataFrame) -> Network | None:
    """A network trained on ``docs`` (``text`` and ``lang``); None if no row has both a lang and a letter.

    It learns from ``TEXTS`` texts a language, chosen by a hash of the text, and ``PIECES`` pieces of each.  One task trains
    it: its input is bounded by the number of languages.
    """
    drawn = docs.where(F.col("lang").isNotNull() & has_letters(F.col("text"))).withColumn("draw", F.xxhash64("text"))
    starts = [F.lit(1), *(1 + F.pmod(F.xxhash64("draw", F.lit(i)), F.length("text")) for i in range(1, PIECES))]
    labelled = drawn.select("lang", "draw", F.array(*(F.substr("text", start, F.lit(SPAN)) for start in starts)).alias("pieces"))
    # First apart in parts of each language, so that no task gets the candidates of all others.
    for group in (("lang", F.pmod("draw", F.lit(PARTS))), ("lang",)):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        labelled = labelled.withColumn("turn", turn).where(F.col("turn") <= TEXTS)
    chosen = labelled.select("lang", F.explode("pieces").alias("piece"))
    found = chosen.repartition(1).sortWithinPartitions("lang", "piece").mapInArrow(_train, "network binary").first()
    return pickle.loads(found.network) if found else None


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch, data, offsets in text_slices(batches, "text"):
            start, owner = cut_spans(offsets)
            sums = np.zeros((batch.num_rows, len(network.languages)))
            for low in range(0, len(start), TOGETHER):
                here = owner[low:low + TOGETHER]
                spans = span_bytes(data, start[low:low + TOGETHER], offsets[here + 1])
                np.add.at(sums, here, (label_positions(network, spans) * (spans != PAD)[:, None]).sum(axis=0).T)
            chances = sums / np.maximum(np.diff(offsets), 1)[:, None]
            best = chances.argmax(axis=1)
            empty = np.diff(offsets) == 0
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.array(network.languages, object)[best], pa.string(), mask=empty),
                pa.array(np.minimum(chances[np.arange(len(best)), best], 1.0))], ["doc_id", "lang_pred", "score"])
    return run


def predict(docs: DataFrame, network: Network | None) -> DataFrame:
    """The most likely language of each text: ``doc_id``, ``lang_pred`` and ``score``, its mean probability.

    ``docs`` needs ``doc_id`` and ``text``; nothing else is read.  A text that is NULL or has no letters is ``und``, with
    score 0, and so is every text if there is no network.
    """
    texts = docs.select("doc_id", F.when(has_letters(F.col("text")), F.col("text")).alias("text"))
    if network is None:
        return texts.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = texts.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(network)),
                             "doc_id long, lang_pred string, score double")
    return found.select("doc_id", F.coalesce("lang_pred", F.lit("und")).alias("lang_pred"), "score")
