"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word from both ends and labels every byte position with
language probabilities; a document's probabilities are the mean over all
its positions.  Because a word's labels depend on its bytes alone, each distinct
word of a slice of texts is read once, however often it occurs.

Training is backpropagation through time in NumPy, on a bounded sample of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import words as W

#: ASCII letters and every non-ASCII character.
LETTERS = W.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Longer words are read in parts of so many bytes.
PART_BYTES = 24
UNDETERMINED = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Reader:
    """One direction: gates z (keep), r (reset) and the candidate state share ``inputs`` and ``gates``."""

    inputs: np.ndarray  # 256 x 3H, one row per byte
    gates: np.ndarray  # H x 2H
    candidate: np.ndarray  # H x H

    @classmethod
    def fresh(cls, hidden: int, rng: np.random.Generator) -> Reader:
        shapes = (256, 3 * hidden), (hidden, 2 * hidden), (hidden, hidden)
        return cls(*((rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32) for shape in shapes))

    def forward(self, text: np.ndarray, live: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step, ``(steps, words, H)``; a word that is over keeps its state."""
        size = len(self.candidate)
        h = np.zeros((text.shape[1], size), dtype=np.float32)
        out = np.empty((*text.shape, size), dtype=np.float32)
        for t in range(len(text)):
            x = self.inputs[text[t]]
            zr = sigmoid(x[:, : 2 * size] + h @ self.gates)
            z, r = zr[:, :size], zr[:, size:]
            n = np.tanh(x[:, 2 * size :] + (r * h) @ self.candidate)
            new = np.where(live[t][:, None], n + z * (h - n), h)
            if keep is not None:
                keep.append((h, z, r, n))
            out[t] = h = new
        return out

    def backward(self, text: np.ndarray, live: np.ndarray, kept: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of the three weight tables, given those of the states."""
        every_byte = np.arange(256)[:, None]
        d_inputs, d_gates, d_candidate = (np.zeros_like(w) for w in (self.inputs, self.gates, self.candidate))
        d_h = np.zeros_like(d_out[0])
        for t in range(len(text) - 1, -1, -1):
            h, z, r, n = kept[t]
            d_h = d_h + d_out[t]
            d_new = d_h * live[t][:, None]
            d_n = d_new * (1 - z) * (1 - n * n)
            d_rh = d_n @ self.candidate.T
            d_zr = np.hstack([d_new * (h - n) * z * (1 - z), d_rh * h * r * (1 - r)])
            d_candidate += (r * h).T @ d_n
            d_gates += h.T @ d_zr
            d_inputs += (text[t] == every_byte).astype(np.float32) @ np.hstack([d_zr, d_n])
            d_h = d_h * ~live[t][:, None] + d_new * z + d_rh * r + d_zr @ self.gates.T
        return [d_inputs, d_gates, d_candidate]


@dataclass
class Network:
    """Both directions and the output layer over their states at each position."""

    languages: list[str]
    ahead: Reader
    back: Reader
    output: np.ndarray  # 2H x languages
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [*vars(self.ahead).values(), *vars(self.back).values(), self.output, self.bias]

    def positions(self, text: np.ndarray, size: np.ndarray, kept: tuple[list, list] | None = None):
        """Language probabilities at every position, the states, and which positions are text.

        ``text`` is ``(steps, words)``; the backward reader gets each word reversed.
        """
        step = np.arange(len(text))[:, None]
        live = step < size
        turned = np.where(live, size - 1 - step, step)
        ahead, back = kept or (None, None)
        states = self.ahead.forward(text, live, ahead)
        reverse = self.back.forward(np.take_along_axis(text, turned, 0), live, back)
        states = np.concatenate([states, np.take_along_axis(reverse, turned[:, :, None], 0)], axis=2)
        scores = states @ self.output + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states, live, turned

    def gradients(self, text: np.ndarray, size: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions."""
        kept: tuple[list, list] = ([], [])
        got, states, live, turned = self.positions(text, size, kept)
        got[:, np.arange(len(label)), label] -= 1
        got *= (live / live.sum())[:, :, None].astype(np.float32)
        d_states = got @ self.output.T
        half = d_states.shape[2] // 2
        d_back = np.take_along_axis(d_states[:, :, half:], turned[:, :, None], 0)
        return [
            *self.ahead.backward(text, live, kept[0], d_states[:, :, :half]),
            *self.back.backward(np.take_along_axis(text, turned, 0), live, kept[1], d_back),
            np.einsum("twh,twl->hl", states, got),
            got.sum(axis=(0, 1)),
        ]

    def read(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, together: int = 4096) -> np.ndarray:
        """Sums over positions of the language probabilities of each span of ``data``."""
        out = np.zeros((len(starts), len(self.languages)), dtype=np.float32)
        order = np.argsort(sizes, kind="stable")
        for low in range(0, len(order), together):
            part = order[low : low + together]
            got, _, live, _ = self.positions(spans(data, starts[part], sizes[part]), sizes[part])
            out[part] = np.einsum("twl,tw->wl", got, live.astype(np.float32))
        return out


def spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of each span, one column per span."""
    return data[np.minimum(starts + np.arange(sizes.max(initial=0))[:, None], len(data) - 1)]


def word_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes; start, size and text of every part of at most ``PART_BYTES`` of every word."""
    found = W.split_words(texts, LETTERS, lower=True)
    data = found.data.copy()
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)  # À to Þ in UTF-8
    data[1:][capital] += 0x20
    sizes = found.ends - found.starts
    parts = -(-sizes // PART_BYTES)
    word = np.repeat(np.arange(len(sizes)), parts)
    skip = (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)) * PART_BYTES
    return data, found.starts[word] + skip, np.minimum(sizes[word] - skip, PART_BYTES), W.text_of(word, found.first)


def train(
    sample: pd.DataFrame, hidden: int = 16, steps: int = 300, together: int = 512, rate: float = 0.01, seed: int = 0
) -> Network:
    """Fit the network to ``sample`` (text, lang) with Adam; every language weighs the same."""
    sample = sample[sample["text"].notna() & sample["lang"].notna()]
    languages = sorted(sample["lang"].unique())
    rng = np.random.default_rng(seed)
    draw = (rng.standard_normal((2 * hidden, len(languages))) / np.sqrt(2 * hidden)).astype(np.float32)
    net = Network(languages, Reader.fresh(hidden, rng), Reader.fresh(hidden, rng), draw, np.zeros(len(languages), np.float32))
    data, starts, sizes, text = word_parts(pa.array(sample["text"], pa.large_string()))
    label = np.searchsorted(languages, sample["lang"].to_numpy(dtype=str))[text]
    by_language = [np.flatnonzero(label == k) for k in range(len(languages))]
    by_language = [own for own in by_language if len(own)]
    if len(by_language) < 2:
        return net
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    for step in range(1, steps + 1):
        batch = np.concatenate([rng.choice(own, max(1, together // len(by_language))) for own in by_language])
        grads = net.gradients(spans(data, starts[batch], sizes[batch]), sizes[batch], label[batch])
        now = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for weight, grad, (mean, square) in zip(net.weights(), grads, moments, strict=True):
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad * grad - square)
            weight -= (now * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return net


def predict_slice(net: Network, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its mean probability over all positions."""
    data, starts, sizes, text = word_parts(texts)
    _, once, back = np.unique(W.hash_spans(data, starts, starts + sizes), return_index=True, return_inverse=True)
    per_word = net.read(data, starts[once], sizes[once])
    total = np.column_stack([np.bincount(text, per_word[back, k], minlength=len(texts)) for k in range(len(net.languages))])
    positions = np.bincount(text, sizes, minlength=len(texts))
    best = total.argmax(axis=1)
    score = np.clip(total[np.arange(len(texts)), best] / np.maximum(positions, 1), 0.0, 1.0)
    names = [net.languages[k] for k in best]
    ascii_letters = np.bincount(text, (data[starts] < 0x80) if len(starts) else None, minlength=len(texts))
    for row in np.flatnonzero(ascii_letters == 0):  # non-ASCII characters need not be letters
        if not any(map(str.isalpha, texts[row].as_py() or "")):
            names[row], score[row] = UNDETERMINED, 0.0
    return names, score


def sample_each(known: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` distinct texts of every language of ``known`` (text, lang), those with the smallest hashes.

    An estimate of the distinct texts of each language tells which hashes can be
    among them, so that only about twice as many texts are shuffled.
    """
    known = known.withColumn("_hash", F.xxhash64("text"))
    share = known.groupBy("lang").agg((2.0 * rows / F.approx_count_distinct("_hash")).alias("_share"))
    near = known.join(F.broadcast(share), "lang").where(F.col("_hash") / 2.0**64 + 0.5 <= F.col("_share"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("_hash", "text"))
    return near.select("text", "lang", "_hash").distinct().withColumn("_place", place).where(F.col("_place") <= rows).orderBy("lang", "_place").select("text", "lang")


def identify(
    docs: DataFrame, learn_from: Column, text: str = "text", lang: str = "lang", rows_per_language: int = 1000, steps: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    The network learns from at most ``rows_per_language`` distinct texts of each
    language, however rare it is, chosen by a hash among the rows that satisfy
    ``learn_from`` and have a text and a language.  This sample must fit in the
    driver's memory.  All rows are then predicted from their whole texts alone.  A text that is NULL or has no
    letter gets ``und`` with score 0, and so does every row if nothing can be
    learned.  Repeated rows get equal results.  Columns of ``docs`` named like the
    two new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    known = docs.where(learn_from).select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    net = train(sample_each(known, rows_per_language).toPandas(), steps=steps)
    column = docs.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.slices(batch.column(column)):
                part = batch.slice(low, high - low)
                if net.languages:
                    names, score = predict_slice(net, part.column(column))
                else:
                    names, score = [UNDETERMINED] * len(part), np.zeros(len(part))
                rest = [c for k, c in enumerate(part.columns) if k != column]
                names_rest = [n for n in part.schema.names if n != text]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(names), pa.array(score)], names=[*names_rest, "lang_pred", "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != text]
    return docs.mapInArrow(predict, ", ".join([*fields, "lang_pred string, score double"]))
