"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of a text byte by byte in both directions and labels every position with
probabilities of the known languages. A document's probabilities are the mean over all its positions.
It is trained here, by backpropagation through time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.arrow_text import buffer_of, with_text_columns

UNKNOWN = "und"
UNITS = 8
WINDOW = 64
#: Labelled documents per language that training uses at most, and characters taken from each.
SAMPLE_DOCS, SAMPLE_CHARS = 600, 512
STEPS, BATCH, RATE = 400, 256, 0.02
#: Windows computed together.
BLOCK = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.minimum(x, 60, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _tanh(x: np.ndarray) -> np.ndarray:
    x *= 2
    x = _sigmoid(x)
    x *= 2
    x -= 1
    return x


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in windows of ``WINDOW`` bytes: start, length and text of each window."""
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[text] + place * WINDOW
    return starts, np.minimum(WINDOW, offsets[text + 1] - starts), text


class ByteNetwork:
    """Two gated recurrent layers, one per direction, and a softmax over both at every position."""

    def __init__(self, languages: list[str], seed: int = 5):
        dice = np.random.default_rng(seed)
        h, n = UNITS, len(languages)
        draw = lambda *shape, scale: (dice.standard_normal(shape) * scale).astype(np.float32)
        self.languages = languages
        # Per direction: byte inputs to update gate, reset gate and candidate; state inputs to gates and candidate.
        self.weights = {
            name: value
            for d in ("f", "b")
            for name, value in ((d + "x", draw(257, 3 * h, scale=0.3)), (d + "g", draw(h, 2 * h, scale=0.3)), (d + "c", draw(h, h, scale=0.3)))
        } | {"out": draw(2 * h, n, scale=0.3), "bias": np.zeros(n, np.float32)}

    def _read(self, d: str, symbols: np.ndarray, inside: np.ndarray, keep: list | None = None) -> list[np.ndarray]:
        """States of one direction at every time step, units first; outside the text the state is zero."""
        x, g, c = (np.ascontiguousarray(self.weights[d + k].T) for k in "xgc")
        h = UNITS
        state = np.zeros((h, symbols.shape[1]), np.float32)
        states: list[np.ndarray] = [state] * len(symbols)
        for t in range(len(symbols)) if d == "f" else range(len(symbols) - 1, -1, -1):
            inputs = np.take(x, symbols[t], axis=1)
            gates = g @ state
            gates += inputs[: 2 * h]
            gates = _sigmoid(gates)
            update, reset = gates[:h], gates[h:]
            candidate = c @ (reset * state)
            candidate += inputs[2 * h :]
            candidate = _tanh(candidate)
            new = candidate - state
            new *= update
            new += state
            if not inside[t].all():
                new *= inside[t]
            if keep is not None:
                keep.append((t, state, update, reset, candidate))
            states[t] = state = new
        return states

    def _probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        out = self.weights["out"].T
        logits = out[:, :UNITS] @ forward
        logits += out[:, UNITS:] @ backward
        logits += self.weights["bias"][:, None]
        logits -= logits.max(0)
        np.exp(logits, out=logits)
        logits /= logits.sum(0)
        return logits

    def train(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 11) -> None:
        """Backpropagation through time on random windows, every language equally often, with Adam steps."""
        dice = np.random.default_rng(seed)
        starts, lengths, text = cut_windows(data, offsets)
        of_language = [np.flatnonzero(labels[text] == k) for k in range(len(self.languages))]
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for step in range(1, STEPS + 1):
            chosen = np.concatenate([dice.choice(w, BATCH // len(of_language) + 1) for w in of_language])
            symbols, inside = self._inputs(data, starts[chosen], lengths[chosen])
            slopes = self._slopes(symbols, inside, labels[text[chosen]])
            rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
            for k, slope in slopes.items():
                first, second = moments[k]
                np.clip(slope, -1, 1, out=slope)
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                self.weights[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)

    @staticmethod
    def _inputs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and text mask, time first. Symbol 256 stands for places after a text's end."""
        at = np.arange(WINDOW)[:, None]
        inside = at < lengths
        return np.where(inside, data[np.minimum(starts + at, len(data) - 1)], 256).astype(np.int64), inside

    def _slopes(self, symbols: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        h, rows = UNITS, np.arange(len(labels))
        kept: dict[str, list] = {"f": [], "b": []}
        states = {d: self._read(d, symbols, inside, kept[d]) for d in "fb"}
        slopes = {k: np.zeros_like(w) for k, w in self.weights.items()}
        from_above: dict[str, list] = {"f": [], "b": []}
        scale = np.float32(1 / max(1, inside.sum()))
        for t in range(len(symbols)):
            wrong = self._probabilities(states["f"][t], states["b"][t])
            wrong[labels, rows] -= 1
            wrong *= inside[t] * scale
            slopes["out"][:h] += states["f"][t] @ wrong.T
            slopes["out"][h:] += states["b"][t] @ wrong.T
            slopes["bias"] += wrong.sum(1)
            from_above["f"].append(self.weights["out"][:h] @ wrong)
            from_above["b"].append(self.weights["out"][h:] @ wrong)
        for d in "fb":
            g, c = self.weights[d + "g"], self.weights[d + "c"]
            carried = np.zeros((h, len(labels)), np.float32)
            to_inputs = np.zeros((len(symbols), len(labels), 3 * h), np.float32)
            for t, state, update, reset, candidate in reversed(kept[d]):
                total = (carried + from_above[d][t]) * inside[t]
                to_candidate = total * update * (1 - candidate * candidate)
                to_reset_state = c @ to_candidate
                to_gates = np.concatenate([total * (candidate - state) * update * (1 - update), to_reset_state * state * reset * (1 - reset)])
                to_inputs[t, :, : 2 * h], to_inputs[t, :, 2 * h :] = to_gates.T, to_candidate.T
                slopes[d + "g"] += state @ to_gates.T
                slopes[d + "c"] += (reset * state) @ to_candidate.T
                carried = total * (1 - update) + to_reset_state * reset + g @ to_gates
            order = np.argsort(symbols, axis=None, kind="stable")
            met, first = np.unique(symbols.ravel()[order], return_index=True)
            slopes[d + "x"][met] = np.add.reduceat(to_inputs.reshape(-1, 3 * h)[order], first)
        return slopes

    def read(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities over all positions of each text; zero for empty texts."""
        starts, lengths, text = cut_windows(data, offsets)
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        for k in range(0, len(starts), BLOCK):
            symbols, inside = self._inputs(data, starts[k : k + BLOCK], lengths[k : k + BLOCK])
            forward, backward = self._read("f", symbols, inside), self._read("b", symbols, inside)
            pooled = sum(self._probabilities(f, b) * i for f, b, i in zip(forward, backward, inside, strict=True))
            np.add.at(sums, text[k : k + BLOCK], pooled.T)
        return sums / np.maximum(np.diff(offsets), 1)[:, None]


def is_held_out(id_column: str = "doc_id") -> Column:
    """Documents that no model may learn from: a third of all, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def train_network(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> ByteNetwork | None:
    """A network for all languages among the labelled documents that are not held out; None without any.

    At most ``SAMPLE_DOCS`` documents of each language are used, chosen by a hash, with ``SAMPLE_CHARS``
    characters from a place in the text that the hash chooses as well.
    """
    text, chance = F.col(text_column), F.xxhash64(F.col(id_column), F.lit("language"))
    labelled = docs.where(~is_held_out(id_column) & F.col(language_column).isNotNull() & text.rlike(r"\p{L}"))
    place = F.pmod(chance, F.greatest(F.lit(1), F.length(text) - SAMPLE_CHARS)) + 1
    excerpts = labelled.select(F.col(language_column).alias("language"), chance.alias("chance"), text.substr(place.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
    ranked = excerpts.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy("chance")))
    rows = ranked.where(F.col("rank") <= SAMPLE_DOCS).select("language", "text").orderBy("language", "rank").collect()
    rows = [r for r in rows if r["text"]]
    if not rows:
        return None
    languages = sorted({r["language"] for r in rows})
    network = ByteNetwork(languages)
    data, offsets = buffer_of(pa.array([r["text"] for r in rows]))
    if len(languages) > 1:
        network.train(data, offsets, np.array([languages.index(r["language"]) for r in rows]))
    return network


def identify_language(docs: DataFrame, network: ByteNetwork | None, text_column: str = "text", drop_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the winning language.

    Texts that are null or have no letter are ``und`` with score 0, and so are all without a network.
    """

    def prepare():
        def run(texts: pa.Array) -> list:
            lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            if network is None:
                return [pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts))]
            shares = network.read(*buffer_of(texts))
            best = shares.argmax(1)
            names = [network.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)]
            return [pa.array(names, pa.string()), np.where(lettered, np.clip(shares.max(1), 0, 1), 0.0)]

        return run

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return with_text_columns(docs, fields, prepare, text_column, drop_text)
