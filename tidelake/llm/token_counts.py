"""Count a text's tokens with a finite-state transducer compiled from a sentencepiece BPE model.

The BPE tokens of a text's beginning fix all later ones only through a short memory: which token ends at
each of the last few positions. That memory is the transducer's state. Reading one more character leads
to one next state and changes the token count by a fixed number, which the transition carries. States
and transitions are compiled when first met and then only looked up.

No piece joins a word to the blank after it, or crosses a line end, so the state returns to the start
there. A chunk of text therefore acts on any incoming state in a way that three values describe (what it
feeds the incoming state before its first return, what it counts after that, and what is left open), and
such actions compose: chunks are read apart from each other and joined by a running composition.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidelake.llm.arrow_text import buffer_of, with_text_columns

BLANK = "▁"
#: A word with the blanks before it, blanks alone, or a line end.
UNIT = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")
#: Words, and states, remembered per worker; the frequent ones come early.
REMEMBERED = 500_000
CHUNK = 1 << 16


class Action(NamedTuple):
    """What a chunk does: text for the incoming state, tokens counted after it, text left open.

    ``closed`` is None in a chunk without any return to the start; then all of it is ``head``.
    """

    head: str
    closed: int | None
    tail: str


class Transducer:
    """A deterministic transducer over characters whose transitions carry changes of the token count."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.model.get_piece_size()
        special = lambda i: self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i)
        self.pieces = {self.model.id_to_piece(i) for i in range(size) if not special(i)}
        self.longest = max(map(len, self.pieces), default=1)
        self.beginnings = {p[:k] for p in self.pieces for k in range(1, len(p) + 1)}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, int] = {}
        self.forget_states()

    def forget_states(self) -> None:
        # A state: the characters that a later piece may still begin in, and for each position among them
        # the token ending there with its count relative to the newest position.
        self.states: dict[tuple, int] = {}
        self.content: list[tuple] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self._state(("", ((None, 0),)))

    def _state(self, content: tuple) -> int:
        if content not in self.states:
            self.states[content] = len(self.content)
            self.content.append(content)
            self.moves.append({})
        return self.states[content]

    def _follows(self, left: str | None, right: str) -> bool:
        """Whether the model leaves these two tokens as they are when they stand side by side."""
        if left is None:
            return True
        if (left, right) not in self.pairs:
            alone = self.model.encode("\n" + left + right, out_type=str)[2:]
            self.pairs[left, right] = alone == [left, right]
        return self.pairs[left, right]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition for a character: next state, change of the count."""
        text, ends = self.content[state]
        text += char
        for k in range(len(text)):
            token = text[k:]
            left, count = ends[k]
            if token in self.pieces and self._follows(left, token):
                change, last = count + 1, token
                break
        else:
            change, last = ends[-1][1] + len(char.encode()), None
        ends = (*((t, c - change) for t, c in ends), (last, 0))
        start = next((k for k in range(max(0, len(text) - self.longest + 1), len(text)) if text[k:] in self.beginnings), len(text))
        move = self._state((text[start:], ends[start:])), change
        self.moves[state][char] = move
        return move

    def run(self, word: str) -> int:
        """Tokens of one word, read from the start state."""
        state = count = 0
        for char in word:
            move = self.moves[state].get(char) or self._compile(state, char)
            state = move[0]
            count += move[1]
        return count

    def count(self, units: list[str]) -> int:
        known = self.words
        total = 0
        for unit in units:
            n = known.get(unit)
            if n is None:
                n = self.run(unit)
                if len(known) < REMEMBERED:
                    known[unit] = n
            total += n
        if len(self.content) > REMEMBERED:
            self.forget_states()
        if len(self.pairs) > REMEMBERED:
            self.pairs = {}
        return total

    def action(self, chunk: str) -> Action:
        units = UNIT.findall(chunk)
        if len(units) < 3:
            return Action(chunk, None, "")
        return Action(units[0], self.count(units[1:-1]), units[-1])

    def then(self, first: Action, second: Action) -> Action:
        """The action of two neighbouring chunks."""
        if second.closed is None:
            if first.closed is None:
                return self.action(first.head + second.head)
            joined = self.action(first.tail + second.head)
            if joined.closed is None:
                return Action(first.head, first.closed, joined.head)
            return Action(first.head, first.closed + self.count([joined.head]) + joined.closed, joined.tail)
        if first.closed is None:
            joined = self.action(first.head + second.head)
            if joined.closed is None:
                units = UNIT.findall(joined.head)
                return Action(units[0], self.count(units[1:]) + second.closed, second.tail)
            return Action(joined.head, joined.closed + self.count([joined.tail]) + second.closed, second.tail)
        between = self.count(UNIT.findall(first.tail + second.head))
        return Action(first.head, first.closed + between + second.closed, second.tail)

    def tokens(self, text: str) -> int:
        """Tokens of a whole text, as the model's own encoder counts them."""
        if not text:
            return 0
        text = BLANK + text.replace(" ", BLANK)
        if len(text) <= CHUNK:
            return self.count(UNIT.findall(text))
        *_, whole = accumulate((self.action(text[k : k + CHUNK]) for k in range(0, len(text), CHUNK)), self.then)
        return self.count(UNIT.findall(whole.head)) + (whole.closed or 0) + self.count(UNIT.findall(whole.tail))


@lru_cache(maxsize=1)
def transducer(model_file: str) -> Transducer:
    """The transducer of this worker process, kept for its next tasks."""
    return Transducer(model_file)


def _counter(model_file: str) -> Callable[[pa.Array], list]:
    machine = transducer(model_file)

    def count(texts: pa.Array) -> list:
        _, offsets = buffer_of(texts)
        counts = [machine.tokens(t) for t in texts.fill_null("").to_pylist()]
        return [np.diff(offsets), np.array(counts, np.int64)]

    return count


def count_tokens(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to the documents and drop their text.

    Counts have no begin or end token. Null and empty texts have 0 of both.
    """
    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return with_text_columns(docs, fields, partial(_counter, model_file), text_column)
