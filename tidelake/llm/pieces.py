"""Encode texts into the pieces of a sentencepiece vocabulary, and decode them back exactly.

An Aho-Corasick automaton over all pieces reads a text once. At each position it names every piece that
ends there, and each of these may improve the best segmentation up to that position. The pieces' scores
are log probabilities. A BPE vocabulary only ranks its pieces; there, a piece's probability is taken to
fall with its rank as word frequencies do.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidelake.llm.arrow_text import buffer_of, with_text_columns

MARK = "▁"
#: A word with the blanks before it, blanks alone, or a line end. No piece spans two of these.
UNIT = re.compile(" *[^ \n]+| +|\n")
#: Distinct words remembered per worker; the frequent ones come early.
REMEMBERED = 700_000
#: Log probability of one byte of a character that no piece holds.
BYTE_SCORE = -14.0


class PieceCodec:
    """Best-scoring segmentation into pieces, and its inverse."""

    def __init__(self, model_file: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        self.text: list[bytes] = [b""] * size
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = []
        for i in range(size):
            if model.is_byte(i):
                self.text[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
            elif not special(i):
                self.text[i] = model.id_to_piece(i).replace(MARK, " ").encode()
                plain.append(i)
        scores = {i: model.get_score(i) for i in plain}
        if max(scores.values(), default=0.0) - min(scores.values(), default=0.0) > 1000:  # ranks, not log probabilities
            ranked = sorted(plain, key=lambda i: (-scores[i], i))
            total = math.log(math.log(len(plain) + 3))
            scores = {i: -math.log(rank + 3) - total for rank, i in enumerate(ranked)}
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            piece = self.text[i].decode()
            self.automaton.add_word(piece, (len(piece), i, scores[i]))
        if plain:
            self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}

    def segment(self, unit: str) -> bytes:
        """Ids of the best segmentation, as little-endian unsigned 32-bit integers."""
        best: list[float | None] = [0.0, *[None] * len(unit)]
        back: list[tuple[int, int]] = [(0, 0)] * (len(unit) + 1)

        def spell(position: int) -> None:
            """No piece ends here: the character is spelled in bytes."""
            best[position] = best[position - 1] + BYTE_SCORE * len(unit[position - 1].encode())
            back[position] = (1, -1)

        done = 0
        for last, (length, piece, score) in self.automaton.iter(unit) if len(self.automaton) else ():
            while done < last:
                done += 1
                if best[done] is None:
                    spell(done)
            total = best[last + 1 - length] + score
            if best[last + 1] is None or total > best[last + 1]:
                best[last + 1], back[last + 1] = total, (length, piece)
        for position in range(done + 1, len(unit) + 1):
            if best[position] is None:
                spell(position)
        ids: list[int] = []
        position = len(unit)
        while position:
            length, piece = back[position]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(unit[position - 1].encode())]
            position -= length
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text. A blank is put before it, so that its first word is coded like the others."""
        if not text:
            return b""
        known, out = self.known, []
        for unit in UNIT.findall(" " + text):
            ids = known.get(unit)
            if ids is None:
                ids = self.segment(unit)
                if len(known) < REMEMBERED:
                    known[unit] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids))[1:].decode(errors="replace")


@lru_cache(maxsize=1)
def codec(model_file: str) -> PieceCodec:
    """The codec of this worker process, kept for its next tasks."""
    return PieceCodec(model_file)


def _encoder(model_file: str) -> Callable[[pa.Array], list]:
    encode = codec(model_file).encode

    def run(texts: pa.Array) -> list:
        coded = [encode(t) for t in texts.fill_null("").to_pylist()]
        starts = np.cumsum([0, *map(len, coded)]) // 4
        return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))]

    return run


def encode_pieces(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Replace the text by its piece ids in ``token_ids``; null and empty texts have none."""
    return with_text_columns(docs, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], partial(_encoder, model_file), text_column)


def decode_pieces(encoded: DataFrame, model_file: str, ids_column: str = "token_ids") -> DataFrame:
    """Add the ``text`` that the piece ids stand for; the empty text for null or no ids."""
    kept = [f for f in encoded.schema.fields if f.name.lower() != "text"]
    schema = T.StructType([*kept, T.StructField("text", T.StringType())])

    def run(batches):
        decode = codec(model_file).decode
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                texts = pa.array([decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in part.column(ids_column)], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), texts], names=schema.names)

    return encoded.select(*(f.name for f in kept)).mapInArrow(run, schema)
