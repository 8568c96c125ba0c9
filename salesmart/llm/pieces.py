"""SentencePiece encoding and decoding with an Aho-Corasick automaton over the pieces.

One pass over a word follows the automaton; at each position its output links give every piece that
ends there, and each relaxes the best score that reaches the position. For unigram models that is
the whole rule. Pieces learned by pair merging admit exactly one segmentation in which no neighbours
would have been merged otherwise, so for them a step is open only between pieces that merging
leaves apart, and the result is the same as merging pair by pair.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from salesmart.llm.rows import text_parts

GAP = "▁"
# Where no piece joins a letter to another character, words end at punctuation; else at gaps only.
CHUNKS = [regex.compile(rf"{GAP}*\p{{L}}+|{GAP}*[^\p{{L}}{GAP}\n]+|{GAP}+|\n"), regex.compile(f"{GAP}*[^{GAP}\n]+|{GAP}+|\n")]
UNKNOWN_PENALTY = 10.0  # the library's: an unknown character scores this much less than the worst piece
PART_CHARS = 1_000_000
CACHED_CHARS = 4_000_000
CACHED_PAIRS = 300_000


class PieceCoder:
    """Encodes and decodes texts with the pieces of a SentencePiece model.

    Words are encoded once and remembered, as no piece reaches from one word into the next.
    Ids are packed as 32-bit integers.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds, types = spec.trainer_spec, {p.type for p in spec.pieces}
        if kinds.model_type not in (kinds.BPE, kinds.UNIGRAM) or spec.SentencePiece.USER_DEFINED in types:
            raise ValueError("only pair-merging (BPE) and unigram models without own symbols are supported")
        self.merging = kinds.model_type == kinds.BPE
        self.pieces = [p.piece for p in spec.pieces]
        self.score = {p.piece: p.score for p in spec.pieces if p.type == p.NORMAL}
        self.ids = {p: i for i, p in enumerate(self.pieces) if p in self.score}
        self.chunk = next((c for c in CHUNKS if all(c.fullmatch(p) and len(c.findall(p)) == 1 for p in self.ids)), None)
        if self.chunk is None:
            raise ValueError("pieces that span words are not supported")
        self.bytes = {bytes([int(p.piece[3:5], 16)]): i for i, p in enumerate(spec.pieces) if p.type == p.BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = min(self.score.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.letters = {p for p in self.ids if len(p) == 1}
        self.edges, self.apart, self.words, self.held = {}, {}, {}, 0

    def outline(self, piece: str) -> tuple[list, list] | None:
        """How the first and the last part of a piece grow while its pairs are merged, best first.

        Each list holds parts with the rank of the merge that takes them up. None if merging never
        builds the piece.
        """
        parts = list(piece)
        first, last = [[parts[0], inf]], [[parts[-1], inf]]
        while len(parts) > 1:
            ranked = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not ranked:
                return None
            rank, i = min(ranked)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            for at, edge in ((0, first), (len(parts) - 1, last)):
                if i == at:
                    edge[-1][1] = rank
                    edge.append([parts[i], inf])
        return first, last

    def outlined(self, piece: str) -> tuple[list, list] | None:
        if piece not in self.edges:
            if piece not in self.ids:
                return [[piece, inf]], [[piece, inf]]  # an unknown character
            self.edges[piece] = self.outline(piece)
        return self.edges[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging builds ``right`` and leaves it beside ``left``: no pair across their border comes first."""
        edges, score = self.edges, self.score
        after = edges[right] if right in edges else self.outlined(right)
        if after is None or not left:
            return after is not None
        ends, starts = (edges[left] if left in edges else self.outlined(left))[1], after[0]
        i = j = 0
        while True:
            (a, grows), (b, taken) = ends[i], starts[j]
            joined = score.get(a + b)
            if joined is not None and -joined < grows and -joined <= taken:  # of equal pairs the first is merged
                return False
            if grows == taken == inf:
                return True
            if grows <= taken:
                i += 1
            else:
                j += 1

    def merged_steps(self, word: str) -> list[str]:
        """The last piece of the segmentation of every prefix that merging gives."""
        last, apart = [""] * (len(word) + 1), self.apart
        at, strange = 0, not self.letters.issuperset(word)
        for end, piece in self.automaton.iter(word):
            if strange:
                for at in range(at, end):  # positions that no piece reaches hold an unknown character
                    last[at + 1] = last[at + 1] or word[at]
            end += 1
            if last[end]:
                continue  # only one piece fits at each position
            pair = last[end - len(piece)], piece
            fits = apart.get(pair)
            if fits is None:
                fits = apart[pair] = self.stay_apart(*pair)
            if fits:
                last[end] = piece
        return [a or b for a, b in zip(last, " " + word)] if strange else last

    def best_steps(self, word: str) -> list[str]:
        """The last piece of the segmentation of every prefix with the highest sum of scores."""
        score, size, at = self.score, len(word), 0
        best, last = [0.0, *[-inf] * size], [""] * (size + 1)
        for end, piece in [*self.automaton.iter(word), (size, "")]:
            for at in range(at, end):  # no better way can reach these positions any more
                if word[at] not in score and best[at] + self.unknown > best[at + 1]:
                    best[at + 1], last[at + 1] = best[at] + self.unknown, word[at]
            if piece:
                reached = best[end + 1 - len(piece)] + score[piece]
                if reached > best[end + 1]:
                    best[end + 1], last[end + 1] = reached, piece
        return last

    def segment(self, word: str) -> list[str]:
        """Pieces of ``word``, with characters that no piece has by themselves."""
        last, parts, end = self.merged_steps(word) if self.merging else self.best_steps(word), [], len(word)
        while end:
            parts.append(last[end])
            end -= len(parts[-1])
        return parts[::-1]

    def encode_word(self, word: str) -> bytes:
        found = []
        for part in self.segment(word):
            if part in self.ids:
                found.append(self.ids[part])
            elif self.bytes:
                found += [self.bytes[bytes([b])] for b in part.encode("utf-8")]
            else:
                found.append(self.library.unk_id())
        return array("i", found).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of the text, as normalised by the model."""
        words, known = self.chunk.findall(self.library.normalize(text)), self.words
        for word in set(words).difference(known):
            known[word] = self.encode_word(word)
            self.held += len(word)
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32)
        if self.held > CACHED_CHARS:
            self.words, self.held = {}, 0
        if len(self.apart) > CACHED_PAIRS:
            self.apart = {}
        if not self.bytes and len(ids):  # a run of unknown characters is one unknown piece
            ids = ids[np.append(True, (ids[1:] != ids[:-1]) | (ids[1:] != self.library.unk_id()))]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        pieces, byte_of, ids = self.pieces, self.byte_of, ids.tolist()
        if byte_of.keys().isdisjoint(ids):
            text = "".join(map(pieces.__getitem__, ids))
        else:
            text = b"".join([byte_of.get(i) or pieces[i].encode() for i in ids]).decode("utf-8", "replace")
        return text.replace(GAP, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_coder(model: bytes) -> PieceCoder:
    """The worker's coder, which keeps its words from task to task."""
    return PieceCoder(model)


def encode_pieces(docs: DataFrame, model_path: str, *, id: str = "doc_id", text: str = "text", check: bool = False) -> DataFrame:
    """Per row of ``docs``: id, pieces (ids), n_pieces and, with ``check``, round_trip: whether they give the text back.

    Null and empty texts have no pieces. Repeated rows are encoded alike; an empty table gives an
    empty result.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    PieceCoder(model)  # refuses other kinds of models before any task starts
    shared = docs.sparkSession.sparkContext.broadcast(model)
    result = StructType([StructField("pieces", ArrayType(IntegerType())), StructField("round_trip", BooleanType())])

    @F.pandas_udf(result)
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = piece_coder(shared.value)
        for texts in text_parts(batches, PART_CHARS):
            ids = [coder.encode(t or "") for t in texts]
            yield pd.DataFrame({"pieces": pd.Series(ids, dtype=object),
                                "round_trip": [coder.decode(i) == (t or "") for i, t in zip(ids, texts)] if check else None})

    coded = docs.select(F.col(id), code(F.col(text)).alias("_coded"))
    return coded.select(id, "_coded.pieces", F.size("_coded.pieces").cast("long").alias("n_pieces"),
                        *["_coded.round_trip"] * check)


def decode_pieces(rows: DataFrame, model_path: str, *, pieces: str = "pieces", into: str = "text") -> DataFrame:
    """``rows`` with the text of their piece ids in column ``into``; null ids give null."""
    with open(model_path, "rb") as f:
        shared = rows.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = piece_coder(shared.value)
        for ids in batches:
            yield pd.Series([None if i is None else coder.decode(i) for i in ids], dtype=object)

    return rows.withColumn(into, decode(F.col(pieces)))
