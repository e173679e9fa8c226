"""SentencePiece encoding and decoding with a shared-prefix search.

Spaces become the mark U+2581 and a mark is put before the text; the text then falls into
marked words, runs of marks with what follows, and no piece of a model reaches across the
start of a word. The distinct words of a batch are sorted, which is the depth-first order of
their trie: two neighbours share the longest prefix that either shares with any other word.
Forward scores are kept for every position of the current word, and only those after the
prefix shared with the previous word are computed anew.

For a unigram model the forward score of a position is that of the best segmentation up to it.
A BPE model has no sum to maximise: its segmentation is the one that merging pairs by rank
gives. The segmentation of a prefix is the start of the segmentation of the word if a piece
boundary lies there, so the same forward pass works: of the pieces that end at a position, the
one is taken that merging keeps apart from the last piece before it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from curata.llm.common import extended
from curata.session import read_table

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Words whose pieces a worker remembers from batch to batch.
REMEMBERED = 600_000
#: Texts whose tokens are put together at a time.
ROWS = 200


class PieceModel:
    """The vocabulary of a SentencePiece model file, and the forward pass over it."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in plain}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        content = {i: p.replace(MARK, " ").encode() for p, (i, _) in self.pieces.items()}
        content |= {i: bytes([b]) for b, i in self.bytes.items()}
        self.content = pa.array([content.get(i, b"") for i in ids], pa.binary())
        self.unknown = model.unk_id()
        self.longest = max(map(len, self.pieces), default=1)
        # in a BPE model every longer piece is a merge of two others and scores are ranks
        self.merges = bool(self.pieces) and all(s == int(s) for _, s in self.pieces.values())
        self.lowest = min((s for _, s in self.pieces.values()), default=0.0) - 10
        self.apart = lru_cache(1 << 18)(self._apart)
        if self.merges:  # pieces that no merging leads to
            self.pieces = {p: v for p, v in self.pieces.items() if self.merged(p) == [p]}
        self.sizes = PieceSizes(self.pieces)
        self.ids = {p: [i] for p, (i, _) in self.pieces.items()}
        self.memory = WordMemory(self)

    def merged(self, text: str) -> list[str]:
        """``text`` after merging, again and again, the leftmost pair with the best score."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.pieces[p][1], -k) for k in range(len(parts) - 1) if (p := parts[k] + parts[k + 1]) in self.pieces), default=None)
            if best is None:
                break
            parts[-best[1] : 2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]
        return parts

    def _apart(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def encode_sorted(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of each word; ``words`` are distinct and sorted."""
        extend = self._merge_from if self.merges else self._best_from
        scores, ends = [0.0], [""]  # by position: forward score and last piece
        ids, previous = self.ids, ""
        for word in words:
            common = 0
            for x, y in zip(previous, word, strict=False):
                if x != y:
                    break
                common += 1
            del scores[common + 1 :], ends[common + 1 :]
            extend(word, common, scores, ends)
            parts, end = [], len(word)
            while end:
                piece = ends[end]
                parts += ids[piece] if piece in ids else self._fallback(piece)
                end -= len(piece)
            parts.reverse()
            yield parts
            previous = word

    def _merge_from(self, word: str, start: int, scores: list[float], ends: list[str]) -> None:
        """Add the last piece of every longer start of ``word`` under merging.

        That is the one piece which merging keeps apart from the piece before it.
        """
        apart, sizes = self.apart, self.sizes
        for end in range(start + 1, len(word) + 1):
            for size in sizes[word[end - 3 : end] if end > 2 else word[:end]]:
                if size <= end:
                    piece = word[end - size : end]
                    if size < 4 or piece in self.pieces:
                        before = ends[end - size]
                        if not before or apart(before, piece):
                            break
            ends.append(piece)

    def _best_from(self, word: str, start: int, scores: list[float], ends: list[str]) -> None:
        """Add the best score of every longer start of ``word``, and its last piece."""
        for end in range(start + 1, len(word) + 1):
            found = []
            for begin in range(max(0, end - self.longest), end):
                piece = word[begin:end]
                if piece in self.pieces or end - begin == 1:
                    found.append((scores[begin] + self.pieces.get(piece, (0, self.lowest))[1], piece))
            score, piece = max(found)
            scores.append(score)
            ends.append(piece)

    def _fallback(self, character: str) -> list[int]:
        """Ids of a character without a piece, last first: its UTF-8 bytes, else the unknown id."""
        return [self.bytes[b] for b in reversed(character.encode())] if self.bytes else [self.unknown]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids, without the mark put before them; null stays null."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.cumsum([0, *lengths]).astype(np.int32))
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, self.content.take(ids.flatten())), b"")
        joined = pc.replace_substring_regex(joined, "^ ", "", max_replacements=1)
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # ids that don't come from a text can end amid a character
            texts = pa.array([t.decode(errors="replace") for t in joined.to_pylist()], pa.string())
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


class PieceSizes(dict):
    """By up to three characters: the sizes, longest first, of the pieces that can end there."""

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        super().__init__()
        self.pieces, self.long = pieces, {}
        for size, end in sorted({(len(p), p[-3:]) for p in pieces if len(p) > 3}, reverse=True):
            self.long.setdefault(end, []).append(size)

    def __missing__(self, end: str) -> list[int]:
        short = [n for n in (3, 2) if n <= len(end) and end[-n:] in self.pieces]
        self[end] = sizes = [*self.long.get(end, []), *short, 1]
        return sizes


class WordMemory(dict):
    """Numbers words in the order they come, and keeps the ids of each."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model, self.new = model, []
        self.flat, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def encode(self, texts: list[str | None], rows: int) -> Iterator[pa.ListArray]:
        """The ids of the texts, ``rows`` texts at a time."""
        if len(self) > REMEMBERED:
            self.__init__(self.model)
            self.clear()
        numbers = []
        for text in texts:
            words = _WORD.findall(MARK + text.replace(" ", MARK)) if text else []
            numbers.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
        self._learn()
        for k in range(0, len(texts), rows):
            some = np.concatenate(numbers[k : k + rows])
            counts = self.sizes[some]
            before = np.concatenate([[0], np.cumsum(counts)])
            at = np.arange(before[-1]) + np.repeat(self.starts[some] - before[:-1], counts)
            ends = np.cumsum([0, *map(len, numbers[k : k + rows])])
            yield pa.ListArray.from_arrays(pa.array(before[ends].astype(np.int32)), pa.array(self.flat[at]))

    def _learn(self) -> None:
        order = np.array(sorted(range(len(self.new)), key=self.new.__getitem__), np.int64)
        flat, counts = array("i"), array("i")
        for ids in self.model.encode_sorted([self.new[k] for k in order]):
            flat.extend(ids)
            counts.append(len(ids))
        counts = np.array(counts, np.int64)
        starts, sizes = np.zeros((2, len(order)), np.int64)
        starts[order], sizes[order] = len(self.flat) + np.cumsum(counts) - counts, counts
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, np.array(flat, np.int32)])
        self.new = []


@lru_cache(2)
def load(path: str) -> PieceModel:
    """The model at ``path``, read once in each worker."""
    return PieceModel(path)


def encode(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` of its whole text, and ``round_trip``.

    ``round_trip`` tells whether decoding the ids gives the text back (a mark counts as a space).
    ``model_path`` is a SentencePiece model that normalises nothing and puts a mark before the
    text, at a path that every executor has. A null or empty text has no tokens. All columns are
    kept; columns named like the new ones are replaced.
    """
    names = ["token_ids", "n_tokens", "round_trip"]
    docs = docs.drop(*names)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_path)
        for batch in batches:
            for k, tokens in enumerate(model.memory.encode(batch.column(at).to_pylist(), ROWS)):
                some = batch.slice(k * ROWS, ROWS)
                text = pc.replace_substring(pc.fill_null(some.column(at), ""), MARK, " ")
                same = pc.equal(model.decode(tokens), text)
                yield pa.RecordBatch.from_arrays([*some.columns, tokens, pc.list_value_length(tokens), same], [*some.schema.names, *names])

    return docs.mapInArrow(run, extended(docs.schema, "token_ids array<int>, n_tokens int, round_trip boolean"))


def decode(tokens: DataFrame, model_path: str, to: str = "decoded") -> DataFrame:
    """``tokens`` with the text of its ``token_ids`` in the column ``to``; null ids give a null text."""
    tokens = tokens.drop(to)
    at = tokens.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, model.decode(batch.column(at))], [*batch.schema.names, to])

    return tokens.mapInArrow(run, extended(tokens.schema, f"`{to}` string"))


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of every document, checked by decoding them."""
    return encode(read_table(spark, root, "documents").select("doc_id", "text"), default_model()).drop("text")
