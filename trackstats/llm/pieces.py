"""Encode texts into the pieces of a SentencePiece vocabulary, with the N best segmentations.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass gives every position the
best score of the text before it. These scores are exact, so an A* search from the end of the text
that uses them as its estimate pops whole segmentations in order of score, best first.

No piece crosses the start of a word, and none joins letters with other characters when the
vocabulary has no such piece. The lattice therefore falls apart into short chunks. The forward pass
over each distinct chunk also tells what its second choice loses, and the search runs only in the
few chunks whose alternatives can be among a text's best.
"""

import heapq
import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
CACHED_CHUNKS = 1_000_000
ROWS_OUT = 500


@dataclass
class Vocabulary:
    """Pieces with their log probabilities, also as a tree by character.

    A node maps a character to (node below, piece number or -1, log probability).
    """

    pieces: list[str]
    scores: dict[int, float]
    tree: dict[str, tuple[dict, int, float]]
    bytes_at: int
    byte_cost: float
    chunk: str

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Read a model with byte fallback.

        Unigram models store log probabilities. BPE models only rank their pieces by age; a piece of
        rank r then gets the probability of the r-th most frequent word under Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        bytes_at = model.piece_to_id("<0x00>")
        if not model.is_byte(bytes_at):
            raise ValueError("the vocabulary needs pieces for single bytes")
        plain = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = {i: model.get_score(i) for i in plain}
        ranked = sorted(scores.values())[len(scores) // 2] < -100
        if ranked:
            order = sorted(plain, key=lambda i: (-scores[i], i))
            whole = math.log(sum(1 / (r + 2.7) for r in range(len(order))))
            scores = {i: -math.log(r + 2.7) - whole for r, i in enumerate(order)}
        tree: dict[str, tuple[dict, int, float]] = {}
        for i in plain:
            node = tree
            for c in pieces[i][:-1]:
                node = node.setdefault(c, ({}, -1, 0.0))[0]
            below = node[pieces[i][-1]][0] if pieces[i][-1] in node else {}
            node[pieces[i][-1]] = (below, i, scores[i])
        apart = not any(
            a.isalpha() != b.isalpha() for i in plain for a, b in zip(pieces[i].lstrip(SPACE), pieces[i].lstrip(SPACE)[1:])
        )
        letters = r"[^\W\d_]"
        chunk = f"{SPACE}*(?:{letters}+|(?:(?!{SPACE})[\\W\\d_])+)|{SPACE}+" if apart else f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return cls(pieces, scores, tree, bytes_at, min(scores.values()) - 1, chunk)


class Segmenter:
    """Segments texts; remembers the chunks it has searched."""

    def __init__(self, vocabulary: Vocabulary, n_best: int = 1) -> None:
        self.v = vocabulary
        self.n_best = n_best
        self.chunks = re.compile(vocabulary.chunk, re.DOTALL).findall
        self.seen: dict[str, tuple[tuple[int, ...], float, float]] = {}

    def search(self, chunk: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best (score, ids) of a chunk, fewer when it has fewer segmentations."""
        size = len(chunk)
        best = [0.0] + [-math.inf] * size
        arcs: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            before = best[start]
            node, known = self.v.tree, False
            for end in range(start + 1, size + 1):
                piece = node.get(chunk[end - 1])
                if piece is None:
                    break
                node, number, cost = piece
                if number >= 0:
                    known = known or end == start + 1
                    arcs[end].append((start, cost, (number,)))
                    best[end] = max(best[end], before + cost)
            if not known:
                raw = tuple(self.v.bytes_at + b for b in chunk[start].encode("utf-8", "surrogatepass"))
                cost = self.v.byte_cost * len(raw)
                arcs[start + 1].append((start, cost, raw))
                best[start + 1] = max(best[start + 1], before + cost)
        found: list[tuple[float, tuple[int, ...]]] = []
        # An entry names its first piece and the entry it continues, so long chunks share their tails.
        # Of equally good entries the furthest one goes first, or all ties would be followed at once;
        # rounding makes sums that were added up in another order equal.
        order = itertools.count()
        frontier = [(-round(best[size], 6), size, next(order), 0.0, None)]
        while frontier and len(found) < n:
            _, at, _, score, tail = heapq.heappop(frontier)
            if at == 0:
                ids: list[int] = []
                while tail:
                    last, tail = tail
                    ids += last
                found.append((score, tuple(ids)))
                continue
            for start, cost, piece in arcs[at]:
                entry = (-round(best[start] + cost + score, 6), start, next(order), cost + score, (piece, tail))
                heapq.heappush(frontier, entry)
        return found

    def _chunk(self, chunk: str) -> tuple[tuple[int, ...], float, float]:
        """(best ids, their score, what the second choice loses); long chunks are not remembered.

        The forward pass alone, keeping the two best scores of every position.
        """
        tree, size = self.v.tree, len(chunk)
        best, second = [-math.inf] * (size + 1), [-math.inf] * (size + 1)
        best[0] = 0.0
        came: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (size + 1)
        for start in range(size):
            before, behind = best[start], second[start]
            node, known, end = tree, False, start
            for character in chunk[start:]:
                piece = node.get(character)
                if piece is None:
                    break
                node, number, cost = piece
                end += 1
                if number >= 0:
                    if end == start + 1:
                        known = True
                    score = before + cost
                    if score > best[end]:
                        runner_up = behind + cost
                        second[end] = best[end] if best[end] > runner_up else runner_up
                        best[end] = score
                        came[end] = (start, (number,))
                    elif score > second[end]:
                        second[end] = score
            if not known:
                raw = tuple(self.v.bytes_at + b for b in chunk[start].encode("utf-8", "surrogatepass"))
                cost = self.v.byte_cost * len(raw)
                if before + cost > best[start + 1]:
                    second[start + 1] = max(best[start + 1], behind + cost)
                    best[start + 1] = before + cost
                    came[start + 1] = (start, raw)
                else:
                    second[start + 1] = max(second[start + 1], before + cost)
        pieces, at = [], size
        while at:
            at, last = came[at]
            pieces.append(last)
        ids = tuple(itertools.chain.from_iterable(reversed(pieces)))
        out = (ids, best[size], best[size] - second[size])
        if size <= 40:
            if len(self.seen) >= CACHED_CHUNKS:
                self.seen.clear()
            self.seen[chunk] = out
        return out

    def encode(self, text: str) -> tuple[list[int], float, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]:
        """(ids, score, alternatives) of a text.

        Alternatives are the next best segmentations up to ``n_best`` in all, each with its score
        and the places where it differs: (position in ids, ids replaced, new ids).
        """
        if not text:
            return [], 0.0, []
        chunks, found = [], []
        for k, part in enumerate(text.split(SPACE)):
            if k:  # the text's own U+2581 is kept apart from spaces as bytes
                chunks.append(None)
                found.append((tuple(self.v.bytes_at + b for b in SPACE.encode()), 3 * self.v.byte_cost, math.inf))
            own = self.chunks((part if k else " " + part).replace(" ", SPACE))
            chunks += own
            known = list(map(self.seen.get, own))
            if None in known:
                known = [x or self.seen.get(chunk) or self._chunk(chunk) for x, chunk in zip(known, own)]
            found += known
        ids = list(chain.from_iterable([own for own, _, _ in found]))
        total = sum([score for _, score, _ in found])
        if self.n_best < 2:
            return ids, total, []
        gaps = [gap for _, _, gap in found]
        weak = []
        for gap in sorted(gaps)[: self.n_best - 1]:
            if gap < math.inf:
                weak.append(gaps.index(gap))
                gaps[weak[-1]] = -1.0
        choices = [(0.0, [])]
        for k in sorted(weak):
            at = sum([len(x[0]) for x in found[:k]])
            ranked = self.search(chunks[k], self.n_best)
            # the forward pass chose found[k]; a tie may put another segmentation first here
            others = [x for x in ranked if x[1] != found[k][0]][: self.n_best - 1]
            options = [(0.0, None)] + [(found[k][1] - s, (at, len(found[k][0]), x)) for s, x in others]
            choices = heapq.nsmallest(
                self.n_best,
                ((lost + more, edits + [edit] if edit else edits) for lost, edits in choices for more, edit in options),
                key=lambda x: x[0],
            )
        return ids, total, [(total - lost, edits) for lost, edits in choices[1:]]


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that ``ids`` encode."""
    first, pieces = vocabulary.bytes_at, vocabulary.pieces
    after = first + 256
    if not ids:
        return ""
    if min(ids) >= after:
        return "".join(map(pieces.__getitem__, ids)).replace(SPACE, " ")[1:]
    out = bytearray()
    for i in ids:
        out += bytes([i - first]) if first <= i < after else pieces[i].replace(SPACE, " ").encode()
    return out[1:].decode("utf-8", "surrogatepass")


_SCHEMA = (
    "ids array<int>, score double, "
    "alternatives array<struct<score:double,edits:array<struct<at:int,drop:int,ids:array<int>>>>>, "
    "round_trip boolean"
)
_EDIT = pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])
_ALTERNATIVE = pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))])


def _encode_batches(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = shared.value  # one per worker process, so later tasks find its chunks
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_OUT):
                batch = whole.slice(start, ROWS_OUT)
                texts = [x or "" for x in batch.column("text").to_pylist()]
                coded = [segmenter.encode(x) for x in texts]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id"),
                        "ids": pa.array([x[0] for x in coded], pa.list_(pa.int32())),
                        "score": pa.array([x[1] for x in coded], pa.float64()),
                        "alternatives": pa.array(
                            [
                                [
                                    {"score": s, "edits": [{"at": a, "drop": d, "ids": list(i)} for a, d, i in edits]}
                                    for s, edits in x[2]
                                ]
                                for x in coded
                            ],
                            pa.list_(_ALTERNATIVE),
                        ),
                        "round_trip": pa.array([decode(x[0], segmenter.v) == t for x, t in zip(coded, texts)]),
                    }
                )

    return run


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ids, score, alternatives, and whether decoding gives the text back.

    NULL and empty texts have no ids. Characters without a piece become bytes, so every text
    decodes to itself. Equal texts get equal ids.
    Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Segmenter(vocabulary, n_best))
    return docs.select("doc_id", "text").mapInArrow(_encode_batches(shared), "doc_id long, " + _SCHEMA)
