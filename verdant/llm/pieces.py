"""Segment texts into vocabulary pieces, with their best alternatives, and join pieces to text again.

A text's lattice has an edge for every vocabulary piece at every place. Vocabulary files
rank pieces by how early they were merged, so a piece's score is the logarithm of its
share under Zipf's law, and the best segmentation is the likeliest one. Forward Viterbi
scores are the exact rest cost of a backward A* search, which therefore returns the n best
segmentations in order, without detours.

No piece has a space after another character, so a word with the run of spaces before it is
an independent part of the lattice, and the Viterbi scores of all distinct words of a batch
are computed together. A second segmentation costs
a text at least the gap between the two best ones of some word: the search opens the words
with the smallest gaps, and all others keep their best pieces. Characters that no piece
holds become byte pieces, so decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
import re
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"  # how vocabularies write a space
RAW_MARK = 0x110000  # stands for a space mark that the text itself holds
SLICE = 200_000  # characters of distinct words handled at once
BATCH = 2000  # texts encoded at once, to bound memory
ENCODED = """struct<pieces: array<int>, score: double,
    alternatives: array<struct<score: double, words: array<int>, pieces: array<array<int>>>>>"""
ENCODED_ARROW = pa.struct([
    ("pieces", pa.list_(pa.int32())), ("score", pa.float64()),
    ("alternatives", pa.list_(pa.struct([
        ("score", pa.float64()), ("words", pa.list_(pa.int32())), ("pieces", pa.list_(pa.list_(pa.int32())))]))),
])


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores, and a trie over their characters as sorted (node, character) keys."""

    texts: list[str]
    score: np.ndarray
    first_byte: int
    ids: dict[str, int]
    longest: int
    keys: np.ndarray
    nodes: np.ndarray
    piece_at: np.ndarray

    @staticmethod
    def of(pieces: list[tuple[str, float]]) -> Vocabulary:
        """From (piece, rank score) by id; the pieces <0x00> to <0xFF> must follow one another."""
        texts = [p for p, _ in pieces]
        usual = [i for i, t in enumerate(texts) if t and MARK not in t.lstrip(MARK) and not re.fullmatch(r"<0x..>|<unk>|</?s>", t)]
        order = sorted(usual, key=lambda i: (-pieces[i][1], i))
        total = np.log(np.sum(1 / np.arange(2, len(usual) + 3)))
        score = np.full(len(texts), -np.log(len(usual) + 2) - total)
        score[order] = -np.log(np.arange(2, len(usual) + 2)) - total
        ids, child, piece = {texts[i]: i for i in usual}, {}, [-1]
        for text, number in ids.items():
            node = 0
            for c in text:
                if (node, c) not in child:
                    child[node, c] = len(piece)
                    piece.append(-1)
                node = child[node, c]
            piece[node] = number
        keys = np.array([node << 21 | ord(c) for node, c in child], np.int64)
        at = np.argsort(keys)
        nodes = np.array(list(child.values()), np.int64)[at]
        return Vocabulary(
            texts, score, texts.index("<0x00>"), ids, max(map(len, ids)), keys[at], nodes, np.array(piece, np.int64)
        )

    @cached_property
    def spelling(self) -> pa.Array:
        """The UTF-8 bytes that each piece stands for."""
        return pa.array([
            bytes([i - self.first_byte]) if 0 <= i - self.first_byte < 256 else t.replace(MARK, " ").encode()
            for i, t in enumerate(self.texts)
        ], pa.large_binary())

    def bytes_of(self, character: int) -> list[int]:
        """Byte pieces of a character that no piece holds."""
        raw = MARK if character == RAW_MARK else chr(character)
        return [self.first_byte + b for b in raw.encode("utf-8", "replace")]


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary in the content of a SentencePiece model file."""
    import sentencepiece

    read = sentencepiece.SentencePieceProcessor(model_proto=model)
    return Vocabulary.of([(read.id_to_piece(i), read.get_score(i)) for i in range(len(read))])


def best_segmentations(vocabulary: Vocabulary, words: list[str], n: int) -> list[tuple[float, list[list[int]]]]:
    """The n best segmentations of successive words, best first: (score, pieces of each word).

    Each word follows a space; it begins with the other spaces of its run.
    """
    text = [RAW_MARK if c == MARK else ord(c) for word in words for c in " " + word]
    spelled = "".join(MARK if c == 32 else "\0" if c == RAW_MARK else chr(c) for c in text)
    before: list[list[tuple[int, float, list[int]]]] = [[] for _ in range(len(text) + 1)]
    ahead = [0.0] + [-np.inf] * len(text)
    for start in range(len(text)):
        for end in range(start + 1, min(start + vocabulary.longest, len(text)) + 1):
            piece = vocabulary.ids.get(spelled[start:end]) if RAW_MARK not in text[start:end] else None
            if piece is not None:
                edge = (start, float(vocabulary.score[piece]), [piece])
            elif end == start + 1:
                spelt = vocabulary.bytes_of(text[start])
                edge = (start, float(vocabulary.score[spelt].sum()), spelt)
            else:
                continue
            before[end].append(edge)
            ahead[end] = max(ahead[end], ahead[start] + edge[1])
    starts = {0, *accumulate(len(word) + 1 for word in words)}
    # Equal ranks (up to rounding) go on from the place nearest the start, so ties cost no detours.
    found, heap, made = [], [(-round(ahead[-1], 7), len(text), 0, 0.0, None)], 0
    while heap and len(found) < n:
        _, at, _, rest, tail = heapq.heappop(heap)
        if at == 0:
            parts: list[list[int]] = []
            while tail:
                (start, pieces), tail = tail
                if start in starts:
                    parts.append([])
                parts[-1].extend(pieces)
            found.append((rest, parts))
            continue
        for start, score, pieces in before[at]:
            made += 1
            rank = -round(ahead[start] + score + rest, 7)
            heapq.heappush(heap, (rank, start, made, score + rest, ((start, pieces), tail)))
    return found


def _edges(vocabulary: Vocabulary, code: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and piece of the edge of each length (row) from each character (column); -1 is a character in bytes."""
    score = np.full((vocabulary.longest, len(code)), -np.inf, np.float64)
    piece = np.full((vocabulary.longest, len(code)), -1, np.int32)
    at, node = np.arange(len(code)), np.zeros(len(code), np.int64)
    for length in range(vocabulary.longest):
        key = node << 21 | code[at + length]
        place = np.minimum(np.searchsorted(vocabulary.keys, key), len(vocabulary.keys) - 1)
        going = vocabulary.keys[place] == key
        at, node = at[going], vocabulary.nodes[place[going]]
        number = vocabulary.piece_at[node]
        ends = number >= 0
        piece[length, at[ends]] = number[ends]
        score[length, at[ends]] = vocabulary.score[number[ends]]
        inside = at + length + 1 < stop[at]
        at, node = at[inside], node[inside]
    spelt = np.flatnonzero(piece[0] < 0)
    width = 1 + (code[spelt] > 0x7F) + (code[spelt] > 0x7FF) + ((code[spelt] > 0xFFFF) & (code[spelt] != RAW_MARK))
    score[0, spelt] = width * vocabulary.score[vocabulary.first_byte]
    return score, piece


def _viterbi(score: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best score up to and including each character, the length of its last piece, and best score after it."""
    size = stop - start
    order = np.argsort(-size, kind="stable")
    live = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), "right")
    ahead, last, after = np.zeros(score.shape[1]), np.ones(score.shape[1], np.int64), np.zeros(score.shape[1])
    for t in range(len(live)):
        at = start[order[: live[t]]] + t
        best = np.full(len(at), -np.inf)
        for length in range(1, min(t + 1, len(score)) + 1):
            found = score[length - 1, at - length + 1] + (ahead[at - length] if length <= t else 0)
            better = found > best
            best[better], last[at[better]] = found[better], length
        ahead[at] = best
    for t in range(1, len(live)):
        at = stop[order[: live[t]]] - 1 - t
        best = np.full(len(at), -np.inf)
        for length in range(1, min(t, len(score)) + 1):
            np.maximum(best, score[length - 1, at + 1] + after[at + length], out=best)
        after[at] = best
    return ahead, last, after


def segment_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best pieces of words as ``split_words`` makes them: all pieces, the first of each word and the end, scores, and gaps to the second best."""
    code = np.frombuffer((" " + " ".join(words)).encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    stop = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    start = np.append(0, stop[:-1])
    code[code == ord(MARK)] = RAW_MARK
    code[code == 32] = ord(MARK)
    stop_at = np.repeat(stop, stop - start)
    score, piece = _edges(vocabulary, code, stop_at)
    ahead, last, after = _viterbi(score, start, stop)
    total = ahead[stop - 1]
    at, word, chosen = stop - 1, np.arange(len(words)), []
    while len(at):
        begin = at - last[at] + 1
        chosen.append(np.stack([word, begin, piece[last[at] - 1, begin]]))
        score[last[at] - 1, begin] = -np.inf  # what remains are the edges off the best path
        more = begin > start[word]
        at, word = begin[more] - 1, word[more]
    rest = np.full(len(code), -np.inf)
    behind = np.zeros(len(code))
    behind[1:] = ahead[:-1]
    behind[start] = 0
    for length in range(min(len(score), len(code))):
        span = len(code) - length
        np.maximum(rest[:span], score[length, :span] + behind[:span] + after[length:], out=rest[:span])
    gap = total - np.maximum.reduceat(rest, start)
    word, begin, number = np.concatenate(chosen, axis=1)
    order = np.argsort(begin)
    word, begin, number = word[order], begin[order], number[order]
    spelt = np.flatnonzero(number < 0)
    if len(spelt):
        kinds, kind = np.unique(code[begin[spelt]], return_inverse=True)
        spelling = [vocabulary.bytes_of(int(c)) for c in kinds]
        times = np.ones(len(number), np.int64)
        times[spelt] = np.array([len(s) for s in spelling])[kind]
        where = np.repeat(np.arange(len(number)), times)
        turn = np.arange(len(where)) - np.repeat(np.cumsum(times) - times, times)
        table = np.array([s + [0] * (4 - len(s)) for s in spelling])
        of = np.zeros(len(number), np.int64)
        of[spelt] = kind
        number = np.where(number[where] < 0, table[of[where], turn], number[where])
        word = word[where]
    return number.astype(np.int32), np.searchsorted(word, np.arange(len(words) + 1)), total, gap


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts, each without the first space before it, and the first word of each text and the end.

    Of a run of spaces the others stay with the word after them, or form a word at the end of a text.
    """
    parts = pc.split_pattern(texts, " ")
    words, end = pc.list_flatten(parts), np.cumsum(pc.list_value_length(parts).to_numpy())
    whole = pc.binary_length(words).to_numpy() > 0
    whole[end - 1] = True
    if not whole.all():
        at = np.flatnonzero(whole)
        spaces = pc.binary_repeat(pa.scalar(" ", pa.large_string()), pa.array(np.diff(at, prepend=-1) - 1))
        words, end = pc.binary_join_element_wise(spaces, words.take(pa.array(at)), pa.scalar("", pa.large_string())), np.cumsum(whole)[end - 1]
    return words, np.append(0, end)


def encode_batch(vocabulary: Vocabulary, column: pa.Array, n_best: int) -> pa.Array:
    """Best pieces, their score and the next ``n_best - 1`` segmentations of each text."""
    words, first = split_words(column.cast(pa.large_string()).fill_null(""))
    words = words.dictionary_encode()
    names, use = words.dictionary.to_pylist(), words.indices.to_numpy()
    cuts = np.searchsorted(np.cumsum([len(w) for w in names]), np.arange(0, sum(map(len, names)) + SLICE, SLICE), "right")
    cuts = np.unique(np.concatenate([[0], cuts, [len(names)]]))
    made = [segment_words(vocabulary, names[a:b]) for a, b in zip(cuts, cuts[1:])]
    if not made:
        return pa.array([], ENCODED_ARROW)
    pieces, score, gap = (np.concatenate([m[i] for m in made]) for i in (0, 2, 3))
    size = np.concatenate([np.diff(m[1]) for m in made])
    begin = np.cumsum(size) - size
    count = size[use]
    spelt = []
    for a in range(0, len(use), SLICE):  # positions take far more memory than the pieces they fetch
        n = count[a : a + SLICE]
        where = np.repeat(begin[use[a : a + SLICE]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        spelt.append(pieces[where])
    ends = np.concatenate([[0], np.cumsum(count)])[first].astype(np.int32)
    total = np.add.reduceat(score[use], first[:-1])
    others = []
    for a, b, best in zip(first, first[1:], total):
        gaps = gap[use[a:b]]
        open_ = np.argpartition(gaps, n_best - 2)[: n_best - 1] if len(gaps) >= n_best > 1 else np.arange(len(gaps))
        open_ = np.sort(open_[np.isfinite(gaps[open_])]) if n_best > 1 else open_[:0]
        found = best_segmentations(vocabulary, [names[use[a + i]] for i in open_], n_best) if len(open_) else []
        others.append([{"score": best + s - found[0][0], "words": open_, "pieces": p} for s, p in found[1:]])
    held = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(spelt)))
    return pa.StructArray.from_arrays(
        [held, pa.array(total), pa.array(others, ENCODED_ARROW.field("alternatives").type)], fields=list(ENCODED_ARROW)
    )


def decode_batch(vocabulary: Vocabulary, column: pa.Array) -> pa.Array:
    """The text of each array of pieces; null for null."""
    parts = vocabulary.spelling.take(pc.list_flatten(column))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy())])
    joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), parts), pa.scalar(b"", pa.large_binary()))
    texts = pc.utf8_slice_codeunits(joined.cast(pa.large_string()), 1).cast(pa.string())
    return pc.if_else(column.is_valid(), texts, None)


def encode(text: Column | str, model: bytes, n_best: int = 3, check: bool = False) -> Column:
    """Segment each text with the vocabulary in ``model``, the content of a SentencePiece model file.

    The struct holds ``pieces`` (ids of the best segmentation), its ``score`` and the
    ``alternatives`` 2 to ``n_best`` in falling order of score. An alternative lists the words
    (each with the run of spaces before it, from 0) whose pieces may differ, and their pieces; all
    other words are as in ``pieces``. Texts with fewer segmentations have fewer alternatives.
    A null text counts as empty, which is one lone space mark. Rows are encoded on their own,
    whatever their ids. With ``check`` the struct also tells whether decoding the pieces gave the
    text back (``restored``), found in the same pass.
    """

    def run(column: pa.Array) -> pa.Array:
        vocabulary, made = load_vocabulary(model), []
        for at in range(0, len(column), BATCH):
            part = column.slice(at, BATCH)
            found = encode_batch(vocabulary, part, n_best)
            if check:
                restored = pc.equal(decode_batch(vocabulary, found.field("pieces")), part.cast(pa.string()).fill_null(""))
                found = pa.StructArray.from_arrays([*found.flatten(), restored], fields=[*ENCODED_ARROW, pa.field("restored", pa.bool_())])
            made.append(found)
        return pa.concat_arrays(made) if made else encode_batch(vocabulary, column, n_best)

    kind = ENCODED[:-1] + ", restored: boolean>" if check else ENCODED
    return F.arrow_udf(run, kind).asNondeterministic()(text)


def decode(pieces: Column | str, model: bytes) -> Column:
    """The text of each array of pieces; null for null."""

    def run(column: pa.Array) -> pa.Array:
        return decode_batch(load_vocabulary(model), column)

    return F.arrow_udf(run, "string").asNondeterministic()(pieces)
