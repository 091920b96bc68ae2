"""Token ids in compressed files with random access: one wavelet matrix for each shard of documents.

A shard's ids are written bit by bit, from the highest: plane ``b`` holds bit ``b`` of every id,
after which ids are reordered, zeros before ones. Cumulative counts of set bits let any id be
read, counted or located without unpacking the rest. Shards are rows of a Parquet table in
ascending order of document id; lengths of the documents stand beside the planes.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import shared_dir

SHARD_DOCUMENTS = 1000
WORD_BITS = 64
REMEMBERED = 300_000  # parts of texts whose ids a Python worker keeps
FILE_SCHEMA = "part int, shard int, doc_ids array<long>, lengths array<int>, depth int, planes binary"


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes`` packs one row of 64-bit words for each bit of an id; ``size`` is the number of ids."""

    planes: np.ndarray
    size: int

    @staticmethod
    def of(ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max(initial=0)).bit_length())
        planes = np.zeros((depth, -(-max(len(ids), 1) // WORD_BITS) * 8), np.uint8)
        ids = ids.astype(np.min_scalar_type((1 << depth) - 1))  # half the bytes to move for vocabularies up to 65,536
        for row in range(depth):
            bit = ids & ids.dtype.type(1 << (depth - 1 - row)) != 0
            packed = np.packbits(bit, bitorder="little")
            planes[row, : len(packed)] = packed
            ids = np.concatenate([ids[~bit], ids[bit]])
        return WaveletMatrix(planes.view("<u8"), len(ids))

    def _ranks(self) -> np.ndarray:
        """Set bits before each word of each plane."""
        counts = np.bitwise_count(self.planes).astype(np.int64)
        return np.concatenate([np.zeros((len(counts), 1), np.int64), np.cumsum(counts, axis=1)], axis=1)

    def _rank(self, ranks: np.ndarray, row: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        word, rest = divmod(at, WORD_BITS)
        part = int(self.planes[row, word]) & ((1 << rest) - 1) if rest else 0
        return int(ranks[row, word]) + part.bit_count()

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        ranks, value = self._ranks(), 0
        for row in range(len(self.planes)):
            bit = int(self.planes[row, at // WORD_BITS]) >> at % WORD_BITS & 1
            ones = self._rank(ranks, row, at)
            at = self.size - int(ranks[row, -1]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _run(self, value: int, end: int) -> tuple[int, int]:
        """First place of ``value`` in the last order, and its number of occurrences before ``end``."""
        ranks, first = self._ranks(), 0
        if value >> len(self.planes):
            return 0, 0
        for row in range(len(self.planes)):
            a, b = self._rank(ranks, row, first), self._rank(ranks, row, end)
            zeros = self.size - int(ranks[row, -1])
            first, end = (zeros + a, zeros + b) if value >> (len(self.planes) - 1 - row) & 1 else (first - a, end - b)
        return first, end - first

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end`` (everywhere by default)."""
        return self._run(value, self.size if end is None else end)[1]

    def select(self, value: int, number: int) -> int:
        """Position of the ``number``-th occurrence of ``value``, from 0."""
        first, held = self._run(value, self.size)
        if not 0 <= number < held:
            raise IndexError(number)
        at = first + number
        for row in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[row].view(np.uint8), bitorder="little")[: self.size] == 1
            zeros = self.size - int(bit.sum())
            at = int(np.flatnonzero(bit)[at - zeros] if at >= zeros else np.flatnonzero(~bit)[at])
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        bits = np.unpackbits(self.planes.view(np.uint8), axis=1, bitorder="little")[:, : self.size] == 1
        out = np.zeros(self.size, np.min_scalar_type((1 << len(bits)) - 1))
        for row in range(len(bits) - 1, -1, -1):
            back, zeros = np.empty_like(out), self.size - int(bits[row].sum())
            back[~bits[row]], back[bits[row]] = out[:zeros], out[zeros:] | out.dtype.type(1 << (len(bits) - 1 - row))
            out = back
        return out.astype(np.uint32)


def _runs(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Positions of runs end to end; each starts at ``begin`` and has ``count`` places."""
    return np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())


# The last two bytes in UTF-8 of white space outside ASCII.
BLANKS = sorted({int.from_bytes(c.encode()[-2:]) for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))})


def _cuts(model) -> np.ndarray:
    """For each pair of bytes, first byte times 256 plus second: whether a text can be cut between them.

    No token of a byte-level tokenizer reaches from a visible character over a space. Where the usual pattern
    is in force, none reaches from there over a line break or tab either, nor from a letter to another kind of character.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    byte = np.arange(256)
    letter = (byte | 32 >= ord("a")) & (byte | 32 <= ord("z"))
    cuts = np.outer(byte > 32, byte == 32)
    usual = model.pre_tokenizer
    if isinstance(usual, ByteLevel) and usual.use_regex and not usual.add_prefix_space and model.normalizer is None:
        cuts |= np.outer(byte > 32, np.isin(byte, [9, 10, 13])) | np.outer(letter, (byte < 128) & ~letter)
    for token in model.get_added_tokens_decoder().values():  # these are found before anything else
        spelt = list(token.content.encode())
        cuts[spelt[:-1], spelt[1:]] = False
        if token.single_word or token.rstrip:
            cuts[spelt[-1]] = False
        if token.single_word:
            cuts[:, spelt[0]] = False
    return cuts.ravel()


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of large strings without nulls, and where each begins, with the end of the last."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The reverse of ``_bytes``."""
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _after_blank(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space, or what may be some, ends before each place."""
    last = data[at - 1]
    return (last <= 32) | (last > 127) & np.isin(data[np.maximum(at, 2) - 2].astype(np.uint16) << 8 | last, BLANKS)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str):
    """A function from texts to (ids end to end, number of ids of each text), for a byte-level tokenizer.

    Texts are cut where no token can reach across, and each distinct part is encoded once for as long as
    it is remembered. When there are too many, those that came in most batches stay, half of the allowed
    number at most. New words are encoded many at a time: a token that begins with a space begins the next one.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
    model = Tokenizer.from_str(tokenizer)
    cuts = _cuts(model)
    opens = np.zeros(max(model.get_vocab().values()) + 1, bool)
    opens[[i for token, i in model.get_vocab().items() if token.startswith("\u0120")]] = True  # how a space is spelt
    added = "|".join(["^$", *(re.escape(token.content) for token in model.get_added_tokens_decoder().values())])
    known = pa.array([], pa.large_string())  # ids of part n lie in spelt from ends[n] to ends[n + 1]
    spelt, ends = np.empty(0, np.uint32), np.zeros(1, np.int64)
    uses = np.zeros(0, np.int32)  # batches that held each part

    def encode(texts: pa.Array) -> list[np.ndarray]:
        found = model.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return [np.frombuffer(array("I", x.ids), np.uint32) for x in found]

    def forget() -> None:
        nonlocal known, spelt, ends, uses
        stay = np.argsort(-uses, kind="stable")[: REMEMBERED // 2]
        stay = stay[uses[stay] > 1]
        count = np.diff(ends)[stay]
        spelt, ends = spelt[_runs(ends[stay], count)], np.concatenate([[0], np.cumsum(count)])
        known, uses = known.take(pa.array(stay)), uses[stay] // 2

    def learn(parts: pa.Array) -> np.ndarray:
        """Encode new parts; returns their numbers."""
        nonlocal known, spelt, ends, uses
        data, place = _bytes(parts)
        spaces = np.concatenate([[0], np.cumsum(data == 32)])[place]
        word = (data[place[:-1]] == 32) & (np.diff(spaces) == 1) & ~_after_blank(data, place[1:])
        word &= ~pc.match_substring_regex(parts, added).to_numpy(zero_copy_only=False)
        words, others = parts.filter(pa.array(word)), parts.filter(pa.array(~word))
        data, place = _bytes(words)
        joined = np.concatenate([spelt[:0], *encode(_strings(data, np.append(place[:-1:500], place[-1])))])
        alone = encode(others)
        sizes = np.concatenate([np.diff(np.flatnonzero(opens[joined]), append=len(joined)), np.array([len(x) for x in alone], np.int64)])
        known = pa.concat_arrays([known, words, others])
        spelt, ends = np.concatenate([spelt, joined, *alone]), np.concatenate([ends, ends[-1] + np.cumsum(sizes)])
        uses = np.concatenate([uses, np.zeros(len(parts), np.int32)])
        return len(known) - len(parts) + np.where(word, np.cumsum(word) - 1, len(words) + np.cumsum(~word) - 1)

    def run(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return spelt[:0], np.empty(0, np.int64)
        data, borders = _bytes(texts)
        at = np.flatnonzero(cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1
        at = np.sort(np.concatenate([at[~_after_blank(data, at)], borders]), kind="stable")
        at = at[np.diff(at, prepend=-1) > 0]
        parts = _strings(data, at).dictionary_encode()
        number = pc.index_in(parts.dictionary, known).fill_null(-1).to_numpy()
        if len(known) + np.count_nonzero(number < 0) > REMEMBERED:
            forget()
            number = pc.index_in(parts.dictionary, known).fill_null(-1).to_numpy()
        new = number < 0
        if new.any():
            number = number.astype(np.int64)
            number[new] = learn(parts.dictionary.filter(pa.array(new)))
        uses[number] += 1
        number = number[parts.indices.to_numpy()]
        begin, count = ends[number], ends[number + 1] - ends[number]
        return spelt[_runs(begin, count)], np.diff(np.concatenate([[0], np.cumsum(count)])[np.searchsorted(at, borders)])

    return run


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to ``folder``, a wavelet matrix for every thousand documents or so.

    ``tokenizer`` is the content of a byte-level tokenizer file. Its special tokens keep their
    own ids where a text spells them. Every document ends with ``end_id``; null texts are empty. Documents are ordered by id,
    nulls first; those with the same id by a hash of their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = _encoder(tokenizer), 0
        for batch in batches:
            for at in range(0, len(batch), SHARD_DOCUMENTS):
                part = batch.slice(at, SHARD_DOCUMENTS)
                ids, sizes = encode(part.column(2))
                ends = np.cumsum(sizes)
                matrix = WaveletMatrix.of(np.insert(ids, ends, end_id).astype(np.uint32))
                row = [part.column(0)[0], shard, part.column(1), sizes + 1, len(matrix.planes), matrix.planes.tobytes()]
                kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary()]
                row = [pa.array([x.to_pylist() if isinstance(x, pa.Array) else x.as_py() if isinstance(x, pa.Scalar) else x], k)
                       for x, k in zip(row, kinds)]
                yield pa.RecordBatch.from_arrays(row, ["part", "shard", "doc_ids", "lengths", "depth", "planes"])
                shard += 1

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]  # rows that share an id, or have none, are spread over tasks too
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("part"), "id", "text")
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(folder)


def read_matrix(depth: int, planes: bytes, size: int) -> WaveletMatrix:
    """The wavelet matrix in a row of the files."""
    return WaveletMatrix(np.frombuffer(planes, "<u8").reshape(depth, -1), size)


def token_summary(files: DataFrame) -> DataFrame:
    """For each document in the files: doc_id, ``start`` (ids of all before it), ``n_tokens`` and ``ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = np.array(row["lengths"], np.int64)
                ends = np.cumsum(size)
                data = memoryview(read_matrix(row["depth"], row["planes"], int(ends[-1])).ids().astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), size.tolist())]
                same = [pa.array(np.full(len(size), row[k], np.int32)) for k in ("part", "shard")]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(row["doc_ids"], pa.int64()), pa.array(ends - size), pa.array(size), pa.array(sums, pa.int64())],
                    ["part", "shard", "doc_id", "inner", "n_tokens", "ids_crc32"],
                )

    held = files.select("part", "shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = held.groupBy("part").agg(F.sum("n").alias("n"))  # one row for each partition of the write
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = held.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(parts, "part")
    found = files.mapInArrow(run, "part int, shard int, doc_id long, inner long, n_tokens long, ids_crc32 long")
    return found.join(shards.select("part", "shard", "base", "before"), ["part", "shard"]).select(
        "doc_id", (F.col("base") + F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files below the session's shared one."""
    return f"{shared_dir(docs.sparkSession)}/token-files-{uuid.uuid4().hex}"
