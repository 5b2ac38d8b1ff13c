"""Byte-level byte-pair encoding and decoding of whole texts.

A text is cut into pieces by a split pattern; the bytes of each piece are
merged on their own, always the leftmost pair with the lowest rank first. A
segment tree over the byte positions finds it: leaf ``i`` holds the rank of
the pair that starts at ``i`` together with ``i`` itself, every inner node the
smaller of its two children, so the root is the next merge. A merge touches
three leaves (the pair itself, the pair before it and the position it
swallows), each a logarithmic update, so a piece of ``n`` bytes costs
``O(n log n)`` even when it is one word of a million letters.

:func:`merge_long_piece` does this for one piece. Most pieces are short and
there are very many of them, so :meth:`BytePairCodec.merge_pieces` keeps one tree a
piece in the rows of a numpy array and takes the next merge of all of them at
once.

Words repeat. A text is first cut into words, each with the space before it
and its punctuation; the split pattern never joins anything across these cuts.
Each Python worker remembers the ids of up to about ``MEMO_WORDS`` words, as packed
32-bit integers, and only new ones go through the split pattern and the merges.
Words that stand only once among the texts encoded together are rarely met again:
they are forgotten at once, so names and misspelt words don't fill the memory.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The characters that \s stands for in the split pattern (Unicode White_Space).
WHITE = " \t\n\r\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
MEMO_WORDS = 100_000
BATCH_CHARS = 500_000  # texts are encoded together up to about so many characters
LONG_PIECE = 254  # bytes from which a piece is merged alone
ROWS_AT_ONCE = 4096  # trees merged together; their arrays fit the processor's cache
NEVER = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (one ``base64 rank`` pair a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: itself if it is a token, else its bytes merged by rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    never = 1 << 62
    leaves = 1 << max(n - 1, 1).bit_length()
    tree = [never] * (2 * leaves)
    end = list(range(1, n + 1))  # where the token that starts here ends; the next one starts there
    before = list(range(-1, n))  # where the token before this one starts

    def key(i: int) -> int:
        """Rank of the pair starting at ``i``, then ``i``: smaller keys merge first."""
        if end[i] >= n:
            return never
        rank = ranks.get(piece[i : end[end[i]]])
        return never if rank is None else rank * n + i

    for i in range(n - 1):
        tree[leaves + i] = key(i)
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(i: int, value: int) -> None:
        node = leaves + i
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    while tree[1] != never:
        i = tree[1] % n
        gone = end[i]
        end[i] = end[gone]
        if end[i] < n:
            before[end[i]] = i
        put(gone, never)
        put(i, key(i))
        if before[i] >= 0:
            put(before[i], key(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class BytePairCodec:
    """Encodes and decodes texts with one rank table.

    ``pattern`` may differ from the default as long as it joins characters
    across white space only as the default does.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.__setstate__((ranks, pattern))

    def __getstate__(self):
        return self.ranks, self.pattern

    def __setstate__(self, state) -> None:
        self.ranks, self.pattern = state
        self._split = regex.compile(self.pattern).findall
        self._packed = {token: np.int32(i).tobytes() for token, i in self.ranks.items()}
        self._tokens = {i: token for token, i in self.ranks.items()}
        self._memo: dict[str, bytes] = {}
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        # Every way to make a token of two others, as left id, right id and the id of both.
        pairs = sorted(
            (self.ranks[token[:k]] << 32 | self.ranks[token[k:]], i)
            for token, i in self.ranks.items()
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        )
        self._pairs, self._merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; ``NEVER`` for pairs that make no token or have an end (-1) in them."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where((self._pairs[at] == wanted) & (left >= 0) & (right >= 0), self._merged[at], NEVER)

    def merge_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each piece: the piece itself if it is a token, else its bytes merged by rank."""
        found: list = [None] * len(pieces)
        by_leaves: dict[int, list[int]] = {}
        for n, piece in enumerate(pieces):
            if piece in self._packed:
                found[n] = self._packed[piece]
            elif len(piece) > LONG_PIECE:
                found[n] = np.array(merge_long_piece(piece, self.ranks), np.int32).tobytes()
            else:
                by_leaves.setdefault(1 << (len(piece) + 1).bit_length(), []).append(n)
        for leaves, all_rows in by_leaves.items():
            for first in range(0, len(all_rows), ROWS_AT_ONCE):
                rows = all_rows[first : first + ROWS_AT_ONCE]
                ids, ends = self._merge_rows([pieces[n] for n in rows], leaves)
                start = 0
                for n, end in zip(rows, ends):
                    found[n] = ids[start:end]
                    start = end
        return found

    def _merge_rows(self, pieces: list[bytes], leaves: int) -> tuple[bytes, list[int]]:
        """Merges pieces of fewer than ``leaves - 1`` bytes, one tree a row; the packed ids of all, and where each piece's end.

        Byte ``i`` of a piece has position ``i + 1``: the positions around a piece hold no token.
        """
        count = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, count)
        token = np.full((count, leaves), -1, np.int64)
        inside = np.arange(leaves) - 1
        inside = (inside >= 0) & (inside < sizes[:, None])
        token[inside] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(leaves) + 1, leaves - 1), (count, 1)).ravel()
        before = np.tile(np.maximum(np.arange(leaves) - 1, 0), (count, 1)).ravel()
        rank = np.full((count, leaves), NEVER, np.int64)
        rank[:, :-1] = self._ranks_of(token[:, :-1], token[:, 1:])
        tree = np.empty((count, 2 * leaves), np.int64)
        tree[:, leaves:] = rank * leaves + np.arange(leaves)
        for node in range(leaves - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        tree, token = tree.ravel(), token.ravel()
        rows = np.arange(count)
        while True:
            least = tree[rows * 2 * leaves + 1]
            rows, least = rows[least < NEVER * leaves], least[least < NEVER * leaves]
            if not len(rows):
                break
            base, i = rows * leaves, least % leaves
            gone = after[base + i]
            follows, leads = after[base + gone], before[base + i]
            token[base + i], token[base + gone] = least // leaves, -1
            after[base + i], before[base + follows] = follows, i
            node = np.concatenate([gone, i, leads])
            changed = np.concatenate([
                np.full(len(rows), NEVER),
                self._ranks_of(token[base + i], token[base + follows]),
                self._ranks_of(token[base + leads], token[base + i]),
            ])
            top = np.tile(rows * 2 * leaves, 3)
            tree[top + leaves + node] = changed * leaves + node
            node += leaves
            while node[0] > 1:
                node >>= 1
                tree[top + node] = np.minimum(tree[top + 2 * node], tree[top + 2 * node + 1])
        kept = token.reshape(count, leaves) >= 0
        return token[kept.ravel()].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()

    def _learn(self, words: set[str]) -> None:
        """Remembers the ids of new words."""
        split = {word: [piece.encode("utf-8") for piece in self._split(word)] for word in words}
        pieces = list({piece for parts in split.values() for piece in parts})
        ids = dict(zip(pieces, self.merge_pieces(pieces)))
        for word, parts in split.items():
            self._memo[word] = b"".join(map(ids.__getitem__, parts))

    def encode_batch(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, in order."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(WORDS.findall(text))
            chars += len(text)
            if chars >= BATCH_CHARS:
                yield from self._encode_words(waiting)
                waiting, chars = [], 0
        yield from self._encode_words(waiting)

    def _encode_words(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self._memo) > MEMO_WORDS:
            self._memo.clear()
        counts = Counter(chain.from_iterable(texts))
        new = set(counts).difference(self._memo)
        self._learn(new)
        rows = [np.frombuffer(b"".join(map(self._memo.__getitem__, words)), np.int32) for words in texts]
        for word in new:
            if counts[word] == 1:
                del self._memo[word]
        yield from rows

    def encode(self, text: str) -> list[int]:
        """Token ids of one text."""
        return next(self.encode_batch([text])).tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._tokens.__getitem__, ids))


def _id_lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows) if rows else np.zeros(0, np.int32))


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in order, cut into arrays that hold less than ``BATCH_CHARS`` bytes after their first text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // BATCH_CHARS)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def encode_column(codec, text: Column) -> Column:
    """Token ids (``array<int>``) of a text column; a null text has the ids of an empty one. ``codec`` is a broadcast."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return _id_lists(list(codec.value.encode_batch(t.as_py() or "" for t in texts)))

    return encode(text)


def decode_column(codec, ids: Column) -> Column:
    """The bytes (``binary``) that a column of token ids stands for; null ids give no bytes."""

    @F.arrow_udf(BinaryType())
    def decode(lists: pa.Array) -> pa.Array:
        decoder = codec.value
        flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([decoder.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return decode(ids)


def encode_texts(docs: DataFrame, ranks_path: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in column ``ids``.

    Null and empty texts have no ids. All other columns stay as they are; a
    column already called ``ids`` is replaced. The rank table is read by the
    driver (its size does not depend on the data) and broadcast.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path or default_ranks_path())))
    return docs.withColumn(ids, encode_column(codec, F.col(text)))


def decode_ids(docs: DataFrame, ranks_path: str | None = None, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that its token ids stand for in column ``decoded`` (replaced if it exists)."""
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path or default_ranks_path())))
    return docs.withColumn(decoded, decode_column(codec, F.col(ids)))


def code_texts(
    docs: DataFrame, ranks_path: str | None = None, text: str = "text", ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """:func:`encode_texts` and :func:`decode_ids` in one pass, for checking the ids while writing them.

    Two separate columns would make Spark encode every text twice. A worker
    hands back the ids and bytes of about ``BATCH_CHARS`` at a time, so it never
    holds those of a whole Arrow batch of long texts.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(read_ranks(ranks_path or default_ranks_path())))
    both = StructType().add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())

    @F.arrow_udf(both)
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = codec.value
        for texts in chain.from_iterable(map(_parts, batches)):
            rows = list(coder.encode_batch(t.as_py() or "" for t in texts))
            read = pa.array([coder.decode(r.tolist()) for r in rows], pa.binary())
            yield pa.StructArray.from_arrays([_id_lists(rows), read], ["ids", "decoded"])

    return docs.withColumn("_coded", code(text)).withColumns({ids: F.col("_coded.ids"), decoded: F.col("_coded.decoded")}).drop("_coded")
