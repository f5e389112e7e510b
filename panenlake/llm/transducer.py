"""Byte-level BPE as a finite-state transducer, and decoding with a UTF-8 state machine.

Merges settle a token only once the bytes after it rule out another split. The
transducer reads a word byte by byte and remembers every way in which its last
bytes may still grow into a token. Such sets of ways are the states of a
deterministic machine, which says for each byte which token ends there if the
word does. Read back from the word's end, these tokens are its ids: each one's
length leads to the one before it. States and moves are made when a text first
needs them.

Most words of a corpus need only moves that are there already. These are also kept
as arrays, by which all such words of a batch are read at once, byte by byte.

Texts are coded where they are read: nothing is shuffled, and a task keeps only
bounded tables besides its batch.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.llm.word_ids import pieces
from panenlake.llm.words import gather, grouped, in_chunks, text_bytes

#: Rank file of a public byte-level vocabulary, and the pattern whose matches are encoded one by one.
RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries that a worker's tables hold.
MOST_STATES, MOST_WORDS = 200_000, 150_000
#: A full table of states starts anew once so many times its size were missing from it, since texts then differ from those that filled it.
MOST_MISSES = 10
#: Longer words, in bytes, are read by themselves and not remembered.
LONG_WORD = 100
#: Text that is coded together, so that its repeated words are coded once.
CHUNK_BYTES = 8 << 20
#: Two numbers share one: the lower half's bits.
_HALF, _LOW = 32, (1 << 32) - 1
RESULT = "doc_id long, n_tokens long, ids array<int>, decoded binary"


class _Runs:
    """Many runs of numbers, end to end: where each starts in ``values``, and its size."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray, starts: np.ndarray | None = None):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes if starts is None else starts

    @classmethod
    def of(cls, runs: list, kind: type) -> _Runs:
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        return cls(np.fromiter(chain.from_iterable(runs), kind, int(sizes.sum())), sizes)

    def at(self, place: np.ndarray) -> _Runs:
        """The runs that ``place`` names, in its order."""
        sizes = self.sizes[place]
        return _Runs(gather(self.values, self.starts[place], sizes), sizes)

    def joined(self, counts: np.ndarray) -> _Runs:
        """Neighbouring runs made one, so many at a time; the runs must lie end to end."""
        ends = np.concatenate([[0], np.cumsum(self.sizes)])
        return _Runs(self.values, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])]))


class _Moves:
    """The transducer's moves as arrays, to read many words at once."""

    def __init__(self, moves: dict[int, int], sizes: np.ndarray):
        known = np.fromiter(moves.values(), np.int64, len(moves))
        self.count, self._sizes = len(moves), sizes
        self._keys = pd.Index(np.fromiter(moves, np.int64, len(moves)))
        # The last entries are for moves that are not found: they lead to a state that no move leaves.
        self._after, self._token = np.append(known >> _HALF, 1 << _HALF), np.append(known & _LOW, 0).astype(np.int32)

    def read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[_Runs, np.ndarray]:
        """The ids of the words ``data[start:end]``, given in order, and which words have none since they need other moves."""
        sizes = ends - starts
        order = np.argsort(-sizes, kind="stable")  # words that have a next byte stay in front
        state, tokens, begin = np.zeros(len(sizes), np.int64), np.zeros(len(data), np.int32), starts[order]
        for i, n in enumerate((len(sizes) - np.cumsum(np.bincount(sizes)))[:-1].tolist()):
            at = begin[:n] + i
            move = self._keys.get_indexer(state[:n] << 8 | data[at])
            tokens[at], state[:n] = self._token[move], self._after[move]
        whole = order[state < 1 << _HALF]
        at, begin, used = ends[whole] - 1, starts[whole], np.zeros(len(data), bool)
        while len(at):
            used[at] = True
            at = at - self._sizes[tokens[at]]
            more = at >= begin
            at, begin = at[more], begin[more]
        total = np.concatenate([[0], np.cumsum(used)])
        return _Runs(tokens[used], total[ends] - total[starts]), np.sort(order[state == 1 << _HALF])


class Transducer:
    """Token ids of single words, from a table of token bytes and their merge ranks.

    A way is a number: one more than the last whole token (0 for none), and in the
    lower half the beginning of a token that the bytes since then make up.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self._ranks = ranks
        self._sizes = np.array([len(self.pieces.get(i, b"")) for i in range(max(self.pieces) + 1)])
        begun = {b"": 0}
        for piece in ranks:
            for n in range(1, len(piece) + 1):
                begun.setdefault(piece[:n], len(begun))
        #: For every beginning of a token: the token that it is itself, if any; longer ones by their next byte; and whether there are any.
        self._whole = [ranks.get(piece) for piece in begun]
        self._longer = {begun[piece[:-1]] << 8 | piece[-1]: number for piece, number in begun.items() if piece}
        self._grows = {key >> 8 for key in self._longer}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._restart()

    def _restart(self) -> None:
        self._start = tuple([0])  # one way: no token yet, and none begun
        self._states: dict[tuple, int] = {self._start: 0}
        self._ways = [self._start]
        #: From a state and a byte to the next state and, in the lower half, the token that ends there.
        self._moves: dict[int, int] = {}
        self._arrays: _Moves | None = None
        self._missed = 0

    def _split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; None for a single byte."""
        if token not in self._halves:
            word = self.pieces[token]
            parts = [word[i : i + 1] for i in range(len(word))]
            while len(parts) > 2:  # the lowest rank first, the leftmost of equal ones
                _, at = min((self._ranks.get(a + b, len(self._ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border of two tokens side by side.

        Undoes the merges beside the border, the latest first, and looks for two
        neighbours that would have merged before either was used up.
        """
        never = len(self._ranks)
        left_used = right_used = never
        while True:
            rank = self._ranks.get(self.pieces[left] + self.pieces[right], never)
            if rank < left_used and rank <= right_used and rank < never:
                return False
            halves, others = self._split(left), self._split(right)
            if halves and (not others or left > right):
                left_used, left = left, halves[1]
            elif others:
                right_used, right = right, others[0]
            else:
                return True

    def _grow(self, ways: tuple, byte: int) -> tuple[tuple, int]:
        """The ways after one more byte, and the token that ends with it."""
        after, whole = [], []
        for way in ways:
            begun = self._longer.get((way & _LOW) << 8 | byte)
            if begun is not None:
                if self._whole[begun] is not None:
                    whole.append((way >> _HALF, self._whole[begun]))
                if begun in self._grows:
                    after.append(way >> _HALF << _HALF | begun)
        # Exactly one way ends a token here, so the last one needs no look.
        token = next((token for last, token in whole[:-1] if not last or self._stay_apart(last - 1, token)), whole[-1][1])
        return (*after, token + 1 << _HALF), token

    def _remember(self, state: int, byte: int, ways: tuple, token: int) -> int:
        """The number of the state that a move leads to, or -1 if there is no room for it."""
        after = self._states.get(ways)
        if after is None:
            if len(self._states) >= MOST_STATES:
                self._missed += 1
                return -1
            after = self._states[ways] = len(self._ways)
            self._ways.append(ways)
        if state >= 0:
            self._moves[state << 8 | byte] = after << _HALF | token
        return after

    def encode(self, word: bytes) -> list[int]:
        if self._missed > MOST_MISSES * MOST_STATES:
            self._restart()
        state, ways, tokens = 0, self._start, []
        for byte in word:
            move = self._moves.get(state << 8 | byte)
            if move is None:  # not met before
                ways, token = self._grow(self._ways[state] if state >= 0 else ways, byte)
                state = self._remember(state, byte, ways, token)
            else:
                state, token = move >> _HALF, move & _LOW
            tokens.append(token)
        ids, at = [], len(word)
        while at:
            ids.append(tokens[at - 1])
            at -= len(self.pieces[ids[-1]])
        return ids[::-1]

    def read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[_Runs, np.ndarray]:
        """The ids of many words by the moves made so far, and which words are left for ``encode``."""
        if self._arrays is None or len(self._moves) > self._arrays.count * 17 // 16:  # made anew only for a good many moves
            self._arrays = _Moves(self._moves, self._sizes)
        return self._arrays.read(data, starts, ends)


class Decoder:
    """Text of token ids as they come, whose pieces may end inside a character.

    The state is the bytes of an unfinished character. Bytes that are no UTF-8
    become the replacement character, as in ``bytes.decode(errors="replace")``.
    """

    def __init__(self, pieces: dict[int, bytes]):
        self._pieces, self._states = pieces, {}
        self._bytes = _Runs.of([pieces.get(i, b"") for i in range(max(pieces) + 1)], np.uint8)

    def _state(self, open_bytes: bytes) -> dict:
        """Moves from a state: for each token met there, its text and the next state's moves."""
        return self._states.setdefault(open_bytes, {None: open_bytes})

    def _move(self, moves: dict, token: int) -> tuple[str, dict]:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        machine.setstate((moves[None], 0))
        text = machine.decode(self._pieces[token])
        moves[token] = move = text, self._state(machine.getstate()[0])
        return move

    def decode(self, ids) -> str:
        """The text of one document's ids."""
        texts, moves = [], self._state(b"")
        for token in ids:
            text, moves = moves.get(token) or self._move(moves, token)
            texts.append(text)
        return "".join(texts) + moves[None].decode(errors="replace")

    def decode_all(self, runs: _Runs) -> _Runs:
        """The text of each run of ids in UTF-8. Runs whose bytes are whole characters need no further care."""
        pieces = self._bytes.at(runs.values)
        texts = pieces.joined(runs.sizes)
        try:
            texts.values.tobytes().decode()
            whole = not np.any(texts.values[texts.starts[texts.sizes > 0]] & 0xC0 == 0x80)
        except UnicodeDecodeError:
            whole = False
        if whole:
            return texts
        ends = np.cumsum(runs.sizes)
        return _Runs.of([self.decode(runs.values[a:b].tolist()).encode() for a, b in zip((ends - runs.sizes).tolist(), ends.tolist())], np.uint8)


class Coder:
    """A vocabulary file at work: splits texts, remembers frequent words, encodes and decodes."""

    def __init__(self, path: str, pattern: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._transducer = Transducer(ranks)
        self._decoder = Decoder(self._transducer.pieces)
        self._pattern = regex.compile(pattern)
        self._words: dict[str, list[int]] = {}
        self._older: dict[str, list[int]] = {}

    def _code(self, word: str) -> list[int]:
        """Ids of a word that needs other moves than those in the arrays; words still in use pass over from the older table."""
        ids = self._words.get(word)
        if ids is None:
            ids = self._older.get(word)
            if ids is None:
                ids = self._transducer.encode(word.encode())
            if len(self._words) > MOST_WORDS:
                self._words, self._older = {}, self._words
            if len(word) < LONG_WORD:
                self._words[word] = ids
        return ids

    def _code_all(self, words: pa.Array) -> _Runs:
        """Ids of each word of a column without repeats."""
        data, at = text_bytes(words)
        sizes = np.diff(at)
        short = np.flatnonzero(sizes < LONG_WORD)
        read, unread = self._transducer.read(data, at[:-1][short], at[1:][short])
        alone = np.concatenate([np.flatnonzero(sizes >= LONG_WORD), short[unread]])
        others = _Runs.of([self._code(word) for word in words.take(pa.array(alone)).to_pylist()], np.int32)
        starts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[short], counts[short] = read.starts, read.sizes
        starts[alone], counts[alone] = others.starts + len(read.values), others.sizes
        return _Runs(np.concatenate([read.values, others.values]), counts, starts)

    def encode(self, text: str) -> list[int]:
        return self.code(pa.array([text]))[1].tolist()

    def decode(self, ids) -> str:
        return self._decoder.decode(ids)

    def code(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Encode and decode a column: where each text's ids start (and the last end), the ids end to end, and decoded texts.

        Each distinct stretch is encoded and decoded once, then put in its places.
        """
        stretches = pieces(texts, True)
        _, first, place = grouped(stretches.hashes)
        raw = stretches.data.tobytes()
        found = [self._pattern.findall(raw[a:b].decode()) for a, b in zip(stretches.starts[first].tolist(), stretches.ends[first].tolist())]
        words = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
        known = self._code_all(words.dictionary).at(words.indices.to_numpy()).joined(np.fromiter(map(len, found), np.int64, len(found)))
        per_text = stretches.counts
        ids, decoded = known.at(place).joined(per_text), self._decoder.decode_all(known).at(place).joined(per_text)
        text, ends = decoded.values.tobytes(), np.cumsum(decoded.sizes)
        return (np.concatenate([[0], np.cumsum(ids.sizes)]), ids.values,
                [text[a:b] for a, b in zip((ends - decoded.sizes).tolist(), ends.tolist())])


@lru_cache(maxsize=2)
def coder(path: str, pattern: str = SPLIT_PATTERN) -> Coder:
    """The coder of a rank file, made once for each worker."""
    return Coder(path, pattern)


def encode_and_decode(docs: DataFrame, path: str, text: str = "text", doc_id: str = "doc_id",
                      pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text, and the UTF-8 bytes that they decode to: doc_id, n_tokens, ids, decoded.

    ``path`` is a file of token bytes (base64) and ranks that every executor can
    read. A null text counts as an empty one and has no ids. Rows with a null or
    repeated id are kept as they are; other columns are ignored. The ids of one
    text are held together in its task, however long it is.
    """

    def code(batches):
        own = coder(path, pattern)
        gc.disable()  # it would walk through the transducer's tables time and again
        for batch in in_chunks(batches, "text", CHUNK_BYTES):
            at, ids, decoded = own.code(batch.column(1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_tokens": pa.array(np.diff(at)),
                "ids": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids)), "decoded": pa.array(decoded, pa.binary()),
            })
        gc.enable()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(code, RESULT)


def byte_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded with the public ranks in TOKENIZER_DIR; ids and bytes as SHA-256 digests."""
    coded = encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return coded.select("doc_id", "n_tokens", F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
