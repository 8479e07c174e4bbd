"""Byte-pair encoding of whole texts in linear time, and decoding.

A text is cut into word-like parts by the vocabulary's pattern.  For each part
an Aho-Corasick automaton over the tokens gives the longest token at every
position.  The encoder takes the longest token that may stand next to the one
before it, tries its next shorter prefix where it may not, and steps back when
none fits.  Two tokens may stand side by side if the merge rules never join
across their border; that is remembered in a table of pairs.  The result is
exactly what applying the merges in order gives.  All parts that are new in
some texts take these steps side by side, as arrays.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import quoted

# How byte-level vocabularies cut text before merging.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for ASCII text, where plain character classes do.
ASCII_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
# And for text of Western European letters, whose letters and numbers beyond ASCII are these.
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
LATIN_PARTS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s\x1c-\x1f{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+")
MEMO_PARTS = 200_000  # parts that a worker remembers, in each of two generations
MEMO_PAIRS = 400_000  # pairs of tokens of which it knows whether they may stand side by side
MEMO_LETTERS = 64  # longer parts are rare, and would fill the memory
PAIR_BITS = 20  # places for pairs that arrays of parts look up, as a power of two
FEW = 24  # so many parts are encoded faster one by one
CHUNK_LETTERS = 1 << 20  # text encoded at once, but for longer single texts
PIECE = 1 << 22  # tokens decoded at once


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(other)}}


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
        return True
    except UnicodeEncodeError:
        return False


class Parts(dict):
    """Tokens of the parts seen lately, as the bytes of 32-bit numbers; new parts are encoded when they are asked for.

    When it is full, the parts become the older generation, and those that are asked for again come back."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        super().__init__()
        self.encode, self.older = encode, {}

    def tokens_of(self, parts: list[str]) -> list[bytes]:
        """The tokens of each of these different parts."""
        found = list(map(self.get, parts))
        absent = [i for i, tokens in enumerate(found) if tokens is None]
        for i in absent:
            found[i] = self.older.get(parts[i])
        new = [i for i in absent if found[i] is None]
        for i, tokens in zip(new, self.encode([parts[i] for i in new])):
            found[i] = tokens
        for i in absent:
            if len(parts[i]) <= MEMO_LETTERS:
                if len(self) >= MEMO_PARTS:
                    self.older = dict(self)
                    self.clear()
                self[parts[i]] = found[i]
        return found


class BytePairs:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        letters = byte_letters()
        raw = {name: bytes(letters[c] for c in name) for name in data["model"]["vocab"]}
        ids = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.rank, self.parents = {}, {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in ids:
                a, b, new = ids[left], ids[right], ids[left + right]
                self.rank[a, b] = rank
                self.parents.setdefault(new, (a, b, rank))
        spelled = {i: raw[name] for name, i in ids.items() if name not in self.special}
        spelled |= {i: name.encode() for name, i in self.special.items()}
        self.bytes = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        by_bytes = {raw[name]: i for name, i in ids.items() if name not in self.special}
        usable = {t: i for t, i in by_bytes.items() if len(t) == 1 or i in self.parents}
        self.shorter = {i: next((usable[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in usable), None)
                        for t, i in usable.items()}
        # Reversed tokens: a match that ends at a place of the reversed text starts there in the text.
        # Arrays of parts look up tokens of one and two bytes in a table, and need only the matches of longer ones.
        self.automaton, self.long_automaton = ahocorasick.Automaton(), ahocorasick.Automaton()
        self.opening = np.full((256, 257), -1)  # by a byte and the next one, or 256 at the end
        for t, i in usable.items():
            self.automaton.add_word(t[::-1].decode("latin-1"), i)
            if len(t) == 1:
                self.opening[t[0]] = np.where(self.opening[t[0]] < 0, i, self.opening[t[0]])
            elif len(t) == 2:
                self.opening[t[0], t[1]] = i
            else:
                self.long_automaton.add_word(t[::-1].decode("latin-1"), i)
        self.automaton.make_automaton()
        if len(self.long_automaton):
            self.long_automaton.make_automaton()
        self.fits_memo: dict[int, bool] = {}
        self.parts = Parts(self.encode_parts)
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.lengths = list(map(len, self.bytes))
        self._as_arrays()
        self.offsets = np.r_[0, np.cumsum(self.lengths)]
        self.blob = np.frombuffer(b"".join(self.bytes), np.uint8)

    def _as_arrays(self) -> None:
        """The tables again for many parts at once, with -1 for what is not there."""
        self.sizes = np.array(self.lengths)
        self.next_shorter = np.full(len(self.bytes), -1)
        for token, short in self.shorter.items():
            self.next_shorter[token] = -1 if short is None else short
        self.halves = np.full((3, len(self.bytes)), -1)  # left and right half of each token, and the rank of their merge
        for token, made in self.parents.items():
            self.halves[:, token] = made
        pairs = np.array([(a << 32 | b, rank) for (a, b), rank in self.rank.items()] + [(1 << 62, 0)])
        self.merged, self.merge_rank = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.known_pairs = np.full(1 << PAIR_BITS, -1)

    def fits(self, a: int, b: int) -> bool:
        """Whether the merges leave ``a`` and ``b`` apart when they stand side by side."""
        # Undo the merges on both sides, latest first.  At each stage the two tokens at the border
        # exist together; if their own merge would come before the next one undone, the border goes.
        limit = float("inf")
        while True:
            if self.rank.get((a, b), float("inf")) < limit:
                return False
            up, down = self.parents.get(a), self.parents.get(b)
            if up is None and down is None:
                return True
            if down is None or up is not None and up[2] > down[2]:
                limit, a = up[2], up[1]
            else:
                # Equal merges happen from left to right, so the right one is undone first and ties with the border.
                limit, b = down[2] + 1, down[0]

    def may_follow(self, a: int, b: int) -> bool:
        """:meth:`fits`, remembered."""
        pair = a << 32 | b
        found = self.fits_memo.get(pair)
        if found is None:
            if len(self.fits_memo) >= MEMO_PAIRS:
                self.fits_memo.clear()
            found = self.fits_memo[pair] = self.fits(a, b)
        return found

    def all_fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`fits` for each pair of two arrays."""
        out, live = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), 1 << 62)
        while len(live):
            pair = a << 32 | b
            at = np.searchsorted(self.merged, pair)
            joined = (self.merged[at] == pair) & (self.merge_rank[at] < limit)
            out[live[joined]] = False
            up, down = self.halves[2][a], self.halves[2][b]
            on = ~joined & ((up >= 0) | (down >= 0))
            live, a, b, up, down = live[on], a[on], b[on], up[on], down[on]
            left = up > down
            limit = np.where(left, up, down + 1)
            a, b = np.where(left, self.halves[1][a], a), np.where(left, b, self.halves[0][b])
        return out

    def all_may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`all_fit`, remembered: each pair has one place, which the last to come holds."""
        pair = a << 32 | b
        place = ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        known = self.known_pairs[place]
        new = np.flatnonzero(known >> 1 != pair)
        if len(new):
            known[new] = pair[new] << 1 | self.all_fit(a[new], b[new])
            self.known_pairs[place[new]] = known[new]
        return known & 1 == 1

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Tokens of several parts, as the bytes of 32-bit numbers: the steps of :meth:`encode_part`, for all at once."""
        alone = lambda part: array("i", self.encode_part(part)).tobytes()
        short = [p for p in parts if len(p) <= MEMO_LETTERS]
        if len(short) <= FEW:
            return list(map(alone, parts))
        if len(short) < len(parts):
            done = iter(self.encode_parts(short))
            return [next(done) if len(p) <= MEMO_LETTERS else alone(p) for p in parts]
        # The parts stand end to end, with a letter between them that no token has.
        data = [p.encode("utf-8", "surrogatepass").decode("latin-1") for p in parts]
        text = "\u0100".join(data)
        found = self.long_automaton.iter(text[::-1]) if len(self.long_automaton) else ()
        matches = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2)[::-1]
        letters = np.frombuffer((text + "\u0100").encode("utf-16-le"), np.uint16)
        longest = np.r_[self.opening[np.minimum(letters[:-1], 255), letters[1:]], -1]  # what it says between parts is never used
        longest[len(text) - 1 - matches[:, 0]] = matches[:, 1]  # the longest match of a place comes last, and stays
        ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)) + 1) - 1
        starts = np.r_[0, ends[:-1] + 1]
        before = np.full(len(text) + 1, -1)  # the token that ends at each place
        dead = np.zeros(len(text) + 1, bool)  # places from which no way leads to the end
        which, at, token = np.arange(len(parts)), starts, longest[starts]
        while len(which) > FEW:
            last, stuck = before[at], token < 0
            after = at + self.sizes[token]
            good = ~stuck & ~dead[np.where(stuck, at, after)]
            ask = np.flatnonzero(good & (last >= 0))
            good[ask] = self.all_may_follow(last[ask], token[ask])
            before[after[good]] = token[good]
            dead[at[stuck]] = True
            at = np.where(good, after, np.where(stuck, at - self.sizes[last], at))
            token = np.where(good, longest[at], self.next_shorter[np.where(stuck, last, token)])
            on = at < ends[which]
            which, at, token = which[on], at[on], token[on]
        for i in which.tolist():
            tokens = np.array(self.encode_part(parts[i]))
            before[starts[i] + np.cumsum(self.sizes[tokens])] = tokens
        # Back from the ends, over the tokens that stayed.
        used, which, at = np.zeros(len(text) + 1, bool), np.arange(len(parts)), ends
        while len(which):
            used[at] = True
            at = at - self.sizes[before[at]]
            on = at > starts[which]
            which, at = which[on], at[on]
        tokens = before[used].astype(np.int32).tobytes()
        borders = [0, *(4 * np.cumsum(used)[ends]).tolist()]
        return [tokens[a:b] for a, b in zip(borders, borders[1:])]

    def encode_part(self, part: str) -> tuple[int, ...]:
        """Tokens of one part of a text, by longest match with steps back."""
        data = part.encode("utf-8", "surrogatepass")
        size, lengths, memo = len(data), self.lengths, self.fits_memo
        # Matches with one end come longest first, so taken backwards the longest stays.
        found = list(self.automaton.iter(data[::-1].decode("latin-1")))
        found.reverse()
        longest = dict(found)
        token = longest[size - 1]
        tokens, left = [token], size - lengths[token]
        while left:  # most parts need no step back
            after = longest[left - 1]
            fits = memo.get(token << 32 | after)
            if not (self.may_follow(token, after) if fits is None else fits):
                return self._with_steps_back(size, longest, tokens, size - left)
            tokens.append(after)
            left -= lengths[after]
            token = after
        return tuple(tokens)

    def _with_steps_back(self, size: int, longest: dict[int, int], tokens: list[int], at: int) -> tuple[int, ...]:
        """Goes on where the longest token at ``at`` does not fit behind ``tokens``."""
        lengths, shorter, memo = self.lengths, self.shorter, self.fits_memo
        dead = bytearray(size + 1)  # places from which no way leads to the end
        token, before = shorter[longest[size - 1 - at]], tokens[-1]
        while at < size:
            if token is None:
                dead[at] = 1
                token = tokens.pop()
                at -= lengths[token]
                token, before = shorter[token], tokens[-1] if tokens else None
                continue
            after = at + lengths[token]
            if not dead[after]:
                fits = before is None or memo.get(before << 32 | token)
                if fits or fits is None and self.may_follow(before, token):
                    tokens.append(token)
                    at, before = after, token
                    token = longest.get(size - 1 - at)
                    continue
            token = shorter[token]
        return tuple(tokens)

    def parts_of(self, text: str) -> list[str]:
        """The parts that a text is cut into, names of special tokens in it among them."""
        pieces = self.split.split(text) if self.split else [text]
        out: list[str] = []
        for i, piece in enumerate(pieces):
            pattern = ASCII_PARTS if piece.isascii() else LATIN_PARTS if _is_latin(piece) else PARTS
            out += [piece] if i % 2 else pattern.findall(piece)
        return out

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of several texts one after the other, and how many each has.

        Each different part is looked up once; its tokens are then copied to all its places."""
        cut = [self.parts_of(t) for t in texts]
        parts = pa.array(chain.from_iterable(cut), pa.string(), size=sum(map(len, cut))).dictionary_encode()
        # Texts are cut at the names of special tokens, so no other part can equal one.
        special = {name: array("i", [i]).tobytes() for name, i in self.special.items()}
        different = parts.dictionary.to_pylist()
        found = self.parts.tokens_of([p for p in different if p not in special])
        if len(found) < len(different):
            plain = iter(found)
            found = [special.get(p) or next(plain) for p in different]
        tokens = np.frombuffer(b"".join(found), np.int32)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = parts.indices.to_numpy()
        lengths, starts = size[which], (np.cumsum(size) - size)[which]
        ends = np.cumsum(lengths)
        ids = tokens[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        borders = np.r_[0, ends][np.cumsum([0, *map(len, cut)])]
        return ids, np.diff(borders)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; the names of special tokens in it become those tokens."""
        return self.encode_texts([text])[0].tolist()

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        done = []
        for start in range(0, len(ids), PIECE):
            part = ids[start:start + PIECE]
            first, lengths = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            shift = np.repeat(first - np.cumsum(lengths) + lengths, lengths)
            done.append(self.blob[shift + np.arange(len(shift))].tobytes())
        return b"".join(done).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder_of(vocabulary: str) -> BytePairs:
    """The coder of a vocabulary, which a worker keeps from task to task with the parts it has seen."""
    return BytePairs(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file's content; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` plus the token ids of each text; null and empty texts have none.  ``ids`` replaces a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        coder = coder_of(shared.value)
        found, held, letters = [coder.encode_texts([])], [], 0
        for text in texts:
            held.append(text.as_py() or "")
            letters += len(held[-1])
            if letters >= CHUNK_LETTERS:
                found.append(coder.encode_texts(held))
                held, letters = [], 0
        found.append(coder.encode_texts(held))
        offsets = np.cumsum(np.concatenate([[0], *(n for _, n in found)]), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([ids for ids, _ in found])))

    return docs.withColumn(ids, encoded(quoted(text)))


def decode(rows: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` plus the text of its token ids; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decoded(tokens: pa.Array) -> pa.Array:
        coder = coder_of(shared.value)
        flat, at = tokens.flatten().to_numpy(), np.r_[0, np.cumsum(tokens.value_lengths().fill_null(0).to_numpy())]
        return pa.array([coder.decode(flat[a:b]) for a, b in zip(at[:-1], at[1:])], pa.string())

    return rows.withColumn(text, decoded(quoted(ids)))
