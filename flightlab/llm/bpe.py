"""Byte-level BPE encoding and decoding by speculation and verification.

Encoding a word merges its bytes in rank order, which is slow one merge at a time.  Here a
greedy longest match proposes the tokens of many words at once.  A proposal equals the exact
result when no two neighbouring tokens would have merged across their border while they were
being built; that test runs on all neighbouring pairs as arrays.  Only words that fail it are
merged step by step.

``encode`` and ``decode`` return Spark columns.  A null text encodes to no ids, null ids decode
to the empty string.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlab.llm.hashing import stretch_hashes, text_slices

#: The split of text into words that this family of vocabularies is defined with.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct stretches of text that a process remembers, about 50 bytes each.
CACHE_ENTRIES = 2_000_000
#: Pairs of tokens whose compatibility a process remembers.
PAIR_ENTRIES = 1_000_000
NEVER = 1 << 40


def byte_alphabet() -> dict[str, int]:
    """Printable stand-ins of the 256 bytes: printable Latin-1 bytes stand for themselves, the rest follow from 256."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 text can be cut so that each part splits into the same words as in its place.

    Marked are a space, unless white space stands on both sides of it; ASCII punctuation or a line
    end after an ASCII letter; and a letter after a lone line end.  Characters that may be white
    space beyond ASCII count as white space.
    """
    padded = np.concatenate([np.full(3, 10, dtype=np.uint8), data, np.full(1, 10, dtype=np.uint8)])
    kinds = np.zeros(256, dtype=np.uint8)   # 1: white space, 2: may begin white space, 4: letter, 8: other ASCII
    kinds[:128] = 8
    kinds[[*range(9, 14), *range(28, 33)]] = 1
    kinds[[0xC2, 0xE1, 0xE2, 0xE3]] = 2
    kinds[[*range(65, 91), *range(97, 123)]] = 4
    kinds[48:58] = 16
    kind = kinds[padded]
    before2, before, here, after = kind[1:-3], kind[2:-2], kind[3:-1], kind[4:]
    cuts = (before == 4) & ((here == 8) | (data == 10)) | (here == 4) & (padded[2:-2] == 10) & (before2 >= 4)
    spaces = np.flatnonzero(data == 32)
    wide = (before[spaces] == 0) & ((before2[spaces] == 2) | (kind[:-4][spaces] == 2)) | (before[spaces] == 2)
    cuts[spaces] = ~(((before[spaces] == 1) | wide) & ((after[spaces] & 3) > 0))
    return cuts


class BpeCodec:
    """One vocabulary file with the tables that both directions need; made once per Python worker."""

    def __init__(self, path: str, speculate: bool = True):
        self.speculate = speculate
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_split = (re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
                              if self.special else None)
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for text, i in vocab.items():
            self.token_bytes[i] = bytes(alphabet[c] for c in text) if i not in self.special.values() else text.encode()
        for text, i in self.special.items():
            self.token_bytes[i] = text.encode()
        self.lengths = np.array([len(b) for b in self.token_bytes], dtype=np.int64)
        self.size = size
        # For each token made by a merge: its two parts and the merge's rank; single bytes have none.
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank = np.full(size, -1)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for r, pair in enumerate(merges):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, ab = vocab[a], vocab[b], vocab[a + b]
            self.ranks.setdefault((a, b), (r, ab))
            if self.rank[ab] < 0:
                self.left[ab], self.right[ab], self.rank[ab] = a, b, r
        codes = np.array([a * size + b for a, b in self.ranks], dtype=np.int64)
        order = np.argsort(codes)
        self.pair_codes = codes[order]
        self.pair_ranks = np.array([r for r, _ in self.ranks.values()], dtype=np.int64)[order]
        made = np.flatnonzero(self.rank >= 0)
        # A token can stand for its bytes only if no earlier merge breaks up the way it was made.
        self.sound = np.ones(size, dtype=bool)
        self.sound[made] = ~self.crossing(self.left[made], self.right[made], self.rank[made])
        for t in made[np.argsort(self.rank[made])]:
            self.sound[t] &= self.sound[self.left[t]] and self.sound[self.right[t]]
        self.matcher = ahocorasick.Automaton()
        for i, b in enumerate(self.token_bytes):
            if b and i not in self.special.values():
                self.matcher.add_word(b.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.forget_pairs()
        # Merges word by word in rank order; ids rise with the rank in this kind of vocabulary.
        self.merger = tiktoken.Encoding("words", pat_str=r"[\s\S]+", special_tokens={}, mergeable_ranks={
            b: i for i, b in enumerate(self.token_bytes) if b and i not in self.special.values()})
        self.forget()

    def crossing(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether some merge ranked before ``limit`` joins the border of each pair of tokens.

        The border is touched by the last part, at every depth, of the left token and by the first
        part of the right one.  Each part exists until the merge that swallows it, and merges run
        in rank order, so two parts join if their merge ranks before both ends.  On equal ranks the
        leftmost place merges first.
        """
        found = np.zeros(len(left), dtype=bool)
        rows, x, x_end = np.arange(len(left)), left, limit
        while len(rows):
            at, y, a, a_end, y_end = rows, right[rows], x, x_end, limit[rows]
            first = True
            while len(at):
                code = a * self.size + y
                place = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
                merge = np.where(self.pair_codes[place] == code, self.pair_ranks[place], NEVER)
                found[at[(merge < a_end) & ((merge < y_end) if first else (merge <= y_end))]] = True
                go = (self.left[y] >= 0) & ~found[at]
                y_end, y, at, a, a_end = self.rank[y][go], self.left[y][go], at[go], a[go], a_end[go]
                first = False
            go = (self.right[x] >= 0) & ~found[rows]
            x_end, x, rows = self.rank[x][go], self.right[x][go], rows[go]
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        if not self.speculate:
            return [array("I", ids).tobytes() for ids in map(self.merger.encode_ordinary, words)]
        raw = [w.encode() for w in words]
        sizes = np.array([len(b) for b in raw], dtype=np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        # Between the words stands a character that no token contains.
        ends, ids = np.array(list(self.matcher.iter_long("Ā".join(b.decode("latin-1") for b in raw)))).T
        owner = np.searchsorted(starts, ends, side="right") - 1
        good = np.bincount(owner, weights=self.lengths[ids], minlength=len(raw)) == sizes
        good[owner[~self.sound[ids]]] = False
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        codes = ids[inside] * self.size + ids[inside + 1]
        distinct, back = np.unique(codes, return_inverse=True)
        new = distinct[self.pair_keys[np.searchsorted(self.pair_keys, distinct)] != distinct]
        if len(new):
            if len(self.pair_keys) > PAIR_ENTRIES:
                self.forget_pairs()
                new = distinct
            clash = self.crossing(new // self.size, new % self.size, np.full(len(new), NEVER))
            place = np.searchsorted(self.pair_keys, new)
            self.pair_keys, self.pair_clashes = np.insert(self.pair_keys, place, new), np.insert(self.pair_clashes, place, clash)
        clash = self.pair_clashes[np.searchsorted(self.pair_keys, distinct)]
        good[owner[inside[clash[back]]]] = False
        cuts = np.searchsorted(owner, np.arange(len(raw) + 1)) * 4
        flat, cuts = ids.astype("<u4").tobytes(), cuts.tolist()
        return [flat[cuts[i]:cuts[i + 1]] if ok else array("I", self.merger.encode_ordinary(words[i])).tobytes()
                for i, ok in enumerate(good.tolist())]

    def forget_pairs(self) -> None:
        """Empty the table of tested pairs; its last entry is above every pair."""
        self.pair_keys, self.pair_clashes = np.array([np.iinfo(np.int64).max]), np.zeros(1, dtype=bool)

    def learn(self, pieces: list[str]) -> list[bytes]:
        """The ids of stretches of text that the split into words treats like texts of their own."""
        out = [b""] * len(pieces)
        plain = [i for i, t in enumerate(pieces) if t.isalpha() or t[0] == " " and t[1:].isalpha()]
        if plain:
            for i, ids in zip(plain, self.encode_words([pieces[i] for i in plain])):
                out[i] = ids
        split = {}
        for i, text in enumerate(pieces):
            if not out[i]:
                parts = self.special_split.split(text) if self.special_split else [text]
                split[i] = [w for p in parts for w in ([p] if p in self.special else WORDS.findall(p))]
        fresh = list({w for ws in split.values() for w in ws if w not in self.special})
        known = dict(zip(fresh, self.encode_words(fresh))) if fresh else {}
        known |= {s: np.array([i], dtype="<u4").tobytes() for s, i in self.special.items()}
        for i, ws in split.items():
            out[i] = b"".join(map(known.__getitem__, ws))
        return out

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the UTF-8 texts, one text after the other, and each text's number of ids.

        The texts are cut into stretches that always encode alike, and each distinct stretch is
        encoded once per process and then looked up.
        """
        joined = b"\n".join([*texts, b""])
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        firsts = np.cumsum(sizes + 1) - sizes - 1
        data = np.frombuffer(joined, dtype=np.uint8)
        cuts = word_cuts(data)
        if any(s.encode() in joined for s in self.special):
            for i in (i for i, t in enumerate(texts) if any(s.encode() in t for s in self.special)):
                cuts[firsts[i]:firsts[i] + sizes[i]] = False
        cuts[firsts] = cuts[firsts + sizes] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))
        between = np.zeros(len(data), dtype=bool)
        between[firsts + sizes] = True
        real = ~between[starts]
        starts, ends = starts[real], ends[real]
        keys, first, back = np.unique(stretch_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > CACHE_ENTRIES:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(self.keys[np.minimum(place, len(self.keys) - 1)] != keys)
        if len(new):
            found = self.learn([joined[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
            at = self.filled + np.cumsum(counts) - counts
            end = self.filled + int(counts.sum())
            if end > len(self.ids):
                self.ids = np.concatenate([self.ids[:self.filled], np.empty(end, dtype=np.uint32)])
            self.ids[self.filled:end] = np.frombuffer(b"".join(found), dtype="<u4")
            self.filled = end
            self.at, self.counts = np.insert(self.at, place[new], at), np.insert(self.counts, place[new], counts)
            self.keys = np.insert(self.keys, place[new], keys[new])
            place = np.searchsorted(self.keys, keys)
        counts = self.counts[place][back]
        ends_out = np.cumsum(counts)
        spots = np.repeat(self.at[place][back] - ends_out + counts, counts) + np.arange(counts.sum())
        totals = np.concatenate([[0], ends_out])
        bounds = totals[np.searchsorted(starts, np.append(firsts, len(data)))]
        return self.ids[spots], np.diff(bounds)

    def forget(self) -> None:
        """Empty the table of known stretches."""
        self.keys = np.array([np.iinfo(np.uint64).max], dtype=np.uint64)
        self.at = self.counts = np.zeros(1, dtype=np.int64)
        self.ids, self.filled = np.empty(1 << 16, dtype=np.uint32), 0

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; special tokens appear as their own text."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", errors="replace")


@cache
def codec(path: str, speculate: bool = True) -> BpeCodec:
    """The codec of a vocabulary file, loaded once per process; without speculation it merges every new word."""
    return BpeCodec(path, speculate)


def encode(text: Column, tokenizer_path: str) -> Column:
    """The token ids (array of int) of a text column; null counts as the empty text."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        parts = [codec(tokenizer_path).encode(part) for part in text_slices(texts)]
        ends = np.cumsum(np.concatenate([[0], *(counts for _, counts in parts)]))
        ids = np.concatenate([np.empty(0, dtype=np.uint32), *(ids for ids, _ in parts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32), pa.int32()))

    return ids_of(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of a column of token ids; null ids give the empty text."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        bpe = codec(tokenizer_path)
        return pa.array([bpe.decode(x.values.to_pylist()) if x.is_valid else "" for x in lists], pa.string())

    return text_of(ids)
