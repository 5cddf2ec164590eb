"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

The most frequent words of the corpus are encoded once and compiled into a minimal acyclic
transducer: an automaton that shares both prefixes and suffixes, whose arcs add up to the
word's number, which points to its token ids. Each worker maps the automaton into memory.
Words that it does not hold are merged exactly by the vocabulary's merge rules.
"""

from __future__ import annotations

import heapq
import itertools
import json
import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEXICON_WORDS = 50_000
CACHED_WORDS = 300_000
ROWS_AT_ONCE = 500
MERGED_TOGETHER = 4_096

# The split into words that byte-level vocabularies of this kind use. White space is spelled out, since
# regex libraries disagree on a few control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = (
    rf" ?\p{{L}}++|'(?:s|t|re|ve|m|ll|d)| ?\p{{N}}++| ?[^{SPACE}\p{{L}}\p{{N}}]++"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merge rules and special tokens, read from a tokenizer file's text."""

    def __init__(self, text: str) -> None:
        file = json.loads(text)
        letters = byte_letters()
        ids = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        self.ranks: dict[tuple[int, int], int] = {}
        self.joined: list[int] = []
        for rank, pair in enumerate(file["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[a], ids[b]] = rank
            self.joined.append(ids[a + b])
        # The merge rules once more, as arrays sorted by pair; the last entry stands for all other pairs.
        pairs = sorted((a << 32 | b, rank) for (a, b), rank in self.ranks.items())
        self.pairs, self.pair_ranks = np.array([*pairs, (2**63 - 1, len(self.joined))], dtype="int64").T.copy()
        self.first_ids, self.joined_ids = np.array(self.first), np.array([*self.joined, 0])

    def ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The ranks of pairs of tokens; the number of merge rules for pairs that are never joined."""
        pairs = a << 32 | b
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], len(self.joined))

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """The same as ``merge`` for many words, none of them empty, with ids packed as 32-bit integers.

        Each step joins one pair in every word.
        """
        never, n = len(self.joined), np.fromiter(map(len, words), "int64", len(words))
        ids, starts = self.first_ids[np.frombuffer(b"".join(words), dtype="uint8")], np.cumsum(n) - n
        ranks = np.full(len(ids), never)
        ranks[:-1] = self.ranks_of(ids[:-1], ids[1:])
        ranks[starts + n - 1] = never
        while len(ids):
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            open_words = best >> 32 < never
            if not open_words.any():
                break
            at = best[open_words] & (2**32 - 1)
            ids[at] = self.joined_ids[ranks[at]]
            ends = (starts + n - 1)[open_words]
            kept = np.ones(len(ids), dtype=bool)
            kept[at + 1] = False
            last = at + 1 == ends
            after = np.where(last, at, at + 2)
            ranks[at] = np.where(last, never, np.where(at + 2 <= ends, self.ranks_of(ids[at], ids[np.minimum(after, len(ids) - 1)]), never))
            inner = at[at > starts[open_words]]
            ranks[inner - 1] = self.ranks_of(ids[inner - 1], ids[inner])
            ids, ranks = ids[kept], ranks[kept]
            n = n - open_words
            starts = np.cumsum(n) - n
        flat, bounds = ids.astype("int32").tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return [flat[a:b] for a, b in itertools.pairwise(bounds)]

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: always join the pair with the lowest rank, leftmost first."""
        if len(word) > 100:
            return self.merge_long(word)
        first, rank_of, joined = self.first, self.ranks.get, self.joined
        never = len(joined)
        ids = [first[b] for b in word]
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < never:
            i = ranks.index(rank)
            ids[i] = joined[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), never)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), never)
        return ids

    def merge_long(self, word: bytes) -> list[int]:
        """The same for words of any length, in n log n steps: pairs wait in a queue by rank."""
        ids: list[int | None] = [self.first[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(self.ranks[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.joined[rank], None, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else len(ids)
                if right < len(ids) and (pair := (ids[left], ids[right])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair], left, pair))
        return [i for i in ids if i is not None]


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """Compile words and their token ids into one block of bytes that ``Lexicon`` reads.

    Words are added in order, so every finished suffix can at once be replaced by an equal one that
    is already registered; the automaton stays minimal throughout.
    """
    registered: dict[tuple, int] = {}
    states: list[tuple[bool, int, list[tuple[int, int]]]] = []

    def finish(node: dict) -> int:
        key = node["final"], tuple(node["arcs"])
        if key not in registered:
            words = node["final"] + sum(states[target][1] for _, target in node["arcs"])
            registered[key] = len(states)
            states.append((node["final"], words, node["arcs"]))
        return registered[key]

    def close(path: list[dict], word: bytes, depth: int) -> None:
        while len(path) > depth + 1:
            target = finish(path.pop())
            path[-1]["arcs"].append((word[len(path) - 1], target))

    path, last = [{"final": False, "arcs": []}], b""
    ordered = sorted(entries)
    for word in ordered:
        shared = len(os.path.commonprefix([last, word]))
        close(path, last, shared)
        path.extend({"final": False, "arcs": []} for _ in word[shared:])
        path[-1]["final"] = True
        last = word
    close(path, last, 0)
    root = finish(path[0])

    first, labels, targets, skipped = [0], bytearray(), [], []
    for final, _, arcs in states:
        before = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skipped.append(before)
            before += states[target][1]
        first.append(len(labels))
    offsets = np.cumsum([0, *(len(entries[w]) for w in ordered)])
    ids = [i for w in ordered for i in entries[w]]
    finals = [int(s[0]) for s in states]
    parts = [np.array(x, dtype="int32") for x in (first, targets, skipped, finals, offsets, ids)]
    head = np.array([root, len(labels), *map(len, parts)], dtype="int32")
    return head.tobytes() + b"".join(p.tobytes() for p in parts) + bytes(labels)


class Lexicon:
    """A compiled lexicon, mapped into memory from a file that is unlinked at once."""

    def __init__(self, compiled: bytes) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            self.memory = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self.memory)
        head = view[:32].cast("i")
        self.root, at, parts = head[0], 32, []
        for length in head[2:]:
            parts.append(view[at : at + 4 * length].cast("i"))
            at += 4 * length
        self.first, self.targets, self.skipped, self.finals, self.offsets, self.ids = parts
        self.labels = at

    def find(self, word: bytes) -> bytes | None:
        """The token ids of a word as 32-bit integers, or None if the lexicon does not hold it."""
        state, number, labels, first, search = self.root, 0, self.labels, self.first, self.memory.find
        for i in range(len(word)):
            arc = search(word[i : i + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            number += self.skipped[arc]
            state = self.targets[arc]
        if not self.finals[state]:
            return None
        return self.ids[self.offsets[number] : self.offsets[number + 1]].tobytes()


class Encoder(dict):
    """Token ids by word, packed as 32-bit integers. Missing words come from the lexicon, or else are merged."""

    def __init__(self, vocabulary: Vocabulary, compiled: bytes) -> None:
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, Lexicon(compiled)
        self.words = regex.compile(SPLIT)
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        raw = word.encode()
        ids = self.lexicon.find(raw)
        if ids is None:
            ids = np.array(self.vocabulary.merge(raw), dtype="int32").tobytes()
        if len(raw) <= 64:
            self[word] = ids
        return ids

    def learn(self, words: set[str]) -> None:
        """Make the token ids of all these words known; those that the lexicon lacks are merged together."""
        new = words.difference(self.keys())
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = words
        missing = []
        for word in new:
            raw = word.encode()
            ids = self.lexicon.find(raw)
            if ids is not None:
                self[word] = ids
            elif len(raw) <= 64:
                missing.append((len(raw), word, raw))
        missing.sort()  # words of one length take about as many steps
        for at in range(0, len(missing), MERGED_TOGETHER):
            part = missing[at : at + MERGED_TOGETHER]
            self.update(zip([word for _, word, _ in part], self.vocabulary.merge_all([raw for _, _, raw in part])))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts; special tokens written in them become their own id."""
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        words = [[self.words.findall(part) for part in of[::2]] for of in parts]
        self.learn(set().union(*itertools.chain.from_iterable(words)))
        found = []
        for of, split in zip(parts, words):
            ids = [b"".join(map(self.__getitem__, split[0]))]
            for special, some in zip(of[1::2], split[1:]):
                ids += np.int32(self.vocabulary.special[special]).tobytes(), *map(self.__getitem__, some)
            found.append(np.frombuffer(b"".join(ids), dtype="int32"))
        return found

    def encode(self, text: str) -> list[int]:
        """Token ids of one whole text."""
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of token ids."""
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def frequent_words(documents: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent letter words of all texts, each with the space before it if there is one."""
    words = documents.select(F.explode(F.regexp_extract_all("text", F.lit(r" ?\p{L}+"), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") <= 40).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(most).select("word").collect()]


def encode_documents(documents: DataFrame, tokenizer: str, words: list[str]) -> DataFrame:
    """One row per document: ``doc_id``, its token ``ids``, and the text ``decoded`` from them.

    ``tokenizer`` is the text of a tokenizer file and ``words`` the frequent words to compile. A null
    text is encoded like an empty one, to no tokens. Other columns are ignored.
    """
    vocabulary = Vocabulary(tokenizer)
    compiled = compile_lexicon({w.encode(): vocabulary.merge(w.encode()) for w in words})
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer, compiled))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, compiled = shared.value
        encoder = Encoder(Vocabulary(tokenizer), compiled)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids = encoder.encode_all([text or "" for text in rows["text"].to_pylist()])
                decoded = pa.array([encoder.decode(i.tolist()) for i in ids], pa.string())
                bounds = np.cumsum([0, *map(len, ids)], dtype="int32")
                ids = pa.ListArray.from_arrays(bounds, np.concatenate(ids))
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "ids": ids, "decoded": decoded})

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def run_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with ``byte_bpe_50k.json``; returns counts and hashes.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    return encode_documents(documents, tokenizer, frequent_words(documents)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
