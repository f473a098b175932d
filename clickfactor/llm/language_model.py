"""Log probabilities of texts under a smoothed word-pair model kept as a compact trie.

Counts come from all training texts. A word's probability after another is its
discounted count there plus, by the mass that the discounts free, its
probability on its own. The trie is dealt to shards by hash, so that a frequent
word's successors lie in many of them. Each shard holds sorted contexts,
Elias-Fano coded pointers to their successors, and quantised logarithms of the
discounted counts, in files that tasks map into memory. A lookup finds the
context, then the first successor not below the word within the context's range.

A text ends with one end token. Null texts count as empty: the end token alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfactor.llm.storage import open_folder, prepare_workers, slices, store
from clickfactor.llm.words import hash_texts, mix
from clickfactor.session import work_dir

END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text
COUNTED_AT_ONCE = 1_000_000  # tokens that a task counts before it hands the counts on
STEPS = 4096  # quantised logarithms to each power of ten


@dataclass(frozen=True)
class LanguageModelParams:
    discount: float = 0.75
    shard_tokens: int = 1_500_000  # training tokens for each shard, about


@dataclass(frozen=True)
class LanguageModel:
    folder: str
    words: list[str]  # files of the word level, by shard
    pairs: list[str]  # files of the pair level, by shard
    tokens: int
    distinct: int
    discount: float


class EliasFano:
    """A non-decreasing sequence: low bits as they are, high bits in unary."""

    def __init__(self, low: np.ndarray, high: np.ndarray, before: np.ndarray, shift: int):
        self.low, self.high, self.before, self.shift = low, high, before, shift

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        shift = int(max(0, np.log2(max(1, int(values[-1]) // len(values)))))
        ones = (values >> shift) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        low = (values & ((1 << shift) - 1)).astype(np.uint8 if shift <= 8 else np.uint16 if shift <= 16 else np.uint32)
        return {"low": low, "high": high, "before": before.astype(np.uint32), "shift": np.array([shift])}

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, "right") - 1
        rest, place = at - self.before[word], np.zeros(len(at), np.uint64)
        bits = self.high[word]
        for width in (32, 16, 8, 4, 2, 1):  # the rest-th one of the word, by halves
            ones = np.bitwise_count(bits >> place & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = rest >= ones
            rest = rest - np.where(beyond, ones, 0)
            place = place + np.where(beyond, width, 0).astype(np.uint64)
        return ((word * 64 + place.astype(np.int64) - at) << self.shift) | self.low[at]


def _write(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Writes arrays into a file of a new name, which tells where each lies."""
    files, root = open_folder(folder)
    name = f"{uuid.uuid4().hex}!" + "!".join(f"{k}.{v.dtype.str[1:]}.{len(v)}" for k, v in arrays.items())
    with files.open_output_stream(f"{root}/{name}", compression=None) as out:
        for v in arrays.values():
            out.write(v.tobytes() + bytes(-v.nbytes % 8))
    return name


def _read(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory if it lies in a local or mounted folder."""
    files, root = open_folder(folder)
    if files.type_name == "local":
        data = np.memmap(f"{root}/{name}", np.uint8, "r")
    else:
        with files.open_input_file(f"{root}/{name}") as f:
            data = np.frombuffer(f.read(), np.uint8)
    out, start = {}, 0
    for part in name.split("!")[1:]:
        key, kind, size = part.split(".")
        length = np.dtype(kind).itemsize * int(size)
        out[key] = data[start:start + length].view(kind)
        start += length + -length % 8
    return out


def _tokens(texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of words and end tokens for groups of texts, and where each text's begin."""
    for hashes, bounds in hash_texts(texts):
        yield np.insert(hashes, bounds[1:], END), bounds[:-1] + np.arange(len(bounds) - 1)


def _joined(groups: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Groups of tokens as one."""
    offsets = np.cumsum([0, *(len(t) for t, _ in groups)])
    return np.concatenate([t for t, _ in groups]), np.concatenate([s + o for (_, s), o in zip(groups, offsets[:-1], strict=True)])


def _sums(keys: tuple[np.ndarray, ...], values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    first = np.flatnonzero(new)
    return [k[first] for k in keys], np.add.reduceat(values[order], first) if len(first) else values


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (mix(hashes) % np.uint64(shards)).astype(np.int64)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before) + word


PACKED = "level int, shard long, first binary, second binary, amount binary"


def _pack(level: int, place: np.ndarray, first: np.ndarray, second: np.ndarray, amount: np.ndarray) -> pd.DataFrame:
    """Rows of packed arrays, one for each shard."""
    order = np.argsort(place, kind="stable")
    shards, starts = np.unique(place[order], return_index=True)
    cut = [np.split(x[order], starts[1:]) for x in (first, second, amount)]
    return pd.DataFrame({"level": level, "shard": shards, **{n: [x.tobytes() for x in c] for n, c in
                                                            zip(("first", "second", "amount"), cut, strict=True)}})


def _unpack(frame: pd.DataFrame, kind: type = np.int64) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(frame[c]), k) for c, k in (("first", np.uint64), ("second", np.uint64), ("amount", kind))]


def fit(texts: DataFrame, text: str = "text", params: LanguageModelParams = LanguageModelParams()) -> LanguageModel:
    """Counts all words and word pairs of the texts and writes the trie to the shared folder."""
    spark = texts.sparkSession
    prepare_workers(spark)
    folder = work_dir(spark, "language-model")
    size = texts.agg(F.sum(F.length(text))).head()[0] or 0
    shards = max(1, round(size / 6 / params.shard_tokens))  # about six characters to a word

    def counts_of(level: int) -> DataFrame:
        def count(tokens: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
            if level == 1:
                (word,), amount = _sums((tokens,), np.ones(len(tokens), np.int64))
                return _pack(1, _shard(word, shards), word, word, amount)
            inner = np.ones(len(tokens), bool)
            inner[starts] = False
            at = np.flatnonzero(inner)
            (first, second), amount = _sums((tokens[at - 1], tokens[at]), np.ones(len(at), np.int64))
            return _pack(2, _shard(_pair(first, second), shards), first, second, amount)

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            waiting, held = [], 0
            for frame in slices(frames, 200):
                for group in _tokens(frame["text"]):
                    waiting.append(group)
                    held += len(group[0])
                if held > COUNTED_AT_ONCE:
                    yield count(*_joined(waiting))
                    waiting, held = [], 0
            if waiting:
                yield count(*_joined(waiting))

        return texts.select(F.col(text).alias("text")).mapInPandas(run, PACKED)

    def build_pairs(frame: pd.DataFrame) -> pd.DataFrame:
        first, second, amount = _unpack(frame)
        (first, second), amount = _sums((first, second), amount)
        kept = amount - params.discount
        if not len(first):
            return pd.DataFrame(columns=["file", "level", "shard", "first", "second", "amount"])
        contexts, starts = np.unique(first, return_index=True)
        pointers = EliasFano.encode(np.concatenate([starts, [len(first)]]))
        name = _write(folder, {"contexts": contexts, "next": second, "logs": np.round(np.log10(kept + 1) * STEPS).astype(np.uint16), **pointers})
        mass = np.add.reduceat(kept, starts)
        out = _pack(3, _shard(contexts, shards), contexts, contexts, mass)
        out["file"] = f"{frame['shard'].iloc[0]}!{name}"
        return out

    built = store(counts_of(2).groupBy("shard").applyInPandas(build_pairs, f"file string, {PACKED}"), "pair-level")

    def build_words(frame: pd.DataFrame) -> pd.DataFrame:
        word, _, amount = _unpack(frame[frame["level"] == 1])
        (word,), amount = _sums((word,), amount)
        context, _, part = _unpack(frame[frame["level"] == 3], np.float64)
        mass = np.bincount(np.searchsorted(word, context), part, len(word))
        free = np.round(-np.log10(np.maximum(1 - mass / amount, 1e-15)) * STEPS).astype(np.uint16)
        name = _write(folder, {"words": word, "counts": amount.astype(np.uint32 if amount.max() < 1 << 32 else np.uint64), "free": free})
        return pd.DataFrame({"file": [f"{frame['shard'].iloc[0]}!{name}"], "tokens": [amount.sum()], "distinct": [len(word)]})

    words = store(counts_of(1).unionByName(built.drop("file")).groupBy("shard").applyInPandas(
        build_words, "file string, tokens long, distinct long"), "word-level").collect()
    names = [[""] * shards, [""] * shards]
    for level, rows in enumerate((words, built.select("file").distinct().collect())):  # one file for each shard
        for r in rows:
            shard, _, name = r.file.partition("!")
            names[level][int(shard)] = name
    return LanguageModel(folder, *names, sum(r.tokens for r in words), sum(r.distinct for r in words), params.discount)


class Trie:
    """Looks up words and word pairs in a model's files."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.words = [_read(model.folder, n) if n else None for n in model.words]
        self.pairs = [_read(model.folder, n) if n else None for n in model.pairs]

    @staticmethod
    def _by_shard(place: np.ndarray, shards: list) -> Iterator[tuple[dict, np.ndarray]]:
        order = np.argsort(place, kind="stable")
        edges = np.searchsorted(place[order], np.arange(len(shards) + 1))
        for shard, low, high in zip(shards, edges[:-1], edges[1:], strict=True):
            if shard is not None and low < high:
                yield shard, order[low:high]

    def word(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts, and the mass each word leaves for words that never followed it; 0 and 1 if unknown."""
        counts, free = np.zeros(len(words), np.int64), np.ones(len(words))
        for shard, at in self._by_shard(_shard(words, len(self.words)), self.words):
            place = np.minimum(np.searchsorted(shard["words"], words[at]), len(shard["words"]) - 1)
            known = shard["words"][place] == words[at]
            counts[at[known]] = shard["counts"][place[known]]
            free[at[known]] = 10.0 ** -(shard["free"][place[known]] / STEPS)
        return counts, free

    def follow(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Discounted counts of word pairs; 0 for those the trie doesn't have."""
        out = np.zeros(len(word))
        for shard, at in self._by_shard(_shard(_pair(before, word), len(self.pairs)), self.pairs):
            contexts, successors = shard["contexts"], shard["next"]
            place = np.minimum(np.searchsorted(contexts, before[at]), len(contexts) - 1)
            known = contexts[place] == before[at]
            at, place = at[known], place[known]
            if not len(at):
                continue
            pointers = EliasFano(shard["low"], shard["high"], shard["before"], int(shard["shift"][0]))
            low, end = pointers[place], pointers[place + 1]
            high = end.copy()
            while (searching := low < high).any():  # the first successor not below the word
                middle = (low + high) // 2
                below = searching & (successors[np.minimum(middle, len(successors) - 1)] < word[at])
                low = np.where(below, middle + 1, low)
                high = np.where(searching & ~below, middle, high)
            hit = (low < end) & (successors[np.minimum(low, len(successors) - 1)] == word[at])
            out[at[hit]] = 10 ** (shard["logs"][low[hit]] / STEPS) - 1
        return out

    def score(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known tokens, add-one score and model score of each text."""
        total, distinct, discount = self.model.tokens, self.model.distinct, self.model.discount
        words, place = np.unique(tokens, return_inverse=True)
        counts, free = (x[place] for x in self.word(words))
        spread = discount * distinct / max(total, 1) / (distinct + 1) if total else 1.0
        alone = np.maximum(counts - discount, 0) / max(total, 1) + spread
        chance = alone.copy()
        inner = np.ones(len(tokens), bool)
        inner[starts] = False
        later = np.flatnonzero(inner)
        met = later[counts[later - 1] > 0]
        often = self.follow(tokens[met - 1], tokens[met])
        chance[met] = often / counts[met - 1] + free[met - 1] * alone[met]
        base = np.log10((counts + 1) / (total + distinct + 1))
        return (np.add.reduceat((counts > 0).astype(np.int64), starts), np.add.reduceat(base, starts),
                np.add.reduceat(np.log10(np.maximum(chance, 1e-300)), starts))


def score(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``base_score`` (add-one single words) and ``score``, both log10, for every row."""
    spark = docs.sparkSession
    prepare_workers(spark)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = Trie(model)
        for frame in slices(frames):
            tokens, starts = _joined(list(_tokens(frame["text"])))
            known, base, own = trie.score(tokens, starts)
            yield pd.DataFrame({"key": frame["key"].to_numpy(), "n_tokens": np.diff(starts, append=len(tokens)),
                                "n_known": known, "base_score": base, "score": own})

    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        run, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumnRenamed("key", key)
