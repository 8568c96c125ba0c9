"""Languages of words in mixed texts by a linear-chain conditional random field.

Every word has a potential for each language: the sum of learned weights of its letter n-grams,
those at its ends (affixes) told apart, and of the word itself where the lexicon of frequent words
has it. Learned transitions say how readily one language follows another. The forward-backward
algorithm gives every word's chance of each language. A word's language has the largest chance, a
text's the largest mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import stored
from salesmart.llm.words import MIX, slots, sums, word_hashes

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
WORD_OR_GAP = regex.compile(rf"{WORD.pattern}|\P{{L}}+")
BITS = 18
CHAIN = 64
WORDS_AT_ONCE = 200_000
UNKNOWN = "und"


def lowered(text: str) -> str:
    """``text`` in lower case with every character in its place; only İ would become two."""
    return text.replace("İ", "i").lower()


def placed_words(text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The lower-case words of ``text``, and where each starts and ends."""
    text = lowered(text)
    parts = WORD_OR_GAP.findall(text)
    lengths = np.fromiter(map(len, parts), dtype=np.int32, count=len(parts))
    words = slice(0 if WORD.match(text) else 1, None, 2)  # words and gaps take turns
    ends = np.cumsum(lengths, dtype=np.int32)[words]
    return parts[words], ends - lengths[words], ends


def word_features(words: list[str], lexicon: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature: table slots, and where each word's slots start and end.

    The kinds are n-grams of one to four characters over the word between two spaces, in which the
    affixes are those that hold a space, and the word itself if its hash is in the ``lexicon``.
    """
    text = " ".join(["", *words, ""])
    letters = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    ends = np.cumsum(lengths + 1)
    starts = ends - lengths - 1
    kinds, gram = [], np.zeros(len(letters), dtype=np.uint64)
    for n in range(1, 5):
        gram = gram[:len(letters) - n + 1] * MIX + letters[n - 1:] + np.uint64(n)
        kinds.append((slots(gram, BITS), starts, np.maximum(starts, ends - n + 2)))
    each, hashes = np.arange(len(words)), word_hashes(words)
    kinds.append((slots(hashes, BITS), each, each + np.isin(hashes, lexicon)))
    return kinds


class LanguageField:
    """Weights of the features and transitions, and the chances that follow from them."""

    def __init__(self, languages: list[str], lexicon: np.ndarray = np.zeros(0, dtype=np.uint64)):
        self.languages, self.lexicon, k = languages, lexicon, len(languages)
        self.weights = np.zeros((2 ** BITS, k), dtype=np.float32)
        self.moves = np.eye(k) * 2.0

    def potentials(self, words: list[str]) -> np.ndarray:
        """Summed feature weights for each distinct word and language."""
        return sum(sums(self.weights[at], starts, ends) for at, starts, ends in word_features(words, self.lexicon))

    def borders(self, moves: np.ndarray, local: np.ndarray, there: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What reaches each chain from the words of its text before it, and from those after it.

        A chain acts on both as one matrix, the product of its words' steps; the matrices of all chains
        are built together, and only they are applied one after another.
        """
        k = len(moves)
        whole = np.where(linked[:, None, None], moves, np.eye(k)) * local[:, 0, None, :]
        for t in range(1, local.shape[1]):
            step = (whole.reshape(-1, k) @ moves).reshape(whole.shape) * local[:, t, None, :]
            whole = np.where(there[:, t, None, None], step / step.sum(axis=(1, 2), keepdims=True), whole)
        before, after = np.ones((len(local), k)), np.ones((len(local), k))
        place = np.arange(len(linked)) - np.maximum.accumulate(np.where(linked, 0, np.arange(len(linked))))
        order = np.argsort(place, kind="stable")
        ranks = np.split(order, np.cumsum(np.bincount(place))[:-1])[1:]  # the second chains of all texts, the third, ...
        for rank in ranks:
            step = np.einsum("ci,cij->cj", before[rank - 1], whole[rank - 1])
            before[rank] = step / step.sum(axis=1, keepdims=True)
        for rank in reversed(ranks):
            step = np.einsum("cij,cj->ci", whole[rank], after[rank])
            after[rank - 1] = step / step.sum(axis=1, keepdims=True)
        return before, after

    def chances(self, scores: np.ndarray, there: np.ndarray, linked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Forward-backward over chains (chain, place, language); ``there`` marks places with a word.

        Returns each word's chance of each language, and the expected number of moves between them.
        With ``linked``, which marks chains that go on from the one before, moves are not counted.
        """
        moves = np.exp(self.moves - self.moves.max())
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0]
        if linked is not None and linked.any():
            before, behind[:, -1] = self.borders(moves, local, there, linked)
            step = (before @ moves) * local[:, 0]
            ahead[:, 0] = np.where(linked[:, None], step / step.sum(axis=1, keepdims=True), local[:, 0])
        for t in range(1, local.shape[1]):
            step = (ahead[:, t - 1] @ moves) * local[:, t]
            ahead[:, t] = step / step.sum(axis=1, keepdims=True)
        for t in range(local.shape[1] - 2, -1, -1):
            step = (behind[:, t + 1] * local[:, t + 1]) @ moves.T
            behind[:, t] = np.where(there[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1.0)
        both = ahead * behind
        chance = both / both.sum(axis=2, keepdims=True)
        if linked is not None:
            return chance, None
        pairs = np.einsum("cti,ctj->ctij", ahead[:, :-1], (local * behind)[:, 1:]) * moves
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        return chance, np.where(there[:, 1:, None, None], pairs, 0).sum(axis=(0, 1))


def chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chain and place of every word, for texts of ``counts`` words laid out in chains of CHAIN words."""
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.cumsum(place % CHAIN == 0) - 1, place % CHAIN


def frequent_words(words: list[str], least: int = 5) -> np.ndarray:
    """The hashes of words that occur at least ``least`` times, sorted."""
    hashes, counts = np.unique(word_hashes(words), return_counts=True)
    return hashes[counts >= least]


def train(texts: list[str], labels: list[str], passes: int = 3) -> LanguageField:
    """Fit the field to labelled texts by adaptive gradient steps on the chain likelihood.

    Chains of different texts are joined in pairs, so that the transitions learn switches too.
    """
    found = [WORD.findall(lowered(text)) for text in texts]
    field = LanguageField(sorted(set(labels)), frequent_words([w for ws in found for w in ws]))
    target = {name: i for i, name in enumerate(field.languages)}
    half, words, truth = CHAIN // 2, [], []
    for own, label in zip(found, labels):
        for at in range(0, len(own), half):
            words.append(own[at:at + half])
            truth.append(target[label])
    rng, k = np.random.default_rng(11), len(field.languages)
    steps, move_steps = np.full_like(field.weights, 1e-6), np.full((k, k), 1e-6)
    for _ in range(passes):
        order = rng.permutation(len(words))
        for at in range(0, len(order) - 1, 400):
            batch = order[at:at + 400]
            pairs = [(a, b) for a, b in zip(batch[::2], batch[1::2])]
            flat = [w for a, b in pairs for w in words[a] + words[b]]
            if not flat:
                continue
            label = np.repeat([truth[i] for p in pairs for i in p], [len(words[i]) for p in pairs for i in p])
            counts = np.array([len(words[a]) + len(words[b]) for a, b in pairs])
            codes, distinct = pd.factorize(np.array(flat, dtype=object))
            chain, place = chains(counts)
            scores, there = np.zeros((chain[-1] + 1, CHAIN, k)), np.zeros((chain[-1] + 1, CHAIN), dtype=bool)
            kinds = word_features(list(distinct), field.lexicon)
            scores[chain, place] = sum(sums(field.weights[s], a, b) for s, a, b in kinds)[codes]
            there[chain, place] = True
            chance, moved = field.chances(scores, there)
            error = -chance[chain, place]
            error[np.arange(len(label)), label] += 1
            by_word = np.stack([np.bincount(codes, e, len(distinct)) for e in error.T], axis=1)
            slope = np.zeros_like(field.weights)
            for s, a, b in kinds:
                owner = np.repeat(np.arange(len(distinct)), b - a)
                used = s[np.arange(len(owner)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + np.repeat(a, b - a)]
                for i in range(k):
                    slope[:, i] += np.bincount(used, by_word[owner, i], len(slope))
            steps += slope ** 2
            field.weights += 0.2 * slope / np.sqrt(steps)
            seen = np.zeros((k, k))
            same = chain[1:] == chain[:-1]
            np.add.at(seen, (label[:-1][same], label[1:][same]), 1)
            move_steps += (seen - moved) ** 2
            field.moves += 0.2 * (seen - moved) / np.sqrt(move_steps)
    return field


def predict(field: LanguageField, texts: list[str | None]) -> pd.DataFrame:
    """Per text: lang_pred and its mean chance, score; UNKNOWN and 0 for texts without a letter.

    The lists start, end and lang describe its runs of words in one language.
    """
    words, starts, ends = zip(*(placed_words(t or "") for t in texts))
    counts = np.array([len(w) for w in words], dtype=np.int64)
    if not counts.sum() or not field.languages:
        none = [[] for _ in texts]
        return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "start": none, "end": none, "lang": none})
    codes, distinct = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
    chain, place = chains(counts)
    shape = (chain[-1] + 1, CHAIN)
    scores, there = np.zeros((*shape, len(field.languages))), np.zeros(shape, dtype=bool)
    scores[chain, place] = field.potentials(list(distinct))[codes]
    there[chain, place] = True
    owners = np.repeat(np.arange(len(texts)), counts)[place == 0]
    chance, _ = field.chances(scores, there, np.append(False, owners[1:] == owners[:-1]))
    chance, to = chance[chain, place], np.cumsum(counts)
    mean = sums(chance, to - counts, to) / np.maximum(counts, 1)[:, None]
    best, names = mean.argmax(axis=1), np.array(field.languages, dtype=object)
    own, owner = chance.argmax(axis=1), np.repeat(np.arange(len(texts)), counts)
    first = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (owner[1:] != owner[:-1])))
    last = np.append(first[1:], len(own)) - 1
    cuts = np.searchsorted(owner[first], np.arange(1, len(texts)))
    return pd.DataFrame({
        "lang_pred": np.where(counts > 0, names[best], UNKNOWN),
        "score": np.where(counts > 0, np.clip(mean[np.arange(len(best)), best], 0, 1), 0.0),
        "start": np.split(np.concatenate(starts)[first], cuts), "end": np.split(np.concatenate(ends)[last], cuts),
        "lang": np.split(names[own[first]], cuts)})


def training_texts(labelled: DataFrame, most: int) -> list[tuple[str, str]]:
    """(text, lang): of each language in ``labelled`` (text, lang), the ``most`` distinct texts with the smallest hashes.

    Copies count once. Only hashes below a bound are gathered; it lets through twice as many as needed
    on average, and enough more that a shortage is practically impossible.
    """
    keyed = labelled.select("text", "lang", F.xxhash64("text").alias("hash"))
    hashes = stored(keyed.select("lang", "hash").distinct())
    bounds = [(r.lang, min(2 ** 64 * (2 * most + 50) // r["count"], 2 ** 64 - 1) - 2 ** 63)
              for r in hashes.groupBy("lang").count().collect()]
    spark, found = labelled.sparkSession, {}
    low = hashes.join(F.broadcast(spark.createDataFrame(bounds, "lang string, bound long")), "lang").where("hash <= bound")
    for r in low.select("lang", "hash").collect():
        found.setdefault(r.lang, []).append(r.hash)
    taken = spark.createDataFrame([(name, h) for name, all_ in found.items() for h in sorted(all_)[:most]], "lang string, hash long")
    rows = keyed.join(F.broadcast(taken), ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("text").alias("text")).collect()
    return [(r.text, r.lang) for r in sorted(rows, key=lambda r: (r.hash, r.lang))]


def identify_languages(docs: DataFrame, labelled: DataFrame, *, id: str = "doc_id", text: str = "text", lang: str = "lang",
                       sample_rows: int = 400, sample_chars: int = 20_000) -> DataFrame:
    """Per row of ``docs``: id, lang_pred, score (0 to 1), runs.

    ``runs`` lists the stretches of words in one language: start, end (code points, end exclusive), lang.

    The field learns from ``sample_rows`` distinct texts of each language in ``labelled`` (all, if there
    are fewer) that have at most ``sample_chars`` characters. Texts that are null or have no letter, and
    all texts if there is nothing to learn from, get UNKNOWN, 0 and no runs; of equally likely languages
    the first in code-point order is taken. Repeated rows are labelled alike; an empty table gives an
    empty result.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") <= sample_chars))
    rows = training_texts(known, sample_rows)
    field = train([text for text, _ in rows], [name for _, name in rows])
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("lang_pred string, score double, start array<int>, end array<int>, lang array<string>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for values in batches:
            block = (values.str.len().fillna(0).cumsum() // (6 * WORDS_AT_ONCE)).astype("int64")
            parts = [predict(shared.value, part.tolist()) for _, part in values.groupby(block)]
            yield pd.concat(parts, ignore_index=True) if parts else predict(shared.value, [None])[:0]

    runs = F.arrays_zip("found.start", "found.end", "found.lang").cast("array<struct<start:int,end:int,lang:string>>")
    return docs.select(F.col(id), label(F.col(text)).alias("found")).select(
        id, "found.lang_pred", "found.score", runs.alias("runs"))
