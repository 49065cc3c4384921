"""A convolutional text classifier for toxicity, trained in numpy.

A word's embedding is the mean of hashed rows for its character 3- to 5-grams, so
inflected forms resemble each other.  Filters over one, two and three neighbouring
words are max-pooled over the whole text and weighed into one logit.  Decision
thresholds are calibrated for each language; the language is guessed from the
text's function words, so nothing but the text enters a score.  Scores are shifted
by the threshold: 0.5 is always the decision point.

Training reads every labelled document once, or several times if they are few.
Tasks train a network on each ``SHARD`` of documents, all from the same start, and
Spark averages what the networks learned.  N-gram counts are summed over all
documents.  One document in five is kept from the networks; these together set the
thresholds, from counts of their logits.  Scoring reads whole texts in pieces of
bounded size.

Defined results: null and empty texts get the score of a text without words;
equal texts get equal scores; without labels of both kinds every score is the
share of toxic labels, or 0 without any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, DIMENSIONS = 1 << 15, 8
WIDTHS, FILTERS = (1, 2, 3), 8
PIECE_WORDS = 50_000
# Texts that a network learns from at a time, by number and by characters.
SHARD, SHARD_CHARACTERS = 4000, 20_000_000
# Few documents are read again until so many batches are full.
STEPS, BATCH, RATE = 500, 32, 0.05
# Logits are counted in bins of this width to find the thresholds.
BIN = 0.01
CACHED_WORDS = 200_000
WORD = re.compile(r"\w+")

# Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the and of to in is that it was for on with as at by this are be from or",
    "de": "der die das und ist in den von zu mit sich des auf für im dem nicht ein eine als",
    "fr": "le la les et des de du une est que en dans pour qui sur pas au par il plus",
    "es": "el la los las y de que en un una es por con del se para no su al como",
}
LANGUAGES = [*FUNCTION_WORDS]


def ngram_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all words' character n-grams and where each word's rows start."""
    data = np.frombuffer("".join(f"<{w}>" for w in words).encode(), np.uint8)
    word = np.cumsum(data == ord("<")) - 1
    owners, rows = [], []
    for n in (3, 4, 5):
        if len(data) >= n:
            mixed = np.full(len(data) - n + 1, n, np.uint32)
            for k in range(n):
                mixed = (mixed ^ data[k : len(data) - n + 1 + k]) * np.uint32(16777619)
            inside = word[: len(mixed)] == word[n - 1 :]
            owners.append(word[: len(mixed)][inside])
            rows.append(((mixed ^ (mixed >> 15)) % BUCKETS)[inside])
    owner, row = np.concatenate(owners), np.concatenate(rows)
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(len(words) + 1))
    return row[order].astype(np.int64), starts


@dataclass
class Model:
    """``rows`` are the hashed embeddings, ``filters`` one matrix per width and offset.

    ``held`` counts the clean and the toxic documents that hold an n-gram of each row.
    """

    rows: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray
    held: np.ndarray

    def embed(self, words: list[str]) -> np.ndarray:
        rows, starts = ngram_rows(words)
        return np.add.reduceat(self.rows[rows], starts[:-1]) / np.diff(starts)[:, None]

    def numbers(self) -> np.ndarray:
        """All that training changes, in lines of ``DIMENSIONS`` numbers."""
        flat = np.concatenate([self.rows.ravel(), *[k.ravel() for k in self.filters], self.weights, [self.bias]])
        return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)

    def move(self, by: np.ndarray) -> None:
        """Add to the numbers that ``numbers`` gives."""
        flat, at = by.ravel(), 0
        for part in (self.rows, *self.filters, self.weights):
            part += flat[at : at + part.size].reshape(part.shape).astype(part.dtype)
            at += part.size
        self.bias += float(flat[at])


def pooled(words: np.ndarray, embedded: np.ndarray, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's highest value over a sequence of word numbers, at least 0, and its position (-1: none)."""
    best, places = [], []
    for width, kernel in zip(WIDTHS, filters):
        n = len(words) - width + 1
        if n <= 0:
            best.append(np.zeros(FILTERS, np.float32))
            places.append(np.full(FILTERS, -1))
            continue
        value = sum((embedded @ kernel[k])[words[k : n + k]] for k in range(width))
        at = value.argmax(axis=0)
        top = value[at, np.arange(FILTERS)]
        best.append(np.maximum(top, 0))
        places.append(np.where(top > 0, at, -1))
    return np.concatenate(best), np.concatenate(places)


def start(held: np.ndarray, sizes: np.ndarray) -> Model:
    """The untrained network: one dimension says how much likelier toxic documents hold an n-gram, the rest is small noise."""
    share = (held + 1) / (sizes[:, None] + 2)
    table = np.random.default_rng(0).normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    table[:, 0] = np.log(share[1] / share[0])
    draw = np.random.default_rng(1)
    filters = [draw.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0, : FILTERS // 2] = 1 / len(kernel)
    return Model(table, filters, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), 0.0, np.zeros(len(LANGUAGES)), held)


def train(texts: list[str], labels: np.ndarray, passes: int | None = None) -> Model:
    """Fit the network by Adagrad on the log loss, reading every text ``passes`` times."""
    passes = passes or -(-STEPS * BATCH // max(len(texts), 1))
    vocabulary: dict[str, int] = {}
    number = lambda w: vocabulary.setdefault(w, len(vocabulary))
    documents = [np.fromiter(map(number, WORD.findall(t.lower())), np.int64) for t in texts]
    compact = [np.unique(d, return_inverse=True) for d in documents]
    rows, starts = ngram_rows([*vocabulary]) if vocabulary else (np.empty(0, np.int64), np.zeros(1, np.int64))
    held = np.zeros((2, BUCKETS))
    for (used, _), label in zip(compact, labels):
        found = np.zeros(BUCKETS, bool)
        for w in used.tolist():
            found[rows[starts[w] : starts[w + 1]]] = True
        held[int(label)] += found
    sizes = np.bincount(labels, minlength=2)
    model = start(held, sizes)
    if not vocabulary or not sizes.all():
        return model
    table, filters = model.rows, model.filters
    speed = [np.full_like(a, 1e-3) for a in (table, *filters, model.weights)]

    def descend(i: int, values: np.ndarray, slope: np.ndarray, at=slice(None)) -> None:
        speed[i][at] += slope**2
        values[at] -= RATE * slope / np.sqrt(speed[i][at])

    # Both labels weigh the same, so that a rare one is learned as fast as a common one.
    balance = len(labels) / (2 * sizes)
    draw = np.random.default_rng(2)
    order = np.concatenate([draw.permutation(len(texts)) for _ in range(passes)])
    whole = np.add.reduceat(table[rows], starts[:-1]) / np.diff(starts)[:, None]
    for first in range(0, len(order), BATCH):
        slopes = [np.zeros_like(k) for k in filters]
        weight_slope, bias_slope, word_slopes = np.zeros_like(model.weights), 0.0, {}
        for d in order[first : first + BATCH]:
            used, local = compact[d]
            values, places = pooled(local, whole[used], filters)
            error = balance[labels[d]] * (1 / (1 + np.exp(-(values @ model.weights + model.bias))) - labels[d])
            weight_slope += error * values / BATCH
            bias_slope += error / BATCH
            for w, width in enumerate(WIDTHS):
                columns = np.flatnonzero(places[w * FILTERS : (w + 1) * FILTERS] >= 0)
                back = error * model.weights[w * FILTERS + columns] / BATCH
                for k in range(width):
                    words = documents[d][places[w * FILTERS + columns] + k]
                    slopes[w][k][:, columns] += back * whole[words].T
                    for word, slope in zip(words.tolist(), (back * filters[w][k][:, columns]).T):
                        word_slopes[word] = word_slopes.get(word, 0) + slope
        descend(len(speed) - 1, model.weights, weight_slope)
        model.bias -= RATE * bias_slope
        for i, (kernel, slope) in enumerate(zip(filters, slopes)):
            descend(i + 1, kernel, slope)
        for word, slope in word_slopes.items():
            own = np.unique(rows[starts[word] : starts[word + 1]])
            descend(0, table, slope / len(own), own)
        for word in word_slopes:
            whole[word] = table[rows[starts[word] : starts[word + 1]]].mean(axis=0)
    return model


def threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap with the fewest errors between rising ``logits``, held by so many texts of each label."""
    errors = np.concatenate([[0], np.cumsum(toxic)]) + clean.sum() - np.concatenate([[0], np.cumsum(clean)])
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    best = np.argmax(np.where(errors == errors.min(), np.diff(edges), -1))
    return float(edges[best] + edges[best + 1]) / 2


class Scorer:
    """Scores texts, remembering what the filters make of about ``CACHED_WORDS`` words."""

    def __init__(self, model: Model):
        self.model, self.number = model, {}
        self.function = {w: i for i, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}
        # A batch of pieces has fewer than two pieces' words.
        room = CACHED_WORDS + 2 * (PIECE_WORDS + WIDTHS[-1])
        self.filtered = np.empty((room, sum(WIDTHS) * FILTERS), np.float32)
        self.language = np.empty(room, np.int64)
        self.kernels = np.concatenate([matrix for kernel in model.filters for matrix in kernel], axis=1)

    def _numbers(self, words: list[str]) -> np.ndarray:
        if len(self.number) > CACHED_WORDS:
            self.number = {}
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if new:
            at = slice(len(self.number), len(self.number) + len(new))
            self.filtered[at] = self.model.embed(new).astype(np.float32) @ self.kernels
            self.language[at] = [self.function.get(w, len(LANGUAGES)) for w in new]
            self.number.update(zip(new, range(at.start, at.stop)))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def _pool(self, pieces: list[tuple[int, list[str]]], values: np.ndarray, counts: np.ndarray) -> None:
        """Add the pieces' highest filter values and function words to those of their texts."""
        numbers = self._numbers([w for _, words in pieces for w in words])
        owners, sizes = np.array([i for i, _ in pieces]), np.array([len(words) for _, words in pieces])
        ends = np.cumsum(sizes)
        filtered, column = self.filtered[numbers], 0
        for w, width in enumerate(WIDTHS):
            value = filtered[:, column : column + FILTERS].copy()
            for k in range(1, width):
                value[:-k] += filtered[k:, column + k * FILTERS : column + (k + 1) * FILTERS]
            # No run of words reaches into the next piece.
            for k in range(1, width):
                value[np.maximum(ends - k, ends - sizes)] = 0
            column += width * FILTERS
            best = np.maximum.reduceat(value, ends - sizes)
            np.maximum.at(values[:, w * FILTERS : (w + 1) * FILTERS], owners, best)
        # The last words of a piece that the next one repeats are counted there.
        own = np.arange(len(numbers)) - np.repeat(ends - sizes, sizes) < PIECE_WORDS
        np.add.at(counts, (np.repeat(owners, sizes)[own], self.language[numbers[own]]), 1)

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's logit and the number of its likeliest language."""
        values = np.zeros((len(texts), len(WIDTHS) * FILTERS), np.float32)
        counts = np.zeros((len(texts), len(LANGUAGES) + 1), np.int64)
        pieces, held = [], 0
        for i, text in enumerate(texts):
            words = WORD.findall((text or "").lower())
            for first in range(0, len(words), PIECE_WORDS):
                pieces.append((i, words[first : first + PIECE_WORDS + WIDTHS[-1] - 1]))
                held += len(pieces[-1][1])
                if held >= PIECE_WORDS:
                    self._pool(pieces, values, counts)
                    pieces, held = [], 0
        if pieces:
            self._pool(pieces, values, counts)
        return values @ self.model.weights + self.model.bias, counts[:, :-1].argmax(axis=1)

    def scores(self, texts: list[str]) -> np.ndarray:
        logits, languages = self.logits(texts)
        return 1 / (1 + np.exp(-np.clip(logits - self.model.thresholds[languages], -30, 30).astype(np.float64)))


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of every document that may be learned from."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    marks = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # A merge join deals documents out by id, so that tasks see both labels even if the table is sorted by them.
    return docs.select("doc_id", "text").join(marks.hint("merge"), "doc_id")


def sets_thresholds(doc_id: Column) -> Column:
    """One learnable document in five is kept from the networks and sets the thresholds."""
    return F.pmod(F.xxhash64(F.lit(3), doc_id), F.lit(5)) == 0


def learn(texts: DataFrame, passes: int) -> Model:
    """The average of the networks that tasks train on ``texts (text, toxic)``, shard by shard."""
    numbers = [f"v{i}" for i in range(DIMENSIONS)]
    columns = ["line", *numbers, "clean", "toxic"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        moved, held = 0, np.zeros((2, BUCKETS))
        sizes, learned = np.zeros(2), 0
        for shard, marks in shards(batches):
            model = train(shard, marks, passes)
            held, of_label = held + model.held, np.bincount(marks, minlength=2)
            sizes = sizes + of_label
            moved = moved + len(shard) * (model.numbers() - start(model.held, of_label).numbers())
            # A shard with one label teaches no network.
            learned += len(shard) * bool(of_label.all())
        if sizes.any():
            table = pd.DataFrame(moved, columns=numbers).assign(line=np.arange(len(moved)), clean=0.0, toxic=0.0)
            table.loc[: BUCKETS - 1, ["clean", "toxic"]] = held.T
            yield table[columns]
            yield pd.DataFrame([[-1, learned, *[0.0] * (DIMENSIONS - 1), *sizes]], columns=columns)

    schema = "line int, " + ", ".join(f"{c} double" for c in columns[1:])
    sums = texts.select("text", "toxic").mapInPandas(run, schema).groupBy("line").agg(*[F.sum(c).alias(c) for c in columns[1:]])
    # One row for each line of the network, however many documents there are.
    total = np.array(sorted(map(tuple, sums.collect())))
    if not len(total):
        return start(np.zeros((2, BUCKETS)), np.zeros(2))
    model = start(total[1 : BUCKETS + 1, -2:].T, total[0, -2:])
    model.move(total[1:, 1:-2] / max(total[0, 1], 1))
    return model


def shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[str], np.ndarray]]:
    """All texts with their labels, so many at a time as a network learns from."""
    texts, marks, held = [], [], 0
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            texts.append(text or "")
            marks.append(toxic)
            held += len(texts[-1])
            if len(texts) >= SHARD or held >= SHARD_CHARACTERS:
                yield texts, np.array(marks, np.int64)
                texts, marks, held = [], [], 0
    if texts:
        yield texts, np.array(marks, np.int64)


def calibrate(model: Model, texts: DataFrame) -> None:
    """Set each language's threshold to the one with the fewest errors on ``texts (text, toxic)``.

    A language with fewer than 20 texts of either label takes the threshold of all texts.
    """
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(sent.value)
        for batch in batches:
            logits, languages = scorer.logits(batch["text"].tolist())
            bins = np.floor(np.clip(logits, -30, 30) / BIN).astype(np.int64)
            yield pd.DataFrame({"language": languages, "bin": bins, "toxic": batch["toxic"]})

    binned = texts.select("text", "toxic").mapInPandas(run, "language int, bin int, toxic int").groupBy("language", "bin")
    # At most one row for each language and bin.
    counted = binned.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).collect()
    counts = pd.DataFrame(counted, columns=["language", "bin", "clean", "toxic"])
    find = lambda of: threshold((of.index.to_numpy() + 0.5) * BIN, of["clean"].to_numpy(), of["toxic"].to_numpy())
    by_bin = lambda of: of.groupby("bin")[["clean", "toxic"]].sum()
    if counts["clean"].sum() and counts["toxic"].sum():
        model.thresholds[:] = find(by_bin(counts))
        for language, of in counts.groupby("language"):
            if min(of["clean"].sum(), of["toxic"].sum()) >= 20:
                model.thresholds[language] = find(by_bin(of))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; ``labels`` has ``doc_id, toxic``."""
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    texts = labelled_texts(docs, labels)
    n, toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not n or not 0 < toxic < n:
        return docs.select("doc_id", held_out, F.lit(toxic / n if n else 0.0).alias("score")).withColumn("predicted", predicted)
    kept = sets_thresholds(F.col("doc_id"))
    fitted = learn(texts.where(~kept), passes=-(-STEPS * BATCH // n))
    calibrate(fitted, texts.where(kept))
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scorer.scores(batch["text"].tolist())})

    scored = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")
    return scored.select("doc_id", held_out, "score", predicted)
