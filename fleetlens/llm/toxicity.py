"""Score texts for toxicity with a small convolutional network.

A word and its first four bytes are hashed to embeddings, which are added, so that
forms of a word that weren't in the training texts count too.  Filters of several widths slide over them, and
each filter's largest response over the whole text goes into a logistic output.
The network is trained here, on all labelled texts, in many tasks at once.  How common
a score is differs by language, so the threshold is set for each one; a text's
language is told from its most common words, not from a column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved
from fleetlens.llm.words import alnum_words

THRESHOLD = 0.3
SHARD_BYTES = 1 << 24  # of the texts on which one task trains its copy of the network, about
TURNS = 6  # how often training passes over all texts
SLOTS = 1 << 26  # bits that tell, by a hash of its id, whether a text may have a label
SEED = 7
PART = 1 << 13  # values of the network that are averaged together
STEPS = 1000  # for each unit of the output, when thresholds are chosen
BUCKETS = 1 << 16
EMBEDDING, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
# Frequent short words that tell languages apart.
COMMON_WORDS = {
    "de": "der die das und ist nicht ein zu mit auf für dem den von",
    "en": "the of and to is that it was for with on be by this",
    "es": "el los las que y un del por con una es se en no",
    "fr": "le les des est et un une du que dans pour qui sur il",
}


def word_numbers(words: list[bytes]) -> np.ndarray:
    """The two embeddings of each word: its own and that of its first four bytes."""
    whole = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % BUCKETS
    stems = np.array(words, "S4").view(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(16)
    return np.stack([whole, stems], 1)


def _common_words() -> np.ndarray:
    """The number of the language, from 1, for each word hash that belongs to one of them."""
    out = np.zeros(BUCKETS, np.int8)
    for k, words in enumerate(COMMON_WORDS.values(), 1):
        out[word_numbers([w.encode() for w in words.split()])[:, 0]] = k
    return out


_LANGUAGE = _common_words()


def _language(numbers: np.ndarray) -> int:
    """The number of the language with the most common words in a text, from 1, or 0 for none."""
    found = np.bincount(_LANGUAGE[numbers[:, 0]], minlength=len(COMMON_WORDS) + 1)
    found[0] = 0
    return int(found.argmax())


@dataclass
class ToxicityModel:
    """Responses of each filter to each word at each place in it, and the output weights.

    Embedding and filters only ever occur as a product, so scoring looks up the product.
    """

    response: np.ndarray  # (BUCKETS, sum(WIDTHS) * FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    shift: np.ndarray  # by language: added to the output, so that THRESHOLD separates best

    def output(self, numbers: np.ndarray) -> float:
        best = np.zeros(len(self.bias))
        for start in range(0, len(numbers), 4096):
            part = numbers[start : start + 4096 + max(WIDTHS) - 1]
            rows = self.response[part[:, 0]] + self.response[part[:, 1]]
            best = np.maximum(best, [x for f in _responses(rows) for x in f.max(axis=0, initial=-np.inf)] + self.bias)
        return float(best @ self.weights + self.intercept)

    def score(self, words: list[bytes]) -> float:
        numbers = word_numbers(words)
        output = self.output(numbers) + self.shift[_language(numbers)]
        return float(1 / (1 + np.exp(-np.clip(output, -30, 30))))


def _responses(rows: np.ndarray) -> list[np.ndarray]:
    """For each width, the responses of its filters at every place where they fit."""
    out, column = [], 0
    for width in WIDTHS:
        n = max(0, len(rows) - width + 1)
        out.append(sum(rows[i : n + i, column + i * FILTERS : column + (i + 1) * FILTERS] for i in range(width)))
        column += width * FILTERS
    return out


def _pooled(rows: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest response over the text, at least 0, and where it is, or -1."""
    best, place = np.zeros(len(bias), np.float32), np.full(len(bias), -1)
    for k, total in enumerate(_responses(rows)):
        if len(total):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            place[own] = total.argmax(axis=0)
            best[own] = total.max(axis=0) + bias[own]
    place[best <= 0] = -1
    return np.maximum(best, 0), place


def _shapes() -> dict[str, tuple[int, ...]]:
    n = len(WIDTHS) * FILTERS
    shapes = {"embedding": (BUCKETS, EMBEDDING), "bias": (n,), "weights": (n,), "intercept": (1,)}
    shapes |= {f"filter {width}": (width, EMBEDDING, FILTERS) for width in WIDTHS}
    # how far each value, or each row of the embedding, has been moved so far
    return shapes | {f"{name} moved": shape[:1] if name == "embedding" else shape for name, shape in shapes.items()}


def _views(values: np.ndarray) -> dict[str, np.ndarray]:
    """The parts of a network by name, as views into its values."""
    out, start = {}, 0
    for name, shape in _shapes().items():
        out[name] = values[start : start + np.prod(shape)].reshape(shape)
        start += out[name].size
    return out


def _untrained(seen: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The values of a new network.

    ``seen`` says in how many texts of either label each word or stem is; ``totals``, how many there are.
    """
    random = np.random.default_rng(SEED)
    values = np.full(sum(int(np.prod(shape)) for shape in _shapes().values()), 1e-3, np.float32)
    net = _views(values)
    net["embedding"][:] = random.normal(0, 0.1, (BUCKETS, EMBEDDING))
    # the first component starts as how much likelier a word or stem is in toxic texts
    net["embedding"][:, 0] = np.log(((seen[1] + 2) / (totals[1] + 4)) / ((seen[0] + 2) / (totals[0] + 4))) / 2
    for width in WIDTHS:
        net[f"filter {width}"][:] = random.normal(0, 0.2, (width, EMBEDDING, FILTERS))
        net[f"filter {width}"][:, 0, :] = np.abs(net[f"filter {width}"][:, 0, :]) + 0.3
    net["bias"][:], net["weights"][:], net["intercept"][:] = -0.5, 0.2, -2.0
    return values


def _table(net: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return np.concatenate([rows @ net[f"filter {width}"][i] for width in WIDTHS for i in range(width)], axis=1)


def _learn(net: dict[str, np.ndarray], own: np.ndarray, label: int, rate: float = 0.05) -> None:
    """Move the network towards the label of one text, given as its word numbers."""
    if not len(own):
        return
    embedding, moved = net["embedding"], net["embedding moved"]
    vectors = embedding[own].sum(axis=1)
    best, place = _pooled(_table(net, vectors), net["bias"])
    error = 1 / (1 + np.exp(-np.clip(best @ net["weights"] + net["intercept"][0], -30, 30))) - label
    if abs(error) < 0.02:
        return
    back = error * net["weights"] * (place >= 0)
    for name, step in (("weights", error * best + 1e-4 * net["weights"]), ("intercept", error), ("bias", back)):
        net[f"{name} moved"] += step**2
        net[name] -= rate * step / np.sqrt(net[f"{name} moved"])
    for j, width in enumerate(WIDTHS):
        f, f_moved = net[f"filter {width}"], net[f"filter {width} moved"]
        for c in np.flatnonzero(place[j * FILTERS : (j + 1) * FILTERS] >= 0):
            at, g = place[j * FILTERS + c], back[j * FILTERS + c]
            words = own[at : at + width]
            to_filter, to_words = g * vectors[at : at + width], g * f[:, :, c]
            f_moved[:, :, c] += to_filter**2
            f[:, :, c] -= rate * to_filter / np.sqrt(f_moved[:, :, c])
            moved[words] += (to_words**2).mean(axis=1)[:, None]
            embedding[words] -= rate * to_words[:, None] / np.sqrt(moved[words])[:, :, None]


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint16).reshape(-1, 2)


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def _labelled_slots(labels: DataFrame) -> np.ndarray:
    """One bit for each slot, set if the id of a label falls into it."""
    slot = _slot(F.col("id"))
    found = labels.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot % (1 << 15)).alias("bits")).toArrow()
    out = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for part, bits in zip(found["part"].to_pylist(), found["bits"].to_pylist(), strict=True):
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _numbered(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, place, words)`` of every text that has a label, and of the few others whose ids share a slot with one.

    The others are left out before texts are shuffled, as most texts of a corpus may have no label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_labelled_slots(labels))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch["slot"].to_numpy()
            own = batch.filter(pa.array((shared.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            packed = [word_numbers(alnum_words(t)).astype(np.uint16).tobytes() for t in own["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([own["id"], own["place"], pa.array(packed, pa.binary())], ["id", "place", "words"])

    rows = docs.select("id", F.xxhash64("id", "text").alias("place"), _slot(F.col("id")).alias("slot"), "text")
    return rows.mapInArrow(number, rows.select("id", "place", F.col("text").alias("words")).schema)


def _training_texts(docs: DataFrame, labels: DataFrame, shard_bytes: int) -> DataFrame:
    """``(shard, place, held, label, words)`` of every labelled text, dealt by a hash to shards of about ``shard_bytes`` of text.

    ``docs`` is ``(id, text)``, ``labels`` is ``(id, label)``.  Each file holds whole shards, one after another.
    """
    labels = labels.distinct().hint("merge")  # they grow with the corpus, so no task gets them all
    size = docs.select("id", F.octet_length("text").alias("size")).join(labels, "id").agg(F.sum("size")).first()[0] or 0
    shards = 1 + size // shard_bytes
    rows = _numbered(docs, labels).join(labels, "id")
    rows = rows.select(F.pmod("place", F.lit(shards)).alias("shard"), "place", (F.pmod(F.xxhash64("place"), F.lit(5)) == 0).alias("held"), "label", "words")
    return saved(rows.repartition(shards, "shard").sortWithinPartitions("shard", "place", "label"), "training-texts")


def _word_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts of either label each word or stem is, and how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS + 1), np.int64)  # the last column counts the texts
        for batch in batches:
            for label, words in zip(batch["label"].to_pylist(), batch["words"].to_pylist(), strict=True):
                seen[label, np.unique(_numbers(words))] += 1
                seen[label, BUCKETS] += 1
        label, number = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(number), pa.array(seen[label, number])], ["label", "number", "n"])

    counts = texts.select("label", "words").mapInArrow(count, "label bigint, number bigint, n bigint")
    found = counts.groupBy("label", "number").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros((2, BUCKETS + 1))
    seen[found["label"].to_numpy(), found["number"].to_numpy()] = found["n"].to_numpy()
    return seen[:, :BUCKETS], seen[:, BUCKETS]


def _trained_once(texts: DataFrame, values: np.ndarray, turn: int) -> np.ndarray:
    """The values after each shard has trained on all its texts, starting from ``values``.

    Each value moves by the mean of the shards that moved it, so that a word of few shards learns as fast as a common one.
    """
    shared = texts.sparkSession.sparkContext.broadcast(values)

    def moves(shard: int, own: np.ndarray) -> pa.RecordBatch:
        parts = [(own[k : k + PART] - shared.value[k : k + PART]).tobytes() for k in range(0, len(own), PART)]
        return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array([shard] * len(parts), pa.int64()), pa.array(parts)],
                                          ["part", "shard", "move"])

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = own = net = random = None
        for batch in batches:
            shards, label, words = batch["shard"].to_numpy(), batch["label"].to_numpy(), batch["words"]
            for rows in np.split(np.arange(len(shards)), np.flatnonzero(np.diff(shards)) + 1):
                if len(rows) and shards[rows[0]] != shard:
                    if shard is not None:
                        yield moves(shard, own)
                    shard, own = int(shards[rows[0]]), shared.value.copy()
                    net, random = _views(own), np.random.default_rng([SEED, turn, shard])
                for k in random.permutation(rows) if len(rows) else ():
                    _learn(net, _numbers(words[int(k)].as_py()), label[k])
        if shard is not None:
            yield moves(shard, own)

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        total, moved = 0.0, 0
        for move in rows.sort_values("shard")["move"]:
            one = np.frombuffer(move, np.float32)
            total, moved = total + one.astype(np.float64), moved + (one != 0)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "move": [(total / np.maximum(moved, 1)).astype(np.float32).tobytes()]})

    found = texts.select("shard", "label", "words").mapInArrow(train_shards, "part bigint, shard bigint, move binary")
    found = found.groupBy("part").applyInPandas(mean, "part bigint, move binary").toArrow()
    out = values.copy()
    for part, move in zip(found["part"].to_pylist(), found["move"].to_pylist(), strict=True):
        out[part * PART : (part + 1) * PART] += np.frombuffer(move, np.float32)
    shared.unpersist()
    return out


def _calibrate(model: ToxicityModel, texts: DataFrame) -> None:
    """For each language, put the cut with the best F1 score at ``THRESHOLD``; a language with few toxic texts takes the common cut.

    Texts are counted by output in steps of 1/``STEPS``, so what comes back doesn't grow with them.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [_numbers(words) for words in batch["words"].to_pylist()]
            step = [round(float(np.clip(shared.value.output(x), -30, 30)) * STEPS) for x in numbers]
            yield pa.RecordBatch.from_arrays([pa.array(map(_language, numbers), pa.int64()), pa.array(step, pa.int64()), batch["label"]],
                                             ["language", "step", "label"])

    found = texts.select("label", "words").mapInArrow(outputs, "language bigint, step bigint, label int")
    counts = found.groupBy("language", "step").agg(F.count("label").alias("n"), F.sum("label").alias("toxic")).toPandas()
    target = np.log(THRESHOLD / (1 - THRESHOLD))

    def cut(own: pd.DataFrame) -> float:
        ranked = own.groupby("step")[["n", "toxic"]].sum().sort_index(ascending=False)
        hits, steps = ranked["toxic"].cumsum().to_numpy(), ranked.index.to_numpy()
        last = int(np.argmax(2 * hits / (ranked["n"].cumsum().to_numpy() + hits[-1])))
        below = steps[last + 1] if last + 1 < len(steps) else steps[last] - STEPS
        return float(steps[last] + below) / 2 / STEPS

    if counts["toxic"].sum():
        model.shift[:] = target - cut(counts)
        for k in range(len(model.shift)):
            own = counts[counts["language"] == k]
            if own["toxic"].sum() >= 20:
                model.shift[k] = target - cut(own)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", shard_bytes: int = SHARD_BYTES) -> ToxicityModel:
    """Train on every labelled text for which ``usable`` holds; a fifth of them, chosen by a hash, sets the thresholds.

    Labels other than 0 and 1, and null texts, are left out.  In each of ``TURNS`` turns, every shard of the texts trains
    a copy of the network in a task of its own, and the copies are averaged.  Only the network itself comes back from the tasks.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    own = docs if usable is None else docs.where(usable)
    own = own.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = own.select("id").union(known.select("id")).schema["id"].dataType  # equal ids have equal hashes only in one type
    own, known = (rows.withColumn("id", F.col("id").cast(id_type)) for rows in (own, known))
    texts = _training_texts(own, known, shard_bytes)
    used = texts.where("not held")
    values = _untrained(*_word_counts(used))
    for turn in range(TURNS):
        values = _trained_once(used, values, turn)
    net = _views(values)
    model = ToxicityModel(_table(net, net["embedding"]), net["bias"], net["weights"], float(net["intercept"][0]), np.zeros(len(COMMON_WORDS) + 1))
    _calibrate(model, texts.where("held"))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``toxicity``, the score of the whole text from 0 to 1.  Null and empty texts get that of no words."""
    rows = docs.drop("toxicity")
    names = [c for c in rows.columns if c != text_col or keep_text]
    text_at, kept = rows.columns.index(text_col), [rows.columns.index(c) for c in names]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(alnum_words(t)) for t in batch.column(text_at).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(scores, pa.float64())], [*names, "toxicity"])

    return rows.mapInArrow(score, rows.select(*names).withColumn("toxicity", F.lit(0.0)).schema)
