"""Language identification with a small convolutional network over bytes.

A text's UTF-8 bytes are cut into windows of fixed length. Filters of several
widths run over each window, the largest response of each filter feeds a softmax
over the languages, and a text gets the average over its windows. The network is
trained with numpy on a bounded sample of labelled texts.

A filter over one-hot bytes is a sum of table rows, one per place; the tables of
two neighbouring places are joined into one that two bytes index.

Null texts and texts without a letter are ``und`` with score 0. So is every text
if no row has both a text and a language to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, unused_prefix
from contrail.llm.words import slices, text_bytes
from contrail.operators.lineage import written

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"


def byte_windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last one of each filled with zeros, and the
    first window of each text (one more entry than texts)."""
    size = np.diff(at)
    first = np.concatenate([[0], np.cumsum(-(-size // WINDOW))])
    flat = np.zeros(first[-1] * WINDOW, np.uint8)
    flat[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - at[:-1], size)] = data
    return flat.reshape(-1, WINDOW), first


class ByteNetwork:
    """Filters ``tables[width][place, byte, filter]``, then a linear layer."""

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.tables = {w: random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.weights = random.normal(0, 0.2, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Per filter the tables to add up: entry 256 * a + b is the response to
        bytes a and b at places 0 and 1, or 2 and 3; a third byte has its own."""
        found = []
        for table in self.tables.values():
            for f in range(FILTERS):
                pairs = [(t[0, :, None] + t[1]).ravel() for t in (table[i : i + 2, :, f] for i in range(0, len(table) - 1, 2))]
                found.append(pairs + ([np.ascontiguousarray(table[2, :, f])] if len(table) == 3 else []))
        return found

    def responses(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> Iterator[np.ndarray]:
        """Each filter's response at every place: windows x places."""
        single = windows.astype(np.intp)
        pairs = single[:, :-1] * 256 + single[:, 1:]
        for i, parts in enumerate(tables):
            width = WIDTHS[i // FILTERS]
            total = parts[0].take(pairs[:, : WINDOW - width + 1], mode="clip")
            if width > 2:
                total += parts[1].take(single[:, 2:] if width == 3 else pairs[:, 2:], mode="clip")
            yield total

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        score = np.maximum(pooled, 0) @ self.weights[:-1] + self.weights[-1]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def __call__(self, windows: np.ndarray, at_once: int = 128) -> np.ndarray:
        """The languages' probabilities for every window."""
        tables = self.pair_tables()
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows) if self.languages else 0, at_once):
            found = self.responses(windows[i : i + at_once], tables)
            out[i : i + at_once] = self.probabilities(np.stack([f.max(axis=1) for f in found], axis=1))
        return out

    def train(self, windows: np.ndarray, target: np.ndarray, rounds: int = 6, batch: int = 256, rate: float = 0.01) -> None:
        """Adam on the cross-entropy; a filter learns at its largest response."""
        random = np.random.default_rng(11)
        values = [*self.tables.values(), self.weights]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(windows))
            for i in range(0, len(order), batch):
                part, wanted = windows[order[i : i + batch]], target[order[i : i + batch]]
                found = list(self.responses(part, self.pair_tables()))
                places = np.stack([f.argmax(axis=1) for f in found], axis=1)
                pooled = np.stack([f.max(axis=1) for f in found], axis=1)
                error = self.probabilities(pooled)
                error[np.arange(len(part)), wanted] -= 1
                error /= len(part)
                active = np.maximum(pooled, 0)
                back = (error @ self.weights[:-1].T) * (pooled > 0)
                gradients = []
                for k, width in enumerate(WIDTHS):
                    gradient = np.zeros_like(self.tables[width])
                    mine, there = (x[:, k * FILTERS : (k + 1) * FILTERS] for x in (back, places))
                    for j in range(width):
                        byte = np.take_along_axis(part, there + j, axis=1)
                        np.add.at(gradient[j], (byte, np.arange(FILTERS)[None]), mine)
                    gradients.append(gradient)
                gradients.append(np.concatenate([active.T @ error, error.sum(axis=0, keepdims=True)]))
                step += 1
                for v, g, m, s in zip(values, gradients, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth that training never sees."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")) % 5 == 0


def trained_network(docs: DataFrame, texts_per_language: int = 1000, windows_per_text: int = 4) -> ByteNetwork:
    """A network trained on about ``texts_per_language`` labelled texts of each
    language outside the held-out fifth, with evenly spread windows of each.
    Both numbers bound what reaches the driver, whatever the size of ``docs``."""
    labelled = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id"))
    # Written, so that the join knows how small it is and no text is shuffled.
    counts = written(labelled.groupBy(F.col("lang").alias("_lang")).count(), "language-counts")
    share = (F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5) * F.col("count")
    length, size = F.length("text"), WINDOW
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(windows_per_text - 1)),
        lambda i: F.col("text").substr(
            (F.greatest(length - size, F.lit(0)) * i / F.lit(max(windows_per_text - 1, 1))).cast("int") + 1, F.lit(size)
        ),
    )
    sample = (
        labelled.join(counts, F.col("lang") == F.col("_lang"))
        .where(share < texts_per_language)
        .select("doc_id", "lang", F.explode(F.array_distinct(starts)).alias("piece"))
        .orderBy("doc_id", "piece")
        .toArrow()
    )
    languages = sorted(set(sample.column("lang").to_pylist()))
    network = ByteNetwork(languages)
    if languages:
        pieces = sample.column("piece").combine_chunks()
        windows, first = byte_windows(*text_bytes(pieces))
        number = {name: i for i, name in enumerate(languages)}
        wanted = np.array([number[x] for x in sample.column("lang").to_pylist()])
        use = first[:-1][np.diff(first) > 0]
        network.train(windows[use], wanted[np.diff(first) > 0])
    return network


def with_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from all windows of each text.
    Columns of these two names are replaced."""
    model = docs.sparkSession.sparkContext.broadcast(network)
    docs = docs.drop("lang_pred", "score")
    names, known_letters = docs.columns, f"{unused_prefix(docs)}letters"
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.value
        for batch in batches:
            known = batch.column(known_letters).to_numpy(zero_copy_only=False)
            languages, scores = [], []
            for at, part in slices(batch.column("text")):
                windows, first = byte_windows(*text_bytes(part))
                sums = np.concatenate([np.zeros((1, len(network.languages))), np.cumsum(network(windows), axis=0)])
                mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
                for chance, letter in zip(mean, known[at : at + len(part)]):
                    sure = letter and len(chance)
                    languages.append(network.languages[int(chance.argmax())] if sure else UNDETERMINED)
                    scores.append(min(1.0, float(chance.max())) if sure else 0.0)
            columns = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(languages, pa.string()), pa.array(scores)], [*names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.withColumn(known_letters, letters).mapInArrow(predict, f"{schema}, lang_pred string, score double")


def languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of a table folder."""
    docs = read_table(spark, folder, "documents")
    found = with_language(docs.select("doc_id", "text"), trained_network(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
