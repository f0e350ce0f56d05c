"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics, ridge regression on
them is fitted from summed normal equations, and isotonic regression on rows the fit has not
seen turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.hashing import chunks, segment_hashes, text_buffers, words
from feedlens.llm.tables import stored

FEATURES = 256
#: Groups in which labelled rows are summed; with the bound on labelled rows, so few fit in memory.
SUM_GROUPS = 8
#: Steps of the raw score on which the calibration curve is fitted.
STEPS = 1000

#: Byte classes whose shares of a text are statistics: capitals, small letters, digits, blanks,
#: line ends, sentence marks, other ASCII marks one by one where spam and tables repeat them,
#: and bytes of characters beyond ASCII.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\r\n", b".,;:?'\"()-", b"!", b"|", b"#$%&*+<=>@[\\]^_`{}~/",
    bytes(range(128, 256)),
)
N_STATISTICS = len(CLASSES) + 6


def document_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text, taken over the whole text; an empty or null text has zeros."""
    data, offsets = text_buffers(column)
    member = np.zeros((256, len(CLASSES)))
    for k, group in enumerate(CLASSES):
        member[list(group), k] = 1
    out = np.zeros((len(offsets) - 1, N_STATISTICS))
    for first, last in chunks(offsets):
        base = offsets[first]
        part, own = data[base : offsets[last]], offsets[first : last + 1] - base
        starts, ends, text = words(part, own)
        hashes = segment_hashes(part, starts, ends)
        bounds = np.searchsorted(text, np.arange(last - first + 1)).tolist()
        for k in range(last - first):
            a, b = bounds[k], bounds[k + 1]
            if a == b:
                continue
            n_bytes, n_words = int(own[k + 1] - own[k]), b - a
            shares = np.bincount(part[own[k] : own[k + 1]], minlength=256) @ member / n_bytes
            own_words = hashes[a:b]
            out[first + k] = [
                *np.log(shares + 1e-3),
                np.log1p(n_bytes),
                np.log(float((ends[a:b] - starts[a:b]).mean())),
                float((own_words[1:] == own_words[:-1]).sum()) / n_words,
                len(np.unique(own_words)) / n_words,
                np.log(n_words) * len(np.unique(own_words)) / n_words,
                1.0,
            ]
    return out


@dataclass
class QualityModel:
    """A fitted scorer; `score` maps statistics to probabilities of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_at: np.ndarray
    curve: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.sqrt(2 / FEATURES) * np.cos((x - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([z, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.curve_at, self.curve)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Non-decreasing least-squares fit, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools[-1]
            pools[-1] = [(u * x + v * w) / (x + w), x + w, m + n]
    return np.concatenate([np.full(n, v) for v, _, n in pools])


def _group_sums(rows: DataFrame, schema: str, sums: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Sum arrays over the rows: each group of rows adds up its own, the driver the few groups."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(table: pa.Table) -> pa.Table:
        x = np.array(table["statistics"].to_pylist(), float)
        made = sums(x, table["quality"].to_numpy().astype(float))
        return pa.table({name: pa.array([made[name].ravel().tolist()], pa.list_(pa.float64())) for name in names})

    dealt = rows.select("statistics", "quality", F.pmod(F.xxhash64("doc_id"), F.lit(SUM_GROUPS)).alias("part"))
    found = dealt.groupBy("part").applyInArrow(run, schema).collect()
    return {name: np.sum([row[name] for row in found], axis=0) for name in names} if found else {}


def fit_quality(labelled: DataFrame, ridge: float = 1e-5, width: float = 1.0, max_rows: int = 200_000, seed: int = 5) -> QualityModel:
    """Fit on rows of (doc_id, statistics, quality).

    At most about `max_rows` rows are used, chosen by a hash of their ids; a quarter of them is
    kept for the calibration. `width` is the kernel's width relative to the root of the number
    of statistics. Without labelled rows, every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(N_STATISTICS, FEATURES)) / (width * np.sqrt(N_STATISTICS))
    model = QualityModel(
        np.zeros(N_STATISTICS), np.ones(N_STATISTICS), directions, rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5])
    )
    n = labelled.count()
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20))
    labelled = stored(labelled.withColumn("draw", chosen).where(F.col("draw") < (1 << 20) * min(1.0, max_rows / max(n, 1))), "labelled")
    fitted, checked = labelled.where(F.col("draw") % 4 != 0), labelled.where(F.col("draw") % 4 == 0)

    moments = _group_sums(fitted, "n array<double>, x array<double>, xx array<double>", lambda x, y: {"n": np.array([len(x)]), "x": x.sum(0), "xx": (x * x).sum(0)})
    if not moments:
        return model
    model.mean = moments["x"] / moments["n"]
    spread = np.sqrt(np.maximum(moments["xx"] / moments["n"] - model.mean**2, 0))
    model.scale = np.where(spread > 1e-6, spread, 1.0)

    def equations(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        z = model.features(x)
        return {"zz": z.T @ z, "zy": z.T @ y}

    sums = _group_sums(fitted, "zz array<double>, zy array<double>", equations)
    size = FEATURES + 1
    penalty = ridge * float(moments["n"][0]) * np.eye(size)
    penalty[-1, -1] = 0
    model.weights = np.linalg.solve(sums["zz"].reshape(size, size) + penalty + 1e-9 * np.eye(size), sums["zy"])

    def steps(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        at = np.rint(model.raw(x) * STEPS).astype(int)
        return {"n": np.bincount(at, minlength=STEPS + 1), "ones": np.bincount(at, y, minlength=STEPS + 1)}

    counts = _group_sums(checked, "n array<double>, ones array<double>", steps)
    at = np.flatnonzero(counts["n"]) if counts else np.zeros(0, int)
    if len(at):
        model.curve_at, model.curve = at / STEPS, isotonic(counts["ones"][at] / counts["n"][at], counts["n"][at])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Callable[[str], object] | None = None) -> DataFrame:
    """Score every document by how likely its quality label would be 1.

    `docs` has doc_id and text, `labels` doc_id and quality (0 or 1; other values and nulls
    teach nothing). `held_out` makes, from the name of the id column, a condition for rows
    whose labels must not be learnt from. Only statistics of the text enter a score. Returns
    (doc_id, score), one row for each row of `docs`; empty and null texts are scored too.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = document_statistics(batch.column(1)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float32()))], ["doc_id", "statistics"])

    measured = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, statistics array<float>"), "statistics")
    known = labels.select("doc_id", "quality").where("quality in (0, 1)")
    if held_out is not None:
        known = known.where(~held_out("doc_id"))
    model = fit_quality(measured.join(known, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, N_STATISTICS).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
