"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. A word comes in as the sum of
embeddings of the word itself and of its first and last characters, so unseen
forms of a known root are recognised. Two recurrent passes, one in each direction,
give every word a state; attention picks the states that matter. A text is judged
by its worst windows: one insult in a long text is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailspark.llm.labelled import in_fold, labelled_sample
from trailspark.llm.wordhash import Words, fold_case, mix, words

LEAST_SCORE = 0.5
SAMPLE_PER_LABEL = 2500
WINDOW, STRIDE = 32, 24
BUCKETS = 1 << 14
VIEWS = 5  # the word; its first 3, 4 and 5 bytes; its last 3
EMBEDDING, HIDDEN = 8, 10
BATCH_WINDOWS = 2048
HIDE = 0.3
LEAST_STEPS = 600


def word_views(found: Words) -> np.ndarray:
    """Embedding rows of every word, one column per view; row 0 of the table is for places without a word."""
    length = found.ends - found.begins
    raw = fold_case(found.raw)
    first = np.zeros(len(length), np.uint64)
    columns = [found.hashes]
    for k in range(5):
        letter = np.where(k < length, raw[np.minimum(found.begins + k, found.ends - 1)], 0) if len(length) else first
        first = first | (letter.astype(np.uint64) << np.uint64(8 * k))
        if k >= 2:
            columns.append(mix(first))
    last = np.zeros(len(length), np.uint64)
    for k in range(3):
        letter = np.where(k < length, raw[np.maximum(found.ends - 1 - k, found.begins)], 0) if len(length) else last
        last = last | (letter.astype(np.uint64) << np.uint64(8 * k))
    columns.append(mix(last))
    rows = [(c >> np.uint64(50)).astype(np.int32) + 1 + view * BUCKETS for view, c in enumerate(columns)]
    return np.stack(rows, axis=1)


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, word positions) of windows that cover every word; positions beyond a text's end are -1.

    The last window of a text ends with its last word, so it is as full as any.
    """
    counts = np.diff(bounds)
    made = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STRIDE), 0)
    text = np.repeat(np.arange(len(counts)), made)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made)
    start = np.minimum(turn * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    place = start[:, None] + np.arange(WINDOW)
    return text, np.where(place < counts[text, None], place + bounds[text, None], -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Weights by name; ``f`` and ``b`` stand for the forward and the backward pass."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 3) -> Network:
        draw = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (draw.standard_normal(shape) * scale).astype(np.float32)

        weights = {"table": normal(1 + VIEWS * BUCKETS, EMBEDDING, scale=0.1)}
        weights["table"][0] = 0
        for way in "fb":
            weights["in_" + way] = normal(EMBEDDING, 3 * HIDDEN, scale=EMBEDDING**-0.5)
            weights["state_" + way] = normal(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5)
            weights["bias_" + way] = np.zeros(3 * HIDDEN, np.float32)
        weights["attend"] = normal(2 * HIDDEN, scale=0.1)
        weights["out"] = normal(2 * HIDDEN, scale=0.3)
        weights["out_bias"] = np.full(1, -1.0, np.float32)
        return cls(weights)

    def embedded(self, views: np.ndarray) -> np.ndarray:
        """Input vectors of words, and a zero vector at the end for position -1."""
        table = self.weights["table"]
        total = np.zeros((len(views) + 1, EMBEDDING), np.float32)
        for view in range(views.shape[1]):
            total[:-1] += table[views[:, view]]
        return total

    def logits(self, inputs: np.ndarray, there: np.ndarray, steps: dict | None = None) -> np.ndarray:
        """One logit per window from ``inputs`` (place, window, embedding); ``steps`` keeps what training needs."""
        w, (length, count, _) = self.weights, inputs.shape
        states = np.empty((length, count, 2 * HIDDEN), np.float32)
        for side, way in enumerate("fb"):
            state = np.zeros((count, HIDDEN), np.float32)
            into = w["in_" + way], w["state_" + way], w["bias_" + way]
            kept = []
            for t in range(length) if way == "f" else range(length - 1, -1, -1):
                given = inputs[t] @ into[0] + into[2]
                own = state @ into[1]
                gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
                keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
                before, state = state, new + keep * (state - new)
                states[t, :, side * HIDDEN : (side + 1) * HIDDEN] = state
                if steps is not None:
                    kept.append((t, before, keep, reset, new, own[:, 2 * HIDDEN :]))
            if steps is not None:
                steps[way] = kept
        marks = np.where(there, states @ w["attend"], -1e9)
        marks = np.exp(marks - marks.max(axis=0))
        share = marks / marks.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        if steps is not None:
            steps |= {"states": states, "share": share, "pooled": pooled}
        return pooled @ w["out"] + w["out_bias"][0]

    def judged(self, views: np.ndarray, there: np.ndarray, part: float = 1.0) -> np.ndarray:
        """Logits of windows given as embedding rows (window, place, view), with embeddings scaled by ``part``."""
        parts = []
        for i in range(0, len(views), BATCH_WINDOWS):
            inputs = self.weights["table"][views[i : i + BATCH_WINDOWS]].sum(axis=2) * np.float32(part)
            parts.append(self.logits(inputs.transpose(1, 0, 2), there[i : i + BATCH_WINDOWS].T))
        return np.concatenate(parts)

    def slopes(self, views: np.ndarray, there: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss for windows given as embedding rows (place, window, view)."""
        w = self.weights
        inputs = w["table"][views].sum(axis=2)
        steps: dict = {}
        error = ((_sigmoid(self.logits(inputs, there, steps)) - wanted) / len(wanted)).astype(np.float32)
        states, share, pooled = steps["states"], steps["share"], steps["pooled"]
        found = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
        pull = error[:, None] * w["out"]
        marks = share * (np.einsum("nh,tnh->tn", pull, states) - (pull * pooled).sum(axis=1))
        found["attend"] = np.einsum("tn,tnh->h", marks, states)
        on_states = share[:, :, None] * pull + marks[:, :, None] * w["attend"]
        on_inputs = np.zeros_like(inputs)
        for side, way in enumerate("fb"):
            own_part = slice(side * HIDDEN, (side + 1) * HIDDEN)
            flow = np.zeros_like(pooled[:, :HIDDEN])
            sums = [np.zeros_like(w[name + way]) for name in ("in_", "state_", "bias_")]
            for t, before, keep, reset, new, own in reversed(steps[way]):
                flow = flow + on_states[t, :, own_part]
                on_new = flow * (1 - keep) * (1 - new * new)
                on_keep = flow * (before - new) * keep * (1 - keep)
                on_reset = on_new * own * reset * (1 - reset)
                given = np.concatenate([on_keep, on_reset, on_new], axis=1)
                from_state = np.concatenate([on_keep, on_reset, on_new * reset], axis=1)
                sums[0] += inputs[t].T @ given
                sums[1] += before.T @ from_state
                sums[2] += given.sum(axis=0)
                on_inputs[t] += given @ w["in_" + way].T
                flow = flow * keep + from_state @ w["state_" + way].T
            found |= dict(zip(("in_" + way, "state_" + way, "bias_" + way), sums))
        found["table"] = np.zeros_like(w["table"])
        flat = on_inputs.reshape(-1, EMBEDDING)
        for view in range(views.shape[2]):
            np.add.at(found["table"], views[:, :, view].reshape(-1), flat)
        found["table"][0] = 0
        return found


def train(views: np.ndarray, there: np.ndarray, text: np.ndarray, toxic: np.ndarray, batch: int = 256) -> Network:
    """Fit a network to windows (window, place, view) of texts whose labels are ``toxic``.

    A toxic text has harmless windows too. After two passes over all, only windows
    of toxic texts that look toxic, and each one's worst, count as examples of it.
    Views are left out at random, so that no single one is learned by heart.
    """
    network, draw = Network.fresh(), np.random.default_rng(11)
    first = {name: np.zeros_like(value) for name, value in network.weights.items()}
    second = {name: np.zeros_like(value) for name, value in network.weights.items()}
    use, wanted, step = np.arange(len(text)), toxic[text].astype(np.float32), 0
    passes = int(np.clip(LEAST_STEPS * batch / len(text), 6, 40))
    for turn in range(passes):
        if turn >= 2:
            logit = network.judged(views, there, 1 - HIDE)
            worst = np.full(len(toxic), -np.inf)
            np.maximum.at(worst, text, logit)
            use = np.flatnonzero((wanted == 0) | (logit > 0) | (logit == worst[text]))
        rate = 0.01 if turn < passes - 2 else 0.003
        order = draw.permutation(use)
        for i in range(0, len(order), batch):
            some = order[i : i + batch]
            step += 1
            shown = views[some] * (draw.random(views[some].shape, np.float32) > HIDE)
            for name, slope in network.slopes(shown.transpose(1, 0, 2), there[some].T, wanted[some]).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                network.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
    network.weights["table"] *= 1 - HIDE  # from now on all views are shown
    return network


@dataclass(frozen=True)
class ToxicityModel:
    """``scale`` turns a text's highest logit, the logarithm of its number of windows and 1 into its own logit."""

    network: Network
    scale: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for every text; 0 for one without words."""
        made = [np.zeros(0)]
        for found in words(texts):
            worst, count = self.worst(found)
            logit = self.scale[0] * np.where(count, worst, 0) + self.scale[1] * np.log(np.maximum(count, 1)) + self.scale[2]
            made.append(np.where(count, _sigmoid(logit), 0.0))
        return np.concatenate(made)

    def worst(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Highest logit and number of windows by text."""
        text, place = windows(found.bounds)
        worst = np.full(found.texts, -np.inf)
        np.maximum.at(worst, text, self.logits(found, place))
        return worst, np.bincount(text, minlength=found.texts)

    def logits(self, found: Words, place: np.ndarray) -> np.ndarray:
        """Logit of every window, given as places of its words."""
        inputs = self.network.embedded(word_views(found))
        made = [np.zeros(0, np.float32)]
        for i in range(0, len(place), BATCH_WINDOWS):
            some = place[i : i + BATCH_WINDOWS].T
            made.append(self.network.logits(inputs[some], some >= 0))
        return np.concatenate(made)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, windows_per_text: int = 12) -> ToxicityModel:
    """Learn from labels outside the held-out fold.

    Up to ``2 * per_label`` texts are used. Four in five train the network, twice: first on
    ``windows_per_text`` windows spread over each text, then anew on those of all its windows that the first
    network finds most toxic, so a single toxic one in a long text is learned from. The other texts
    tell how logits become probabilities. Only word views and final logits reach the driver. Without labels of both
    kinds all texts score 0.
    """
    sample, share = labelled_sample(docs, labels, "toxic", per_label, in_fold(F.col("doc_id")))
    judging = F.xxhash64("text") % 5 == 0

    def learned(before: Broadcast | None) -> Network | None:
        """Network trained on windows spread over each text, or on those that the model ``before`` finds most toxic."""

        def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for found in words(batch.column(0)):
                    rows = np.concatenate([word_views(found), np.zeros((1, VIEWS), np.int32)])
                    text, place = windows(found.bounds)
                    logits = before and before.value.logits(found, place)
                    for i in range(found.texts):
                        own = np.arange(np.searchsorted(text, i), np.searchsorted(text, i, side="right"))
                        if len(own):
                            if before:
                                own = np.sort(own[np.argsort(-logits[own], kind="stable")[:windows_per_text]])
                            else:
                                own = own[np.unique(np.linspace(0, len(own) - 1, windows_per_text).astype(int))]
                            label = batch.column(1).slice(found.first + i, 1)
                            yield pa.RecordBatch.from_arrays([pa.array([rows[place[own]].tobytes()]), label], ["views", "label"])

        seen = sample.where(~judging).mapInArrow(view, "views binary, label int").toArrow()
        toxic = seen["label"].to_numpy()
        if not (toxic == 1).any() or not (toxic == 0).any():
            return None
        blobs = seen["views"].to_pylist()
        order = sorted(range(len(blobs)), key=lambda i: (blobs[i], toxic[i]))  # rows arrive in any order
        texts = [np.frombuffer(blobs[i], np.int32).reshape(-1, WINDOW, VIEWS) for i in order]
        views = np.concatenate(texts)
        return train(views, views[:, :, 0] > 0, np.repeat(np.arange(len(texts)), [len(t) for t in texts]), toxic[order])

    to_tasks = docs.sparkSession.sparkContext.broadcast
    network = learned(None)
    if network is None:
        return ToxicityModel(Network.fresh(), np.array([0.0, 0.0, -30.0]))
    network = learned(to_tasks(ToxicityModel(network, np.array([1.0, 0.0, 0.0]))))
    trained = to_tasks(ToxicityModel(network, np.array([1.0, 0.0, 0.0])))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column(0)):
                worst, count = trained.value.worst(found)
                columns = [pa.array(worst), pa.array(count), batch.column(1).slice(found.first, found.texts)]
                yield pa.RecordBatch.from_arrays(columns, ["worst", "windows", "label"])

    judged = sample.where(judging).mapInArrow(judge, "worst double, windows long, label int").where("windows > 0").toPandas()
    judged = judged.sort_values(["worst", "windows", "label"])
    toxic = judged["label"].to_numpy()
    if not (toxic == 1).any() or not (toxic == 0).any():
        return trained.value
    heft = np.where(toxic == 1, share / (toxic == 1).mean(), (1 - share) / (toxic == 0).mean())
    return ToxicityModel(network, _calibrated(judged["worst"].to_numpy(), judged["windows"].to_numpy(), toxic, heft))


def _calibrated(worst: np.ndarray, count: np.ndarray, toxic: np.ndarray, heft: np.ndarray) -> np.ndarray:
    """Weighted logistic regression from the worst window and the number of windows to the text's label."""
    rows = np.stack([worst, np.log(count), np.ones(len(worst))], axis=1)
    scale = np.array([1.0, 0.0, 0.0])
    for _ in range(30):
        chance = _sigmoid(rows @ scale)
        slope = rows.T @ (heft * (toxic - chance)) - 0.1 * (scale - [1, 0, 0])
        curve = (rows * (heft * chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(3)
        scale = scale + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return scale


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), replacing columns of these names.

    Null, empty and white-space texts score 0. Each row is scored by its whole text alone.
    """
    docs = docs.drop("score", "predicted")
    model = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.scores(batch.column(text_column))
            yield batch.append_column("score", pa.array(scores)).append_column("predicted", pa.array((scores >= LEAST_SCORE).astype(np.int32)))

    added = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *added]))
