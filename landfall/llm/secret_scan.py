"""Find credentials in texts by fixed rules and a character network.

Three rules find assignments, access keys and long hexadecimal strings.  A small
convolutional network reads every other long token with the characters around it
and adds those that look like the findings it was trained on.  Its probabilities are
calibrated on findings kept out of training, and its threshold is the highest, up to
even odds, that still recalls a wanted share of them.  Where there are many findings,
Spark deals them into parts: every part trains the network, and the mean goes on.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.texts import frees_memory

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")
MODEL = "model"
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

LEFT, VALUE, RIGHT = 24, 40, 8
WIDTH = LEFT + VALUE + RIGHT
STRETCH = 1 << 15
KERNEL, FILTERS, LETTERS = 5, 16, 8
LAYERS = {"letters": (128, LETTERS), "kernel": (KERNEL * LETTERS, FILTERS), "shift": (FILTERS,), "output": (FILTERS,), "bias": ()}
ROUNDS = 6

Span = tuple[int, int, str]


def rule_spans(text: str) -> list[Span]:
    """Start, end and kind of what the fixed rules find, by start and then in the order of ``KINDS``."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Every long token that mixes digits and letters or signs."""
    return [
        m.span() for m in CANDIDATE.finditer(text) if not m[0].isdigit() and any(c.isdigit() for c in m[0])
    ]


def window(text: str, token: tuple[int, int], part: tuple[int, int]) -> np.ndarray:
    """Character codes before a token, in a part of it and after it; 0 where there is none, 127 beyond ASCII."""
    start, end = token
    parts = (text[max(0, start - LEFT) : start].rjust(LEFT, "\0"), text[part[0] : part[1]].ljust(VALUE, "\0"))
    codes = np.frombuffer((parts[0] + parts[1] + text[end : end + RIGHT].ljust(RIGHT, "\0")).encode("utf-32-le"), np.uint32)
    return np.minimum(codes, 127).astype(np.uint8)


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """A token in parts that fit into a window; the last one ends with the token."""
    if end - start <= VALUE:
        return [(start, end)]
    return [(at, at + VALUE) for at in (*range(start, end - VALUE, VALUE), end - VALUE)]


@dataclass
class SecretModel:
    """Weights of the network, its calibration and its threshold."""

    letters: np.ndarray
    kernel: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    bias: float
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def layers(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = self.letters[windows]
        spread = np.lib.stride_tricks.sliding_window_view(seen, KERNEL, axis=1).reshape(len(windows), seen.shape[1] - KERNEL + 1, -1)
        active = spread @ self.kernel + self.shift
        return spread, active, np.maximum(active.max(1), 0)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return self.layers(windows)[2] @ self.output + self.bias

    def calibrated(self, logits: np.ndarray) -> np.ndarray:
        slope, offset = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * logits + offset, -30, 30)))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self.calibrated(self.logits(windows))

    def highest(self, codes: np.ndarray) -> float:
        """Highest probability of a longer token's windows: one for every part of ``VALUE`` characters."""
        left, token, right = np.split(codes, [LEFT, len(codes) - RIGHT])
        around = np.maximum(self.layers(left[None])[2], self.layers(right[None])[2])
        edge, tops = KERNEL - 1, []
        for low in range(0, len(token) - VALUE + 1, STRETCH):
            stretch = token[low : low + STRETCH + VALUE - 1]
            parts = np.lib.stride_tricks.sliding_window_view(stretch, VALUE)
            begin = np.hstack([np.tile(left[-edge:], (len(parts), 1)), parts[:, :edge]])
            finish = np.hstack([parts[:, -edge:], np.tile(right[:edge], (len(parts), 1))])
            inside = np.lib.stride_tricks.sliding_window_view(self.layers(stretch[None])[1][0], VALUE - edge, axis=0).max(-1)
            pooled = np.maximum.reduce([inside, self.layers(begin)[2], self.layers(finish)[2], np.tile(around, (len(parts), 1))])
            tops.append((pooled @ self.output + self.bias).max())
        return float(self.calibrated(max(tops)))


def set_aside(labels: np.ndarray) -> np.ndarray:
    """Every fourth finding of each label, which calibrates and does not train."""
    aside = np.zeros(len(labels), bool)
    for kind in (0, 1):
        aside[np.flatnonzero(labels == kind)[::4]] = True
    return aside


def train(
    model: SecretModel, windows: np.ndarray, labels: np.ndarray, order: np.ndarray, rng: np.random.Generator, paces: Iterable[float]
) -> None:
    """Pass over the findings in ``order``, shuffled anew, once for each of the ``paces``."""
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    speeds: dict[str, np.ndarray | float] = {}
    for pace in paces:
        rng.shuffle(order)
        for low in range(0, len(order), 64):
            chosen = order[low : low + 64]
            seen = windows[chosen].copy()
            # Half of the time the surroundings are blank, so the token itself must tell.
            blank = rng.random(len(chosen)) < 0.5
            seen[blank, :LEFT] = 0
            seen[blank, LEFT + VALUE :] = 0
            spread, active, pooled = model.layers(seen)
            error = (1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30))) - labels[chosen]) * balance[chosen]
            error /= len(chosen)
            back = np.outer(error, model.output) * (pooled > 0)
            place = active.argmax(1)
            rows = np.arange(len(chosen))[:, None]
            touched = spread[rows, place]  # the inputs that each filter's maximum came from: text, filter, input
            letters = np.zeros_like(model.letters)
            given = (back[:, :, None] * model.kernel.T[None]).reshape(len(chosen), FILTERS, LETTERS, KERNEL)
            codes = seen[rows[:, :, None], place[:, :, None] + np.arange(KERNEL)]
            np.add.at(letters, codes, given.transpose(0, 1, 3, 2))
            steps = {
                "output": pooled.T @ error,
                "bias": float(error.sum()),
                "kernel": np.einsum("nf,nfi->if", back, touched),
                "shift": back.sum(0),
                "letters": letters,
            }
            for name, gradient in steps.items():
                speeds[name] = 0.9 * speeds.get(name, 0.0) + gradient
                setattr(model, name, getattr(model, name) - pace * speeds[name])


def calibrate(model: SecretModel, logits: np.ndarray, truth: np.ndarray, numbers: np.ndarray, recall: float) -> None:
    """Set the scale and the threshold by findings kept out of training; ``numbers`` tells how many have each logit."""
    share = numbers / numbers.sum()
    slope, offset = 1.0, 0.0
    for _ in range(200):
        error = share * (1 / (1 + np.exp(-np.clip(slope * logits + offset, -30, 30))) - truth)
        slope -= 0.05 * float((error * logits).sum())
        offset -= 0.5 * float(error.sum())
    model.scale = (max(slope, 1e-3), offset)
    order = np.flatnonzero(truth == 1)
    order = order[np.argsort(logits[order])]
    reached = np.cumsum(numbers[order])
    lowest = logits[order[np.searchsorted(reached, int((1 - recall) * reached[-1]), side="right")]]
    model.threshold = min(0.5, float(model.calibrated(lowest)))


def fit_network(windows: np.ndarray, labels: np.ndarray, recall: float = 0.95, epochs: int = 12) -> SecretModel:
    """Train on labelled findings; every fourth one calibrates instead."""
    rng = np.random.default_rng(11)
    order = np.concatenate([np.flatnonzero(labels == kind)[i::4] for kind in (0, 1) for i in range(4)])
    aside = set_aside(labels)
    model = SecretModel(
        rng.normal(0, 0.3, (128, LETTERS)),
        rng.normal(0, (2 / (KERNEL * LETTERS)) ** 0.5, (KERNEL * LETTERS, FILTERS)),
        np.zeros(FILTERS),
        rng.normal(0, 0.3, FILTERS),
        0.0,
    )
    order = order[~aside[order]]
    epochs = max(epochs, 1_500 // len(order))  # a few findings are passed over more often
    train(model, windows, labels, order, rng, [0.1 * (1 - epoch / epochs) for epoch in range(epochs)])
    calibrate(model, model.logits(windows[aside]), labels[aside], np.ones(aside.sum()), recall)
    return model


def stacked(rows: Iterable[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Windows and labels of findings as arrays."""
    labels, windows = zip(*rows)
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH), np.array(labels, float)


def fit_parts(parts: DataFrame, common: list[tuple[int, bytes]], recall: float) -> SecretModel:
    """Train on findings dealt into ``parts``; the ``common`` ones, with both labels among them, belong to every part."""
    model = fit_network(*stacked(common), recall)

    def whole(part: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        own = part.values
        return stacked([*common, *zip(own.field("label").to_pylist(), own.field("window").to_pylist())])

    for number in range(ROUNDS):
        pace = 0.1 * (1 - number / ROUNDS)

        def trained(batch: pa.Array) -> pa.Array:
            out = []
            for part in batch:
                windows, labels = whole(part)
                own = replace(model)
                train(own, windows, labels, np.flatnonzero(~set_aside(labels)), np.random.default_rng(number), [pace])
                out.append(np.concatenate([np.ravel(getattr(own, name)) for name in LAYERS]))
            return pa.array(out, pa.list_(pa.float64()))

        weights = parts.select(F.posexplode(F.arrow_udf(trained, "array<double>")("findings")))
        means = np.array([row[1] for row in weights.groupBy("pos").agg(F.avg("col")).orderBy("pos").collect()])
        ends = np.cumsum([int(np.prod(shape)) for shape in LAYERS.values()])[:-1]
        model = SecretModel(*[layer.reshape(shape) for layer, shape in zip(np.split(means, ends), LAYERS.values())])

    def kept_out(windows: np.ndarray, labels: np.ndarray, first: int) -> Iterator[tuple[float, float]]:
        chosen = np.flatnonzero(set_aside(labels))
        chosen = chosen[chosen >= first]
        for low in range(0, len(chosen), 2048):
            group = chosen[low : low + 2048]
            yield from zip(np.floor(model.logits(windows[group]) * 100) / 100, labels[group])

    def judged(batch: pa.Array) -> pa.Array:
        found = [[{"logit": a, "label": b} for a, b in kept_out(*whole(part), len(common))] for part in batch]
        return pa.array(found, pa.list_(pa.struct({"logit": pa.float64(), "label": pa.float64()})))

    logits = parts.select(F.explode(F.arrow_udf(judged, "array<struct<logit: double, label: double>>")("findings")).alias("f"))
    rows = [(r["logit"], r["label"], r["count"]) for r in logits.groupBy("f.logit", "f.label").count().collect()]
    rows += [(logit, label, 1) for logit, label in kept_out(*stacked(common), 0)]
    calibrate(model, *np.array(sorted(rows)).T, recall)
    return model


def covered(tokens: list[tuple[int, int]], spans: list[Span]) -> list[bool]:
    """Whether each token overlaps one of the spans, which are sorted by start."""
    starts = [start for start, _, _ in spans]
    ends = list(accumulate((end for _, end, _ in spans), max))
    before = [bisect_left(starts, end) for _, end in tokens]
    return [at > 0 and ends[at - 1] > start for at, (start, _) in zip(before, tokens)]


def labelled_tokens(text: Column | str) -> Column:
    """Long tokens of a text with what the rules say of them."""

    @F.pandas_udf("array<struct<label: int, window: binary>>")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([labelled_windows(text or "") for text in texts], dtype=object)

    return tokens(text)


def labelled_windows(text: str) -> list[dict]:
    found = candidates(text)
    return [
        {"label": int(secret), "window": window(text, token, part).tobytes()}
        for token, secret in zip(found, covered(found, rule_spans(text)))
        for part in pieces(*token)
    ]


def made_up_texts(count: int = 8) -> list[str]:
    """Made-up credentials and harmless long names, so that the network knows both even where a corpus has few."""
    rng = random.Random(17)

    def drawn(letters: str, length: int) -> str:
        return "".join(rng.choice(letters) for _ in range(length))

    texts = []
    for _ in range(count):
        mixed, names = string.ascii_letters + string.digits, [drawn(string.ascii_lowercase, rng.randrange(3, 9)) for _ in range(4)]
        texts += [
            f"{rng.choice(KEYWORDS)} = {drawn(mixed, rng.randrange(16, 40))}",
            f"commit {drawn('0123456789abcdef', rng.choice([32, 40]))}",
            f"see {'-'.join(names)}-{rng.randrange(2000, 2030)} there",
            f"file {'_'.join(names)}_{rng.randrange(99)}/{names[0]} is",
        ]
    return texts


def findings(documents: DataFrame) -> DataFrame:
    """Labelled findings (``label``, ``window``) from all documents, since secrets can be rare."""
    return documents.select(F.explode(labelled_tokens("text")).alias("f")).select("f.label", "f.window").distinct()


def fit_secrets(documents: DataFrame, folder: str, recall: float = 0.95, part_size: int = 6_000) -> SecretModel:
    """Train the network on the labelled findings of all documents and on a few made-up ones.

    A label with more than ``part_size`` findings is dealt into parts of about that size.
    The findings are stored under ``folder``.
    """
    findings(documents).write.parquet(f"{folder}/findings")
    labelled = documents.sparkSession.read.parquet(f"{folder}/findings")
    many = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect() if row["count"] > part_size}
    common = [(f["label"], f["window"]) for text in made_up_texts() for f in labelled_windows(text)]
    for label in {0, 1} - many.keys():
        few = labelled.where(F.col("label") == label).orderBy(F.xxhash64("window"), "window")
        common += [(label, bytes(row["window"])) for row in few.collect()]
    if not many:
        return fit_network(*stacked(common), recall)
    count = -(-max(many.values()) // part_size)
    dealt = labelled.where(F.col("label").isin(*many)).groupBy(F.pmod(F.xxhash64("window"), F.lit(count)).alias("part"))
    parts = dealt.agg(F.sort_array(F.collect_list(F.struct("label", "window"))).alias("findings"))
    parts.repartition(count).write.parquet(f"{folder}/parts")
    return fit_parts(documents.sparkSession.read.parquet(f"{folder}/parts"), common, recall)


def secret_spans(text: Column | str, model: SecretModel) -> Column:
    """Spans of secrets in a text, in characters with the end exclusive, by start.

    The rules' spans always stay; the network adds tokens that overlap none of them.
    Null and empty texts have no spans.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    @frees_memory
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [rule_spans(t or "") for t in texts]
            open_tokens = []
            for row, text in enumerate(texts):
                tokens = candidates(text or "")
                open_tokens += [(row, *token) for token, known in zip(tokens, covered(tokens, found[row])) if not known]
            for row, start, end in open_tokens:
                if end - start > VALUE and model.highest(window(texts.iloc[row], (start, end), (start, end))) >= model.threshold:
                    found[row].append((start, end, MODEL))
            short = [token for token in open_tokens if token[2] - token[1] <= VALUE]
            for low in range(0, len(short), 2048):
                group = short[low : low + 2048]
                odds = model.probabilities(np.stack([window(texts.iloc[row], token, token) for row, *token in group]))
                for (row, start, end), chance in zip(group, odds):
                    if chance >= model.threshold:
                        found[row].append((start, end, MODEL))
            order = (*KINDS, MODEL)
            yield pd.Series(
                [
                    [{"kind": k, "start": a, "end": b} for a, b, k in sorted(row, key=lambda s: (s[0], order.index(s[2])))]
                    for row in found
                ],
                dtype=object,
            )

    return spans(text)


def redact(text: Column | str, spans: Column | str, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, rows: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, rows):
            if text is None or found is None or not len(found):
                out.append(text)
                continue
            parts, at = [], 0
            for span in found:
                if span["start"] >= at:
                    parts += [text[at : span["start"]], mark]
                at = max(at, span["end"])
            out.append("".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    return cut(text, spans)
