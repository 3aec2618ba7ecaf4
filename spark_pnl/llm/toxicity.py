"""Toxic spans and document scores from a linear-chain conditional random field.

The field gives each word one of two tags, clean or toxic, from the word itself, its
beginning and its end, and from the tag before it. Labels exist for documents only,
so the training words are labelled first: in a toxic document, those words are
toxic whose form or beginning is far more common in toxic than in clean documents.
Forward-backward gives each word's probability of being toxic; their sum over a
document, put through a logistic curve, is its score, and runs of likely toxic words
are the offending spans.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from spark_pnl.llm.encoding import byte_batches
from spark_pnl.llm.rows import text_or_empty

MAX_TOXIC, MAX_CLEAN = 1_500, 3_000
MAX_CHARS = 50_000_000
WEIGHTS = 2**18
WORD = re.compile(r"[^ \t\n\x0b\x0c\r]+")


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by hashed feature
    steps: np.ndarray  # log weights of tag pairs: [before, after]
    slope: float  # of the logistic curve over the log of a document's expected toxic words
    offset: float


def word_features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: itself, its first 4 and 6 letters, its last 4."""
    out = np.empty((len(words), 4), "i4")
    for i, word in enumerate(words):
        w = "".join(filter(str.isalnum, word)).lower()
        out[i] = [zlib.crc32(f.encode()) % WEIGHTS for f in (w, f"{w[:4]}-", f"{w[:6]}--", f"-{w[-4:]}")]
    return out


def cut_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the word numbers of all texts in a row, and each text's bounds."""
    cut = pc.ascii_split_whitespace(texts)
    coded = cut.flatten().dictionary_encode()
    words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    real = np.array([bool(w) for w in words], bool)[codes] if len(codes) else np.zeros(0, bool)
    bounds = np.append(0, np.cumsum(real))[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
    return words, codes[real], bounds


def tag_odds(emit: np.ndarray, bounds: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic tag at every word of every text.

    All texts advance by one word at a time together, longest first.
    """
    a = np.exp(steps)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    ahead, back = np.empty(len(emit)), np.ones(len(emit))
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    odds = np.zeros(len(starts))
    for t, n in enumerate(active):  # before the first word the tag is clean
        at = starts[:n] + t
        odds = emit[at] * (a[0, 1] + odds[:n] * a[1, 1]) / (a[0, 0] + odds[:n] * a[1, 0])
        ahead[at] = odds
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        next_ = emit[at] * back[at]
        back[at - 1] = (a[1, 0] + a[1, 1] * next_) / (a[0, 0] + a[0, 1] * next_)
    return ahead, back


def label_words(words: list[str], codes: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """1 for the words of toxic texts that are far more common there, by form or beginning.

    Each pair of neighbours counts once for a word, so the words of a text that was
    copied many times do not look common.
    """
    features = word_features(words)[:, :3]
    in_toxic = np.repeat(toxic, np.diff(bounds))
    wide = codes.astype("u8") + np.uint64(1)
    place = (np.append(0, wide[:-1]).astype("u8") * np.uint64(0x9E3779B97F4A7C15) + wide) * np.uint64(0xD1B54A32D192ED03)
    place += np.append(wide[1:], 0).astype("u8")

    def rate(part: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        _, first = np.unique(place[part], return_index=True)
        n = np.bincount(features[codes[part][first]].ravel(), minlength=WEIGHTS)
        return n, (n + 0.5) / (texts + 1)

    n, often = rate(in_toxic, int(toxic.sum()))
    telling = (n >= max(4, 0.01 * toxic.sum())) & (often > 15 * rate(~in_toxic, int((~toxic).sum()))[1])
    return telling[features].any(axis=1)[codes] & in_toxic


def fit(texts: list[str], toxic: list[bool], shares: tuple[float, float] = (1.0, 1.0), rounds: int = 40) -> ToxicityModel:
    """Train on whole texts; ``shares`` is what part of all clean and toxic texts they are."""
    toxic = np.array(toxic, bool)
    words, codes, bounds = cut_words(pa.array(texts, pa.string()))
    steps = np.array([[0.0, -4.0], [0.0, -1.0]])
    weights = np.zeros(WEIGHTS)
    if not toxic.any() or toxic.all() or not len(codes):
        return ToxicityModel(weights, steps, 1.0, -3.0 if not toxic.all() or not len(toxic) else 3.0)
    features = word_features(words)
    truth = label_words(words, codes, bounds, toxic)
    starts = np.zeros(len(codes), bool)
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    before = np.append(False, truth[:-1]) & ~starts
    pairs = np.array([[np.sum((before == i) & (truth == j)) for j in (0, 1)] for i in (0, 1)])
    speed, step_speed = np.full(WEIGHTS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        emit = np.exp(np.clip(weights[features].sum(axis=1), -30, 30))[codes]
        ahead, back = tag_odds(emit, bounds, steps)
        odds = ahead * back
        wrong = np.bincount(codes, truth - odds / (1 + odds), len(words))
        slope = np.bincount(features.ravel(), np.repeat(wrong, 4), WEIGHTS) - 0.01 * weights
        speed += slope**2
        weights += 0.8 * slope / np.sqrt(speed)
        last = np.where(starts, 0.0, np.append(0.0, ahead[:-1]))
        a = np.exp(steps)
        both = np.array([[np.full(len(emit), a[0, 0]), a[0, 1] * emit * back], [last * a[1, 0], last * a[1, 1] * emit * back]])
        slope = pairs - (both / both.sum(axis=(0, 1))).sum(axis=2)
        step_speed += slope**2
        steps = steps + 0.2 * slope / np.sqrt(step_speed)
    total = expected_toxic(ToxicityModel(weights, steps, 1.0, 0.0), features, codes, bounds)[0]
    x, share = np.log(total + 1e-3), np.where(toxic, 1 / shares[1], 1 / shares[0])
    line = np.array([1.0, 0.0])
    design = np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(30):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        pull = design.T @ (share * (toxic - p)) - 0.1 * line
        line = line + np.linalg.solve((design * (share * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), pull)
    return ToxicityModel(weights, steps, float(line[0]), float(line[1]))


def expected_toxic(
    model: ToxicityModel, features: np.ndarray, codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expected number of toxic words in each text, and each word's probability."""
    emit = np.exp(np.clip(model.weights[features].sum(axis=1), -30, 30))[codes]
    ahead, back = tag_odds(emit, bounds, model.steps)
    p = ahead * back / (1 + ahead * back)
    return np.diff(np.append(0.0, np.cumsum(p))[bounds]), p


MODEL = "weights binary, steps array<double>, slope double, offset double"


def _fit_rows(batches: Iterator[pa.RecordBatch], shares: tuple[float, float], max_chars: int) -> Iterator[pa.RecordBatch]:
    """Fit on the rows of one task, leaving out texts beyond ``max_chars`` in all."""
    texts, toxic, left = [], [], max_chars
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
            size = len(text.as_py())
            if size <= left:
                left -= size
                texts.append(text.as_py())
                toxic.append(label == 1)
    model = fit(texts, toxic, shares)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([model.weights.astype("<f8").tobytes()], pa.binary()), pa.array([model.steps.ravel().tolist()]),
            pa.array([model.slope]), pa.array([model.offset]),
        ],
        ["weights", "steps", "slope", "offset"],
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN, max_chars: int = MAX_CHARS,
) -> ToxicityModel:
    """Fit a model on at most ``max_toxic`` toxic and ``max_clean`` clean documents.

    They are drawn by a hash of the id among all labelled ones. One task fits the
    model and only its weights come to the driver; what the task holds is bounded by
    ``max_chars``, the characters of all its texts: a text that no longer fits is left
    out whole. Labels other than 0 and 1 and NULL ids are left out; of several labels
    for an id the highest counts.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")
    ).agg(F.max(label_col).alias("toxic"))
    n = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    turn = F.xxhash64("id")
    drawn = known.where("toxic = 1").orderBy(turn).limit(max_toxic).unionByName(
        known.where("toxic = 0").orderBy(turn).limit(max_clean)
    )
    shares = (min(1.0, max_clean / n.get(0, 1)), min(1.0, max_toxic / n.get(1, 1)))
    sample = (
        docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .join(F.broadcast(drawn), "id").select("id", "text", "toxic")
        .repartition(1).sortWithinPartitions(turn, "id", "text").select("text", "toxic")
    )
    found = sample.mapInArrow(lambda b: _fit_rows(b, shares, max_chars), MODEL).first()
    if found is None:  # no rows, no task
        return fit([], [])
    return ToxicityModel(
        np.frombuffer(found["weights"], "<f8"), np.array(found["steps"]).reshape(2, 2), found["slope"], found["offset"]
    )


def _spans(text: str, likely: np.ndarray) -> list[dict]:
    """Character ranges of runs of likely toxic words."""
    spans: list[dict] = []
    last = -2
    for i, word in enumerate(WORD.finditer(text)):
        if likely[i]:
            if last == i - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            last = i
    return spans


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in byte_batches(batches, "text"):
        words, codes, bounds = cut_words(batch["text"])
        total, p = expected_toxic(model, word_features(words), codes, bounds)
        scores = 1 / (1 + np.exp(-np.clip(model.slope * np.log(total + 1e-3) + model.offset, -30, 30)))
        likely = p >= 0.5
        hits = np.diff(np.append(0, np.cumsum(likely))[bounds])
        spans = [
            _spans(batch["text"][i].as_py(), likely[bounds[i] : bounds[i + 1]]) if n else [] for i, n in enumerate(hits)
        ]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(scores), pa.array(spans, SPANS)], [*batch.schema.names, "score", "spans"]
        ).select([*batch.schema.names[:-1], "score", "spans"])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id``, the columns in ``keep``, ``score`` (0 to 1) and ``spans`` of every row.

    ``spans`` holds the character ranges of likely toxic words. Whole texts are read;
    NULL and empty texts have no words and get the lowest score. Repeated rows score
    alike, an empty table gives an empty result, other columns are ignored, and there
    is no shuffle.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), *keep, text_or_empty(text_col).alias("text"))
    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
    found = [StructField("score", DoubleType()), StructField("spans", ArrayType(span))]
    return rows.mapInArrow(lambda b: _score(b, model), StructType(rows.schema.fields[:-1] + found))
