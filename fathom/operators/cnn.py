"""A small convolutional image classifier in NumPy, trained and scored on Spark.

Network (28 x 28 greyscale input, 3 x 3 kernels, stride 1, padding 1):
conv 1->10, ReLU, 2x2 max-pool; conv 10->5, ReLU; conv 5->16, ReLU, 2x2
max-pool; dense 784->256, ReLU, 256->64, ReLU, 64->classes. Loss is mean
softmax cross-entropy; optimiser SGD with momentum.

Training is mini-batch descent over every row. Few rows stream through one task
in order. More are dealt to several tasks, which start each epoch from the same
weights; the weights and the momentum that they end with are averaged by rows.
Losses and predictions are computed over all rows in parallel.

Images are rows with the unsigned bytes ``raw``. Each is scaled to [0, 1] by its
own minimum and maximum; an image of one value gives zeros.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.hashing import hash_bucket
from fathom.session import ship_package

#: Rows that one task trains on in an epoch, on average, if there are more.
TASK_ROWS = 10_000
#: Weights that tasks hand over in one row.
PIECE = 8192
#: Images scored at a time.
SCORED_TOGETHER = 64

SHAPES = [
    ("c1w", (10, 1, 3, 3)), ("c1b", (10,)),
    ("c2w", (5, 10, 3, 3)), ("c2b", (5,)),
    ("c3w", (16, 5, 3, 3)), ("c3b", (16,)),
    ("f1w", (784, 256)), ("f1b", (256,)),
    ("f2w", (256, 64)), ("f2b", (64,)),
    ("f3w", (64, 10)), ("f3b", (10,)),
]


def n_params() -> int:
    return sum(int(np.prod(s)) for _, s in SHAPES)


def init_params(seed: int) -> np.ndarray:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) for every weight and bias."""
    rng = np.random.default_rng(seed)
    parts = []
    fan = {"c1": 9, "c2": 90, "c3": 45, "f1": 784, "f2": 256, "f3": 64}
    for name, shape in SHAPES:
        bound = 1.0 / np.sqrt(fan[name[:2]])
        parts.append(rng.uniform(-bound, bound, int(np.prod(shape))))
    return np.concatenate(parts).astype(np.float64)


def unpack(flat: np.ndarray) -> dict:
    out, i = {}, 0
    for name, shape in SHAPES:
        k = int(np.prod(shape))
        out[name] = flat[i : i + k].reshape(shape)
        i += k
    return out


def pack(d: dict) -> np.ndarray:
    return np.concatenate([d[name].ravel() for name, _ in SHAPES])


# Between the layers, images are arrays (channels, height, width, n): neighbouring pixels of all images of a batch lie in one piece.


def _im2col(x: np.ndarray) -> np.ndarray:
    c, h, w, n = x.shape
    xp = np.zeros((c, h + 2, w + 2, n), dtype=x.dtype)
    xp[:, 1:-1, 1:-1] = x
    cols = np.empty((c, 3, 3, h, w, n), dtype=x.dtype)
    for i in range(3):
        for j in range(3):
            cols[:, i, j] = xp[:, i : i + h, j : j + w]
    return cols.reshape(c * 9, -1)


def _col2im(dcols: np.ndarray, shape) -> np.ndarray:
    c, h, w, n = shape
    d = dcols.reshape(c, 3, 3, h, w, n)
    dxp = np.zeros((c, h + 2, w + 2, n), dtype=dcols.dtype)
    for i in range(3):
        for j in range(3):
            dxp[:, i : i + h, j : j + w] += d[:, i, j]
    return dxp[:, 1:-1, 1:-1]


def _conv(x, W, b):
    cols = _im2col(x)
    out = W.reshape(len(W), -1) @ cols
    out += b[:, None]
    return out.reshape(-1, *x.shape[1:]), cols


def _conv_back(dout, cols, W):
    """Gradients of the output (one row per channel), the kernel and the bias."""
    d = dout.reshape(len(W), -1)
    return d, (d @ cols.T).reshape(W.shape), d.sum(axis=1)


def _input_gradient(d, W, x_shape):
    return _col2im(W.reshape(len(W), -1).T @ d, x_shape)


def _corners(x):
    """The four pixels of every 2 x 2 square, as views."""
    return [x[:, i::2, j::2] for i in (0, 1) for j in (0, 1)]


def _pool(x):
    a, b, c, d = _corners(x)
    return np.maximum(np.maximum(a, b), np.maximum(c, d))


def _unpool(dm, x, m):
    """The gradient of a pooled array, shared equally by the largest pixels of each square."""
    largest = [corner == m for corner in _corners(x)]
    share = dm / sum(hit.view(np.int8) for hit in largest)
    out = np.empty_like(x)
    for corner, hit in zip(_corners(out), largest, strict=True):
        np.multiply(share, hit, out=corner)
    return out


def forward(p: dict, x: np.ndarray, keep: bool = False):
    """Class scores for a batch x of shape (n, 1, 28, 28)."""
    a1, k1 = _conv(x.transpose(1, 2, 3, 0), p["c1w"], p["c1b"])
    m1 = _pool(a1)
    a2, k2 = _conv(np.maximum(m1, 0), p["c2w"], p["c2b"])
    r2 = np.maximum(a2, 0)
    a3, k3 = _conv(r2, p["c3w"], p["c3b"])
    m3 = _pool(a3)
    f = np.maximum(m3, 0).reshape(-1, len(x)).T
    h1 = np.maximum(f @ p["f1w"] + p["f1b"], 0)
    h2 = np.maximum(h1 @ p["f2w"] + p["f2b"], 0)
    s = h2 @ p["f3w"] + p["f3b"]
    if not keep:
        return s
    return s, (k1, a1, m1, k2, r2, k3, a3, m3, f, h1, h2)


def class_scores(p: dict, x: np.ndarray) -> np.ndarray:
    """Class scores for any number of images, a few at a time, so that the layers between stay small."""
    return np.concatenate([forward(p, x[k : k + SCORED_TOGETHER]) for k in range(0, len(x), SCORED_TOGETHER)])


def cross_entropy(scores: np.ndarray, y: np.ndarray):
    """Per-row softmax cross-entropy and the gradient of the mean loss."""
    z = scores - scores.max(axis=1, keepdims=True)
    logp = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
    loss = -logp[np.arange(len(y)), y]
    g = np.exp(logp)
    g[np.arange(len(y)), y] -= 1.0
    return loss, g / len(y)


def backward(p: dict, cache, ds: np.ndarray) -> dict:
    k1, a1, m1, k2, r2, k3, a3, m3, f, h1, h2 = cache
    g = {}
    g["f3w"] = h2.T @ ds
    g["f3b"] = ds.sum(0)
    dh2 = (ds @ p["f3w"].T) * (h2 > 0)
    g["f2w"] = h1.T @ dh2
    g["f2b"] = dh2.sum(0)
    dh1 = (dh2 @ p["f2w"].T) * (h1 > 0)
    g["f1w"] = f.T @ dh1
    g["f1b"] = dh1.sum(0)
    dm3 = (p["f1w"] @ dh1.T).reshape(m3.shape) * (m3 > 0)
    d3, g["c3w"], g["c3b"] = _conv_back(_unpool(dm3, a3, m3), k3, p["c3w"])
    da2 = _input_gradient(d3, p["c3w"], r2.shape) * (r2 > 0)
    d2, g["c2w"], g["c2b"] = _conv_back(da2, k2, p["c2w"])
    dm1 = _input_gradient(d2, p["c2w"], m1.shape) * (m1 > 0)
    _, g["c1w"], g["c1b"] = _conv_back(_unpool(dm1, a1, m1), k1, p["c1w"])
    return g


def local_epoch(flat: np.ndarray, X: np.ndarray, y: np.ndarray, rate: float, momentum: float, batch: int, v: dict | None = None):
    """Mini-batch SGD with momentum over the rows in order; returns (weights, summed loss).

    ``v`` holds the momentum of earlier rows and is updated in place.
    """
    p = unpack(flat.copy())
    v = {} if v is None else v
    for k, a in p.items():
        v.setdefault(k, np.zeros_like(a))
    total = 0.0
    for s in range(0, len(X), batch):
        xb, yb = X[s : s + batch], y[s : s + batch]
        scores, cache = forward(p, xb, keep=True)
        loss, ds = cross_entropy(scores, yb)
        total += float(loss.sum())
        grads = backward(p, cache, ds)
        for k in p:
            v[k] *= momentum
            v[k] += grads[k]
            p[k] -= rate * v[k]
    return pack(p), total


def _images(pdf: pd.DataFrame) -> np.ndarray:
    """The images as an array (n, 1, 28, 28), mirrored left to right where a column ``flipped`` is true."""
    x = np.frombuffer(b"".join(pdf["raw"]), dtype=np.uint8).reshape(len(pdf), -1).astype(np.float32)
    low = x.min(axis=1, keepdims=True)
    x = ((x - low) / np.maximum(x.max(axis=1, keepdims=True) - low, 1)).reshape(-1, 1, 28, 28)
    if "flipped" in pdf:
        flipped = pdf["flipped"].to_numpy(dtype=bool)
        x[flipped] = x[flipped][..., ::-1]
    return x


def train_round(
    rows: DataFrame, n_rows: int, flat: np.ndarray, rate: float, momentum: float, batch: int, velocity: np.ndarray | None = None, task_rows: int = TASK_ROWS
):
    """One epoch of mini-batch steps over all rows (raw, flipped, label, order); returns (weights, velocity, mean training loss per image).

    ``order`` is a hex hash. Hand the velocity to the next epoch, so that momentum carries on.
    """
    spark = rows.sparkSession
    ship_package(spark)
    velocity = np.zeros_like(flat) if velocity is None else velocity
    bc = spark.sparkContext.broadcast((flat.astype(np.float32), velocity.astype(np.float32)))

    def fit(parts):
        w, v, loss, n, held = bc.value[0], unpack(bc.value[1].copy()), 0.0, 0, []
        for pdf in itertools.chain(parts, [None]):
            held += [] if pdf is None else [pdf]
            rest = pd.concat(held) if held else None
            if rest is None:
                continue
            whole = len(rest) if pdf is None else len(rest) // batch * batch
            if whole:
                now = rest.iloc[:whole]
                w, part = local_epoch(w, _images(now), now["label"].to_numpy().astype(int), rate, momentum, batch, v)
                loss, n = loss + part, n + whole
            held = [rest.iloc[whole:]]
        if n:
            state = np.concatenate([w, pack(v)]).astype(np.float64) * n
            starts = range(0, len(state), PIECE)
            yield pd.DataFrame({"start": list(starts), "n": n, "loss": loss, "sums": [state[k : k + PIECE] for k in starts]})

    tasks = max(1, -(-n_rows // task_rows))
    dealt = rows.select("raw", "flipped", "label", "order").repartitionById(tasks, hash_bucket(F.col("order"), tasks)).sortWithinPartitions("order")
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias("sums")
    done = dealt.mapInPandas(fit, "start int, n long, loss double, sums array<double>").groupBy("start").agg(F.sum("n").alias("n"), F.sum("loss").alias("loss"), total)
    pieces = sorted(done.collect())
    bc.unpersist()
    if not pieces:
        return flat, velocity, 0.0
    n = pieces[0]["n"]
    state = np.concatenate([r["sums"] for r in pieces]) / n
    return state[: len(flat)], state[len(flat) :], pieces[0]["loss"] / n


def evaluate(rows: DataFrame, flat: np.ndarray):
    """(mean cross-entropy, accuracy) of the weights on the rows; one scan."""
    ship_package(rows.sparkSession)
    bc = rows.sparkSession.sparkContext.broadcast(flat.astype(np.float32))

    def fn(batches):
        p = unpack(bc.value)
        loss, correct, n = 0.0, 0, 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            s = class_scores(p, _images(pdf))
            y = pdf["label"].to_numpy().astype(int)
            loss += float(cross_entropy(s, y)[0].sum())
            correct += int((s.argmax(axis=1) == y).sum())
            n += len(pdf)
        yield pd.DataFrame({"loss": [loss], "correct": [correct], "n": [n]})

    parts = rows.select("raw", "label").mapInPandas(fn, "loss double, correct long, n long").collect()
    bc.unpersist()
    n = sum(r["n"] for r in parts)
    return (sum(r["loss"] for r in parts) / n, sum(r["correct"] for r in parts) / n) if n else (None, None)


def predict(rows: DataFrame, flat: np.ndarray, key_cols: list[str]) -> DataFrame:
    """Index of the largest class score of every row (ties to the lower index)."""
    ship_package(rows.sparkSession)
    bc = rows.sparkSession.sparkContext.broadcast(flat.astype(np.float32))
    fields = ", ".join(f"{k} {t}" for k, t in rows.select(*key_cols).dtypes)

    def fn(batches):
        p = unpack(bc.value)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            s = class_scores(p, _images(pdf))
            out = pdf[key_cols].copy()
            out["predicted"] = s.argmax(axis=1).astype("int32")
            yield out

    return rows.select(*key_cols, "raw").mapInPandas(fn, f"{fields}, predicted int")
