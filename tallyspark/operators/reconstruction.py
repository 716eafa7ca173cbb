"""Sequence-reconstruction detector with a pretrained stacked LSTM.

Each row gets the window of the ``length`` min-max scaled counts of its group
ending at it (rows of one time from several devices are consecutive steps).
The network reconstructs the window from a zero state; the score is the mean
squared reconstruction error, given to the window's last row.  One threshold
over all windows of all groups flags the largest errors.

Rows are numbered per group and cut into chunks with a halo of
``length - 1`` rows (see :mod:`tallyspark.operators.series`), and each
(group, chunk) is scored by ``applyInPandas``: the task scores all windows of
the chunk's values together, and windows are never shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.quantile import exact_quantile, label_against
from tallyspark.operators.series import minmax_scale, row_positions, spread_chunks, with_halo
from tallyspark.schemas import KEY_COLUMNS
from tallyspark.session import ensure_checkpoint_dir, ship_library

SCORE_CHUNK_ROWS = 16384  # long chunks keep the spans of the shared run many, and its matrices wide
WINDOWS_AT_ONCE = 1024
SHARED_SPAN = 128
SETTLED = 1e-5  # changes a window's score by less than 1e-6
AGREED = 1e-7  # largest change of a score by a window's last step, and more than all later steps change it


@dataclass
class LstmWeights:
    """Weights of a stacked LSTM with one input and a linear output per step.

    Gate blocks of every weight and bias are ordered input, forget, cell, output.
    """

    w_ih: list[np.ndarray]
    w_hh: list[np.ndarray]
    bias: list[np.ndarray]
    fc_w: np.ndarray
    fc_b: np.ndarray

    @property
    def hidden(self) -> int:
        return self.w_hh[0].shape[1]

    def _packed(self) -> list[np.ndarray]:
        """Per layer, one matrix for the stacked ``[input, previous h, 1]``, with gate rows input, forget, output, cell.

        The sigmoid gates are halved, as ``sigmoid(v) = (tanh(v / 2) + 1) / 2``, and so is what
        multiplies an ``h``, as :class:`_Network` keeps ``2 h``.
        """
        packed = []
        for k, (w_ih, w_hh, bias) in enumerate(zip(self.w_ih, self.w_hh, self.bias)):
            i, f, g, o = np.split(np.hstack([w_ih / 2 if k else w_ih, w_hh / 2, bias[:, None]]), 4)
            packed.append(np.vstack([i / 2, f / 2, o / 2, g]).astype(np.float32))
        return packed

    def sequence_errors(self, x: np.ndarray, length: int) -> np.ndarray:
        """Mean squared reconstruction error of every window of ``length`` consecutive values of ``x``.

        Each window starts from a zero state, and many windows take a step at a
        time.  A network that forgets soon brings a window close to the state
        of a run over all values, see :class:`_SharedRun`.  What is left of the
        window's error is then that of the shared run, corrected for the small
        distance.  Each step makes that estimate better, and the windows leave
        off once a step no longer changes it.  Without a shared run they run
        to their end.
        """
        x, count = x.astype(np.float32), len(x) - length + 1
        shared = _SharedRun.over(self, x, length) if count > SHARED_SPAN else None
        errors, needed = np.zeros(count), 1
        for first in range(0, count, WINDOWS_AT_ONCE):
            part, before = errors[first:first + WINDOWS_AT_ONCE], None
            network = _Network(self, len(part))
            for step in range(1, length + 1):
                at = first + step - 1
                part += network.step(x[at:at + len(part)])[0].astype(np.float64) ** 2
                if shared is None or step < needed - 1:  # windows of one sequence need about the same number of steps
                    continue
                whole = part + shared.errors_after(at, first + length, network.state())
                if before is not None and np.abs(whole - before).max() <= AGREED * length:
                    part[:], needed = whole, step
                    break
                before = whole
        return errors / length


class _Network:
    """States of the network for ``count`` sequences, which take their steps together."""

    def __init__(self, weights: LstmWeights, count: int):
        self.layers, self.hdim = weights._packed(), weights.hidden
        self.fc, self.fc_b = (weights.fc_w[0] / 2).astype(np.float32), np.float32(weights.fc_b[0])
        self.inputs = [np.zeros((w.shape[1], count), np.float32) for w in self.layers]
        for u in self.inputs:
            u[-1] = 1.0
        self.cells = [np.zeros((self.hdim, count), np.float32) for _ in self.layers]

    def state(self) -> list[np.ndarray]:
        """``2 h`` of every layer, then ``c`` of every layer."""
        return [u[-1 - self.hdim:-1] for u in self.inputs] + self.cells

    def step(self, now: np.ndarray) -> tuple[np.ndarray, list]:
        """Read one value per sequence; returns the outputs' errors and what :meth:`back` needs."""
        h, trace, hdim = now, [], self.hdim
        for k, (w, u, before) in enumerate(zip(self.layers, self.inputs, self.cells)):
            u[:-1 - hdim] = h
            gates = w @ u
            np.tanh(gates, out=gates)
            gates[:3 * hdim] += 1.0
            i, f, o, g = np.split(gates, 4)
            c = before * f
            c += i * g
            c *= np.float32(0.5)
            squashed, h = np.tanh(c), u[-1 - hdim:-1]
            np.multiply(squashed, o, out=h)
            self.cells[k] = c
            trace.append((gates, before, squashed))
        return self.fc @ h + self.fc_b - now, trace

    def back(self, slopes: list[np.ndarray], error: np.ndarray, trace: list) -> list[np.ndarray]:
        """Slopes of all later squared errors by the state before a step, from those by the state after it."""
        top = len(self.layers) - 1
        by_h, by_c = slopes[:top + 1], slopes[top + 1:]
        by_h[top] = by_h[top] + 2 * self.fc[:, None] * error
        for k in range(top, -1, -1):
            gates, before, squashed = trace[k]
            i, f, o, g = np.split(gates, 4)
            by_sum = 1 - squashed * squashed
            by_sum *= o
            by_sum *= by_h[k]
            by_sum += by_c[k]
            by_sum *= np.float32(0.5)
            by_z = 2 - gates
            by_z *= gates
            by_i, by_f, by_o, by_g = np.split(by_z, 4)
            for part, factor, by in ((by_i, g, by_sum), (by_f, before, by_sum), (by_o, squashed, by_h[k])):
                part *= factor
                part *= by
            np.subtract(1, g * g, out=by_g)
            by_g *= i
            by_g *= by_sum
            by_u = self.layers[k].T @ by_z
            by_h[k], by_c[k] = by_u[-1 - self.hdim:-1], by_sum * f
            if k:
                by_h[k - 1] = by_h[k - 1] + by_u[:self.hdim]
        return by_h + by_c


@dataclass
class _SharedRun:
    """One run of a network that forgets over all values, for windows that have come close to it.

    ``slopes`` holds, after each value, the slopes of all later squared errors
    by the network's state, and ``level`` that state times its slopes.
    ``upto`` adds up the squared errors before each value.
    """

    slopes: np.ndarray
    level: np.ndarray
    upto: np.ndarray

    @classmethod
    def over(cls, weights: LstmWeights, x: np.ndarray, length: int) -> _SharedRun | None:
        """The run over ``x``, or None if the network remembers more than half a window.

        Spans of values run side by side.  Each starts half a window early and
        must meet the end of the span before it.  It ends a quarter late, as
        slopes need half the digits: they only multiply small distances.
        """
        early, spans = length // 2, -(-len(x) // SHARED_SPAN)
        run = SHARED_SPAN + length // 4
        values = np.zeros(early + (spans - 1) * SHARED_SPAN + run, np.float32)
        values[early:early + len(x)] = x
        starts, network, steps = np.arange(spans) * SHARED_SPAN, _Network(weights, spans), []
        for t in range(early):
            network.step(values[starts + t])
        met = np.concatenate(network.state())[:, 1:]
        for s in network.state():
            s[:, 0] = 0.0  # nothing comes before the first value
        for t in range(run):
            steps.append((*network.step(values[starts + early + t]), np.concatenate(network.state())))
        if np.abs(met - steps[SHARED_SPAN - 1][-1][:, :-1]).max(initial=0.0) > SETTLED:
            return None
        after = [np.zeros_like(s) for s in network.state()]
        slopes = np.empty((SHARED_SPAN, *met.shape[:1], spans), np.float32)
        level, squares = np.empty((2, spans, SHARED_SPAN))
        for t in range(run - 1, -1, -1):
            error, trace, state = steps.pop()
            if t < SHARED_SPAN:
                np.concatenate(after, out=slopes[t])
                level[:, t] = np.einsum("hs,hs->s", state, slopes[t])
                squares[:, t] = error.astype(np.float64) ** 2
            after = network.back(after, error, trace)
        return cls(slopes.transpose(1, 2, 0).reshape(len(after), weights.hidden, -1), level.ravel(),
                   np.append(0.0, np.cumsum(squares)))

    def errors_after(self, at: int, end: int, states: list[np.ndarray]) -> np.ndarray:
        """Squared errors from ``at + 1`` up to ``end`` of a window in the first of ``states``, and so on.

        What is lost grows with the square of the distance between a window's state and the shared run's.
        """
        count = states[0].shape[1]
        here, total = slice(at, at + count), self.upto[end:end + count] - self.upto[at + 1:at + 1 + count]
        total -= self.level[here]
        for s, slope in zip(states, self.slopes):
            total += np.einsum("hn,hn->n", s, slope[:, here])
        return total


def load_lstm_weights(weights: DataFrame) -> LstmWeights:
    """Build the network from rows ``(param, shape, vals)`` (row-major values).

    The weight table holds a few parameters of fixed size, so it is collected
    to the driver and broadcast to the scoring tasks.
    """
    params = {r["param"]: np.asarray(r["vals"], np.float32).reshape(list(r["shape"])) for r in weights.collect()}
    layers = sorted(int(m.group(1)) for p in params if (m := re.fullmatch(r"lstm\.weight_ih_l(\d+)", p)))
    if not layers:
        raise ValueError("no LSTM layers in the weight table")
    w_ih = [params[f"lstm.weight_ih_l{k}"] for k in layers]
    w_hh = [params[f"lstm.weight_hh_l{k}"] for k in layers]
    bias = [(params[f"lstm.bias_ih_l{k}"] + params[f"lstm.bias_hh_l{k}"]).astype(np.float32) for k in layers]
    hidden = w_hh[0].shape[1]
    for k, (a, b) in enumerate(zip(w_ih, w_hh)):
        if a.shape[0] != 4 * hidden or b.shape != (4 * hidden, hidden):
            raise ValueError(f"layer {k} weights do not match hidden size {hidden}")
    return LstmWeights(w_ih, w_hh, bias, params["fc.weight"], params["fc.bias"])


def _score_chunks(weights, by: str, length: int):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        x = pdf["scaled"].to_numpy(np.float32)
        pos = pdf["pos"].to_numpy()
        target = (~pdf["is_halo"].to_numpy()) & (pos >= length - 1)
        if len(x) < length or not target.any():
            return pd.DataFrame({"id": pd.Series([], dtype="int64"), "anomaly_score": pd.Series([], dtype="float64")})
        ends = np.flatnonzero(target)
        scores = weights.value.sequence_errors(x, length)[ends - (length - 1)]
        return pd.DataFrame({"id": pdf["id"].to_numpy()[ends].astype("int64"), "anomaly_score": scores})
    return score


def window_scores(df: DataFrame, weights: LstmWeights, by: str = "category", length: int = 96,
                  chunk_rows: int = SCORE_CHUNK_ROWS) -> DataFrame:
    """``(id, anomaly_score)`` for every row that ends a full window."""
    spark = SparkSession.getActiveSession()
    ship_library(spark)
    bc = spark.sparkContext.broadcast(weights)
    needed = {by, *KEY_COLUMNS, "count", "id"}  # other columns need not be sorted and stored
    scaled = minmax_scale(df.select(*[c for c in df.columns if c in needed]), by)
    positioned = row_positions(scaled, by)
    haloed = spread_chunks(with_halo(positioned, "pos", length - 1, chunk_rows)
                           .select(by, "chunk", "pos", "is_halo", "id", "scaled"), by)
    return haloed.groupBy(by, "chunk").applyInPandas(_score_chunks(bc, by, length),
                                                     "id long, anomaly_score double")


def reconstruction_scores(df: DataFrame, weights: LstmWeights, by: str = "category", length: int = 96,
                          q: float = 0.99, chunk_rows: int = SCORE_CHUNK_ROWS) -> DataFrame:
    """Every row of ``df`` with ``anomaly_score`` and ``is_anomaly`` (1/0).

    Window scores are checkpointed to the shared folder, so the threshold and
    the labels read them instead of running the network twice.  Rows without
    a window, or without a group, get 0.0 and 0.
    """
    ensure_checkpoint_dir(df.sparkSession)
    scores = window_scores(df, weights, by, length, chunk_rows).checkpoint()
    # One score per row: the threshold is selected exactly without one task holding all scores.
    t = exact_quantile(scores, "anomaly_score", q)
    labelled = scores.withColumn("_flag", label_against("anomaly_score", F.lit(t).cast("double")))
    out = df.join(labelled, "id", "left")
    return out.withColumns({
        "anomaly_score": F.coalesce("anomaly_score", F.lit(0.0)),
        "is_anomaly": F.coalesce(F.col("_flag"), F.lit(False)).cast("int"),
    }).drop("_flag")
