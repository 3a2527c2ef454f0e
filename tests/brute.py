"""Plain NumPy versions of the regression and latent-structure computations, used as a second method."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

FEATURES = [f"x{i}" for i in range(1, 9)]


def samples(data_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/samples.parquet").drop(columns=["recorded_ts"])
    return df.drop_duplicates()


def design(df: pd.DataFrame, cols: list[str]) -> np.ndarray:
    out = []
    for c in cols:
        if c == "1":
            out.append(np.ones(len(df)))
        elif c == "x1^2":
            out.append(df["x1"].to_numpy(float) ** 2)
        elif c.startswith("x1^"):
            out.append(df["x1"].to_numpy(float) ** int(c[3:]))
        else:
            out.append(df[c].to_numpy(float))
    return np.column_stack(out)


def bayes_linear(X: np.ndarray, y: np.ndarray, lam=1.0, a=1.0, b=1.0):
    n, d = X.shape
    A = lam * np.eye(d) + X.T @ X
    m = np.linalg.solve(A, X.T @ y)
    a_n = a + n / 2
    b_n = b + (y @ y - m @ A @ m) / 2
    sign, logdet = np.linalg.slogdet(A)
    ev = (math.lgamma(a_n) - math.lgamma(a) + a * math.log(b) - a_n * math.log(b_n)
          - n * math.log(2 * math.pi) / 2 + d * math.log(lam) / 2 - logdet / 2)
    return m, np.linalg.inv(A), a_n, b_n, ev


def r_squared(X: np.ndarray, y: np.ndarray) -> float:
    Xc = np.column_stack([np.ones(len(y)), X])
    beta, *_ = np.linalg.lstsq(Xc, y, rcond=None)
    resid = y - Xc @ beta
    return 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))


def logistic_newton(X: np.ndarray, y: np.ndarray, lam=1.0):
    w = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(X @ w)))
        g = X.T @ (y - p) - lam * w
        H = X.T @ (X * (p * (1 - p))[:, None]) + lam * np.eye(X.shape[1])
        step = np.linalg.solve(H, g)
        w = w + step
        if np.max(np.abs(step)) < 1e-12:
            break
    eta = X @ w
    p = 1 / (1 + np.exp(-eta))
    L = float(np.sum(y * eta - np.logaddexp(0, eta)))
    H = X.T @ (X * (p * (1 - p))[:, None]) + lam * np.eye(X.shape[1])
    ev = L - lam * w @ w / 2 + X.shape[1] * math.log(lam) / 2 - np.linalg.slogdet(H)[1] / 2
    return w, ev
