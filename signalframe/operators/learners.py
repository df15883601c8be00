"""Small in-memory learners used inside grouped tasks.

Training here is per instrument (and per tuning candidate and fold): each
group is one symbol's training rows, bounded by the trading calendar, and
Spark spreads the groups over the cluster.  The learners are deliberately
compact: k-means (k-means++ start, Lloyd steps), L2 logistic regression
(Newton steps) and gradient-boosted trees on binned features (second-order
splits, depth-limited, optional row subsampling).
"""

from __future__ import annotations

import numpy as np

# ------------------------------------------------------------------ k-means


def _squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distance of every row to one centre."""
    return ((x - centre) ** 2).sum(axis=1)


def _members(columns: np.ndarray, norms: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """1 where a row (a column here) belongs to a centre, its nearest and the first of equally near ones.

    A matrix product finds it; rows that its rounding could misplace are measured directly.
    ``norms`` are the rows' squared lengths.
    """
    own = (centres**2).sum(axis=1)
    d = (-2.0 * centres) @ columns
    d += own[:, None]
    belongs = (d <= d.min(axis=0) + 1e-9 * (norms + own.max())).astype("float64")
    unsure = np.flatnonzero(belongs.sum(axis=0) != 1)
    if len(unsure):
        rows = columns[:, unsure].T
        belongs[:, unsure] = 0.0
        belongs[np.column_stack([_squares(rows, c) for c in centres]).argmin(axis=1), unsure] = 1.0
    return belongs


def nearest(x: np.ndarray, norms: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Position of every row's nearest centre."""
    return _members(x.T, norms, centres).argmax(axis=0)


def _means(x: np.ndarray, lab: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Mean of every centre's rows; an emptied centre restarts at the worst-served point."""
    new = centres.copy()
    for j in range(len(centres)):
        members = x[lab == j]
        new[j] = members.mean(axis=0) if len(members) else x[((x - centres[lab]) ** 2).sum(axis=1).argmax()]
    return new


def kmeans(x: np.ndarray, k: int, seed: int = 42, n_init: int = 4, max_iter: int = 100):
    """Best of ``n_init`` seeded runs: (centres, labels, cost)."""
    best = None
    rng = np.random.default_rng(seed)
    norms, columns = (x**2).sum(axis=1), np.ascontiguousarray(x.T)
    for _ in range(n_init):
        centres = _plus_plus(x, k, rng)
        for _ in range(max_iter):
            before, belongs = centres, _members(columns, norms, centres)
            counts = belongs.sum(axis=1)
            # sums by matrix product lead the way; the last means are taken row by row
            centres = (belongs @ x) / counts[:, None] if counts.all() else _means(x, belongs.argmax(axis=0), before)
            if np.abs(centres - before).max() <= 1e-12:
                break
        centres = _means(x, belongs.argmax(axis=0), before)
        lab = nearest(x, norms, centres)
        cost = float(((x - centres[lab]) ** 2).sum(axis=1).sum())
        if best is None or cost < best[2]:
            best = (centres, lab, cost)
    return best


def _plus_plus(x: np.ndarray, k: int, rng) -> np.ndarray:
    n = len(x)
    centres = [x[rng.integers(n)]]
    d = np.full(n, np.inf)
    for _ in range(1, k):
        d = np.minimum(d, _squares(x, centres[-1]))
        total = d.sum()
        idx = rng.integers(n) if total == 0 else rng.choice(n, p=d / total)
        centres.append(x[idx])
    return np.array(centres, dtype="float64")


def knee(ks: list[int], costs: list[float], default: int = 3) -> int:
    """The k furthest below the chord joining the normalised first and last points."""
    c = np.asarray(costs, dtype="float64")
    if len(c) < 3 or not np.all(np.isfinite(c)) or c.max() == c.min():
        return default
    xs = (np.asarray(ks, dtype="float64") - ks[0]) / (ks[-1] - ks[0])
    ys = (c - c.min()) / (c.max() - c.min())
    y0, y1 = ys[0], ys[-1]
    chord = y0 + (y1 - y0) * xs
    below = chord - ys
    j = int(np.argmax(below))
    return int(ks[j]) if below[j] > 1e-12 else default


# ------------------------------------------------------------------ logistic regression


def _sigmoid(z):
    return np.exp(-np.logaddexp(0.0, -z))


def logistic_l2(x: np.ndarray, y: np.ndarray, c: float = 1.0, max_iter: int = 100):
    """Minimise 0.5 |w|^2 + c * sum log-loss (intercept not penalised). Returns (w, b)."""
    n, p = x.shape
    a = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(p + 1)
    reg = np.ones(p + 1)
    reg[-1] = 0.0

    def objective(t):
        z = a @ t
        return 0.5 * float((reg * t * t).sum()) + c * float((np.logaddexp(0.0, z) - y * z).sum())

    f = objective(theta)
    for _ in range(max_iter):
        z = a @ theta
        pr = _sigmoid(z)
        grad = reg * theta + c * (a.T @ (pr - y))
        s = pr * (1 - pr)
        hess = np.diag(reg) + c * (a.T * s) @ a + 1e-12 * np.eye(p + 1)
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        t = 1.0
        while t > 1e-10:
            cand = theta - t * step
            fc = objective(cand)
            if fc <= f:
                break
            t *= 0.5
        if t <= 1e-10:
            break
        theta, f_old, f = cand, f, fc
        if abs(f_old - f) <= 1e-12 * max(1.0, abs(f)):
            break
    return theta[:-1], theta[-1]


def rfe_ranks(x: np.ndarray, y: np.ndarray, n_keep: int) -> np.ndarray:
    """RFE ranks: survivors 1, the last removed 2, the one before 3, ..."""
    p = x.shape[1]
    alive = list(range(p))
    order = []
    while len(alive) > n_keep:
        w, _ = logistic_l2(x[:, alive], y)
        j = int(np.argmin(np.abs(w)))
        order.append(alive.pop(j))
    ranks = np.ones(p, dtype=int)
    for i, f in enumerate(reversed(order)):
        ranks[f] = i + 2
    return ranks


# ------------------------------------------------------------------ boosted trees


#: About how many values a step over binned rows takes at a time, so that they stay in the processor's cache.
STEP_VALUES = 32_768


class BoostedTrees:
    """Binary gradient boosting on quantile-binned features (log-loss)."""

    def __init__(self, n_trees=50, learning_rate=0.1, max_depth=3, subsample=1.0, seed=42,
                 bins=32, reg_lambda=1.0, min_hess=1e-3):
        self.n_trees, self.lr, self.depth = int(n_trees), float(learning_rate), int(max_depth)
        self.subsample = 1.0 if subsample is None or subsample != subsample else float(subsample)
        self.seed, self.bins, self.lam, self.min_hess = seed, bins, reg_lambda, min_hess

    def _bin(self, x: np.ndarray) -> np.ndarray:
        """Bin of every value, one row per feature."""
        out = np.empty(x.shape[::-1], dtype=np.int64)
        for j, edges in enumerate(self.edges):
            out[j] = np.searchsorted(edges, x[:, j], side="right")
        return out

    def growth(self) -> tuple:
        """The settings that decide what each tree becomes."""
        drawn = (self.subsample, self.seed) if self.subsample < 1.0 else None
        return self.bins, self.depth, self.lr, drawn, self.lam, self.min_hess

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        fit_together([self], x, y)
        return self

    def scores(self, x: np.ndarray):
        """Log odds of every row before the first tree and after each, all in one array that changes."""
        xb, n = self._bin(x), len(x)
        f = np.full(n, self.base)
        yield f
        lot = max(1, STEP_VALUES // max(1, n))
        for i in range(0, len(self.trees), lot):
            feat, cut, value = map(np.array, zip(*self.trees[i:i + lot]))
            feat, cut = feat.astype("int64"), cut.astype("int64")  # stored trees have narrower numbers
            node = np.repeat(np.arange(0, feat.size, feat.shape[1])[:, None], n, axis=1)
            for _ in range(feat.shape[1].bit_length() - 1):
                node = _one_level_down(node, np.arange(n), feat, cut, xb)
            for output in value.take(node):
                f += output
                yield f

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        for f in self.scores(x):
            pass
        return _sigmoid(f)

    def state(self) -> dict:
        """Everything that predictions need, as plain lists."""
        return {"base": self.base, "edges": [e.tolist() for e in self.edges],
                **{name: [t[i].tolist() for t in self.trees] for i, name in enumerate(("splits", "cuts", "leaves"))}}

    @classmethod
    def restored(cls, state: dict) -> "BoostedTrees":
        """The model that gave ``state``; it predicts the same probabilities."""
        model = cls()
        model.base, model.edges = state["base"], [np.asarray(e, dtype="float64") for e in state["edges"]]
        model.trees = [tuple(map(np.asarray, t)) for t in zip(state["splits"], state["cuts"], state["leaves"])]
        return model

    @property
    def gain(self) -> np.ndarray:
        """Summed gain of each feature's splits."""
        return self.gains[-1]

    def importances(self) -> np.ndarray:
        total = self.gain.sum()
        return self.gain / total if total > 0 else np.zeros_like(self.gain)


def _one_level_down(node: np.ndarray, row: np.ndarray, feat: np.ndarray, cut: np.ndarray, xb: np.ndarray) -> np.ndarray:
    """The next node of every ``row`` in each of several trees; rows in a leaf stay.

    Nodes are counted through all trees, which have a row each in ``feat`` and ``cut``.
    """
    own, split = np.arange(feat.size).reshape(feat.shape), feat >= 0
    left = np.where(split, 2 * own + 1 - own[:, :1], own)
    start, last = np.where(split, feat * xb.shape[1], 0), np.where(split, cut, np.iinfo(np.int64).max)
    return left.take(node) + (xb.take(start.take(node) + row) > last.take(node))


def fit_together(models: list[BoostedTrees], x: np.ndarray, y: np.ndarray) -> None:
    """Fit several models on the same rows; each becomes what its own fit would make it.

    The rows are binned once, and models that differ in learning rate and seed only grow side by side.
    Trees do not depend on how many follow, so models that differ in their number only share the longest
    one's; the seed counts where rows are drawn.
    """
    mean = min(max(float(y.mean()), 1e-6), 1 - 1e-6)
    longest, alike, binned = {}, {}, {}
    for m in models:
        if m.bins not in binned:
            qs = np.linspace(0, 1, m.bins + 1)[1:-1]
            m.edges = [np.unique(np.quantile(x[:, j], qs)) for j in range(x.shape[1])]
            binned[m.bins] = m.edges, m._bin(x)
        m.edges, m.base, m.trees = binned[m.bins][0], float(np.log(mean / (1 - mean))), []
        longest[m.growth()] = max(longest.get(m.growth(), m), m, key=lambda one: one.n_trees)
    for m in longest.values():
        alike.setdefault((m.bins, m.n_trees, m.depth, min(m.subsample, 1.0), m.lam, m.min_hess), []).append(m)
    lot = min(8, max(1, 4 * STEP_VALUES // len(x)))
    for (bins, *_), group in alike.items():
        for i in range(0, len(group), lot):
            _grow(group[i:i + lot], binned[bins][1], y)
    for m in models:
        whole = longest[m.growth()]
        m.trees, m.gains = whole.trees[:m.n_trees], whole.gains[:m.n_trees + 1]


def predict_together(models: list[BoostedTrees | None], x: np.ndarray) -> list[np.ndarray | None]:
    """Probabilities under each of several models fitted together (None for None); shared trees are walked once."""
    own, found = {}, {}
    for m in filter(None, models):
        own.setdefault(m.growth(), []).append(m)
    for growth, group in own.items():
        counts = {len(m.trees) for m in group}
        whole = max(group, key=lambda m: len(m.trees))
        found |= {(growth, i): _sigmoid(f) for i, f in enumerate(whole.scores(x)) if i in counts}
    return [None if m is None else found[m.growth(), len(m.trees)] for m in models]


def _grow(models: list[BoostedTrees], xb: np.ndarray, y: np.ndarray) -> None:
    """Grow the trees of models that differ in learning rate and seed only.

    Arrays have a column per model, so that neighbouring values count in different histograms.
    """
    (p, n), c, one = xb.shape, len(models), models[0]
    nb, lam, size = one.bins, one.lam, 2 ** (one.depth + 1) - 1
    m = max(1, int(n * one.subsample)) if one.subsample < 1.0 else n
    row, y = np.repeat(np.arange(n), c).reshape(n, c), np.repeat(y, c).reshape(n, c)
    f = np.full((n, c), one.base)
    width = max(1, min(p, STEP_VALUES // (m * c)))  # features counted at a time
    cells = xb + nb * (np.arange(p) % width)[:, None]
    own = np.repeat(cells, c, axis=1)
    places, weights = np.empty((width, m * c), dtype=np.int64), np.empty((2, width, m * c))  # filled again and again
    rates, roots = np.repeat([model.lr for model in models], size), size * np.arange(c)
    rngs = [np.random.default_rng(model.seed) for model in models]
    gains = np.zeros((one.n_trees + 1, c, p))  # after each tree
    for t in range(one.n_trees):
        pr = _sigmoid(f)
        g, h = pr - y, np.maximum(pr * (1 - pr), 1e-12)
        drawn = slice(None)
        if one.subsample < 1.0:
            rows = np.column_stack([rng.choice(n, size=m, replace=False) for rng in rngs])
            drawn = (rows * c + np.arange(c)).ravel()
            own = cells.take(rows.ravel(), axis=1)
        g, h = g.ravel()[drawn], h.ravel()[drawn]
        weights[0], weights[1] = g, h
        gains[t + 1] = gains[t]
        feat, cut = np.full((c, size), -1), np.zeros((c, size), dtype=np.int64)
        node = np.tile(roots, (n, 1))
        for level in range(one.depth):
            first, count = 2 ** level - 1, 2 ** level
            # rows that stopped in a leaf above count in one more node, which is cut off
            place = np.full((c, size), count)
            place[:, first:first + count] = np.arange(count)
            place += (count + 1) * np.arange(c)[:, None]
            rel = (width * nb * place).take(node.ravel()[drawn])
            sums = np.empty((2, p, c, count, nb))  # of g and h in each bin
            for j in range(0, p, width):
                idx = np.add(own[j:j + width], rel, out=places[:min(width, p - j)])
                for k, v in enumerate(weights):
                    found = np.bincount(idx.ravel(), v[:len(idx)].ravel(), c * (count + 1) * width * nb)
                    sums[k, j:j + width] = found.reshape(c, count + 1, width, nb)[:, :count, :len(idx)].transpose(2, 0, 1, 3)
            GL, HL = sums.cumsum(axis=4)
            Gt, Ht = GL[..., -1:], HL[..., -1:]
            GR, HR = Gt - GL, Ht - HL
            poor = (HL < one.min_hess) | (HR < one.min_hess)
            whole = Gt ** 2 / (Ht + lam)
            for G, H in ((GL, HL), (GR, HR)):
                G *= G
                H += lam
                G /= H
            GL += GR
            GL -= whole
            np.copyto(GL, -np.inf, where=poor)
            gain = GL.max(axis=3)
            who, at = np.nonzero(gain.max(axis=0) > 1e-12)
            if not len(who):
                break
            column = gain[:, who, at].argmax(axis=0)
            np.add.at(gains[t + 1], (who, column), gain[column, who, at])
            feat[who, first + at], cut[who, first + at] = column, GL[column, who, at].argmax(axis=1)
            node = _one_level_down(node, row, feat, cut, xb)
        ends = node.ravel()[drawn]
        G, H = np.bincount(ends, g, c * size), np.bincount(ends, h, c * size)
        value, has = np.zeros(c * size), H > 0
        value[has] = -rates[has] * G[has] / (H[has] + lam)
        f += value.take(node)
        for model, *tree in zip(models, feat, cut, value.reshape(c, size)):
            model.trees.append(tuple(tree))
    for i, model in enumerate(models):
        model.gains = gains[:, i]


def auc(y: np.ndarray, s: np.ndarray) -> float | None:
    """Probability that a positive outscores a negative, ties one half."""
    pos, neg = s[y == 1], s[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    _, place, count = np.unique(s, return_inverse=True, return_counts=True)
    ranks = (count.cumsum() - (count - 1) / 2)[place]
    r = ranks[y == 1].sum()
    return float((r - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg)))
