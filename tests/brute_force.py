"""Brute-force reference implementations of the statistics, written for clarity and independent of the library."""

import math
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd

NORMAL = NormalDist()

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(400)


def _integrate_upper_tail(log_density, lower_bound: float) -> float:
    """Integrate a density from ``lower_bound`` to infinity by mapping that range onto the unit interval."""
    u = (_NODES + 1) / 2
    values = (
        np.exp(log_density(lower_bound + (u / (1 - u)) ** 2)) * 2 * u / (1 - u) ** 3
    )
    return zero_tiny_p_value(values @ _WEIGHTS / 2)


def zero_tiny_p_value(p_value: float) -> float:
    return 0.0 if p_value < 1e-12 else float(p_value)


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def chi_square_tail(x: float, df: float) -> float:
    return _integrate_upper_tail(
        lambda v: (df / 2 - 1) * np.log(v)
        - v / 2
        - df / 2 * math.log(2)
        - math.lgamma(df / 2),
        x,
    )


def f_tail(x: float, df1: float, df2: float) -> float:
    a, b = df1 / 2, df2 / 2
    log_normalizer = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(a / b)
    )
    return _integrate_upper_tail(
        lambda v: log_normalizer + (a - 1) * np.log(v) - (a + b) * np.log1p(a / b * v),
        x,
    )


def student_two_sided(t: float, df: float) -> float:
    return f_tail(t * t, 1, df)


def bisect_decreasing(func, target: float, high: float = 1e3) -> float:
    low = 0.0
    for _ in range(70):
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) > target else (low, mid)
    return low


def student_critical(df: float) -> float:
    return bisect_decreasing(lambda t: student_two_sided(t, df), 0.05)


def anova(groups: list[np.ndarray]) -> tuple[float, float, float, float]:
    """Return the between-group and within-group sums of squares, the F statistic and its p-value."""
    pooled = np.concatenate(groups)
    ss_within = sum(((group - group.mean()) ** 2).sum() for group in groups)
    ss_between = sum(
        len(group) * (group.mean() - pooled.mean()) ** 2 for group in groups
    )
    f = ss_between / (len(groups) - 1) / (ss_within / (len(pooled) - len(groups)))
    return (
        ss_between,
        ss_within,
        f,
        f_tail(f, len(groups) - 1, len(pooled) - len(groups)),
    )


def levene(groups: list[np.ndarray]) -> tuple[float, float]:
    return anova([np.abs(group - np.median(group)) for group in groups])[2:]


def pooled_standard_error(a: np.ndarray, b: np.ndarray) -> float:
    return math.sqrt(
        (a.var() * len(a) + b.var() * len(b))
        / (len(a) + len(b) - 2)
        * (1 / len(a) + 1 / len(b))
    )


@cache
def _mann_whitney_counts(n_a: int, n_b: int) -> np.ndarray:
    """Count the orderings that yield each U statistic, recursing on which group holds the largest value."""
    if not (n_a and n_b):
        return np.ones(1)
    return np.pad(_mann_whitney_counts(n_a - 1, n_b), (n_b, 0)) + np.pad(
        _mann_whitney_counts(n_a, n_b - 1), (0, n_a)
    )


def mann_whitney(a: np.ndarray, b: np.ndarray) -> tuple[float, float, bool]:
    ranks = pd.Series(np.concatenate([a, b])).rank().to_numpy()
    n = len(a) + len(b)
    w = ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2
    if max(len(a), len(b)) < 50 and len(set(ranks)) == n:
        pmf = _mann_whitney_counts(len(a), len(b)) / math.comb(n, len(a))
        return (
            w,
            zero_tiny_p_value(
                min(1, 2 * min(pmf[: int(w) + 1].sum(), pmf[int(w) :].sum()))
            ),
            True,
        )
    z = max(abs(w - len(a) * len(b) / 2) - 0.5, 0) / math.sqrt(
        len(a) * len(b) / n * ranks.var(ddof=1)
    )
    return w, zero_tiny_p_value(2 * normal_tail(z)), False


def royston_moments(n: int) -> tuple[float, float]:
    mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
    return mean, math.exp(np.polyval([0.0030302, -0.082676, -0.4803], math.log(n)))


def shapiro_wilk(values: np.ndarray) -> tuple[float, float | None]:
    """Return the Shapiro-Wilk statistic and its p-value. Requires at least four values."""
    n = len(values)
    n_corrected = 2 if len(values) > 5 else 1
    weights = np.array(
        [NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    weights /= np.linalg.norm(weights)
    corrections = (
        [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0],
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0],
    )
    for i in range(n_corrected):
        weights[-1 - i] += np.polyval(corrections[i], n**-0.5)
        weights[i] = -weights[-1 - i]
    weights[n_corrected:-n_corrected] *= math.sqrt(
        1 - 2 * (weights[:n_corrected] ** 2).sum()
    ) / np.linalg.norm(weights[n_corrected:-n_corrected])
    w = np.corrcoef(weights, np.sort(values))[0, 1] ** 2
    if n < 12:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        mean = np.polyval([-0.0006714, 0.025054, -0.39978, 0.544], n)
        sd = math.exp(np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n))
    else:
        y, (mean, sd) = math.log(1 - w), royston_moments(n)
    return w, zero_tiny_p_value(normal_tail((y - mean) / sd)) if n <= 5000 else None


def joint_normality(x: np.ndarray) -> tuple[float | None, float | None]:
    """Return the mean Shapiro-Wilk statistic of the symmetrically (ZCA) whitened columns and its p-value."""
    if len(x) < 12:
        return None, None
    u, _, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    w = np.mean([shapiro_wilk(column)[0] for column in (u @ vt).T])
    m, s = royston_moments(len(x))
    v = math.log((x.shape[1] - 1 + math.exp(s * s)) / x.shape[1])
    return w, (
        normal_tail((math.log(1 - w) - m - s * s / 2 + v / 2) / math.sqrt(v))
        if len(x) <= 5000
        else None
    )


def with_intercept(x) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), np.asarray(x, dtype=float)])


def least_squares(x, y) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit an OLS regression and return the coefficients, their standard errors and the residuals."""
    design = with_intercept(x)
    pseudoinverse = np.linalg.pinv(design)
    coefficients = pseudoinverse @ np.asarray(y)
    residuals = np.asarray(y) - design @ coefficients
    variance = residuals @ residuals / (len(design) - design.shape[1])
    return coefficients, np.sqrt(variance * (pseudoinverse**2).sum(axis=1)), residuals


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic(x, y) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression and return the coefficients and their standard errors."""
    design = with_intercept(x)
    scale = np.abs(design).max(axis=0)
    design, coefficients = design / scale, np.zeros(design.shape[1])
    for _ in range(30):
        p = sigmoid(design @ coefficients)
        covariance = np.linalg.inv(design.T * (p * (1 - p)) @ design)
        coefficients += covariance @ design.T @ (np.asarray(y) - p)
    return coefficients / scale, np.sqrt(np.diag(covariance)) / scale


def gaussian_posterior(x, y, points, pooled: bool) -> np.ndarray:
    """Return each point's posterior probability of the positive class, using LDA if ``pooled`` and QDA otherwise."""
    classes = [np.asarray(x)[np.asarray(y) == label] for label in (False, True)]
    pooled_cov = sum(np.cov(rows.T) * (len(rows) - 1) for rows in classes) / (
        len(x) - 2
    )
    log_scores = []
    for rows in classes:
        covariance = pooled_cov if pooled else np.cov(rows.T)
        deviations = np.asarray(points) - rows.mean(axis=0)
        log_scores.append(
            math.log(len(rows))
            - math.log(np.linalg.det(covariance)) / 2
            - mahalanobis(deviations, covariance) / 2
        )
    return sigmoid(log_scores[1] - log_scores[0])


def mahalanobis(deviations: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    return (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)


def standardize(x) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    return (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)


def normalize_signs(columns: np.ndarray) -> np.ndarray:
    return columns * np.sign(
        columns[np.abs(columns).argmax(axis=0), np.arange(columns.shape[1])]
    )


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(matrix)
    return values[::-1], normalize_signs(vectors[:, ::-1])


def distances_from(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - origin) ** 2).sum(axis=1))


def within_cluster_ss(points: np.ndarray, labels) -> float:
    points_df = pd.DataFrame(points)
    return float(
        ((points_df - points_df.groupby(np.asarray(labels)).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def best_kmeans_inertia(points: np.ndarray, k: int, n_init: int = 25) -> float:
    """Return the lowest inertia over ``n_init`` runs of Lloyd's algorithm, each from k distinct random points."""
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    unique_points = np.unique(points, axis=0)
    for _ in range(n_init):
        centroids, labels = rng.choice(unique_points, k, replace=False), None
        while not np.array_equal(
            labels,
            labels := ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
                axis=1
            ),
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_inertia = min(best_inertia, within_cluster_ss(points, labels))
    return best_inertia


def silhouettes(points: np.ndarray, labels) -> np.ndarray:
    cluster_ids = np.unique(labels, return_inverse=True)[1]
    sizes, scores = np.bincount(cluster_ids), []
    for point, cluster_id in zip(points, cluster_ids):
        distance_sums = np.bincount(cluster_ids, distances_from(points, point))
        a = distance_sums[cluster_id] / max(sizes[cluster_id] - 1, 1)
        b = np.delete(distance_sums / sizes, cluster_id).min()
        scores.append((b - a) / max(a, b) if sizes[cluster_id] > 1 else 0)
    return np.array(scores)


def mst_edge_lengths(points: np.ndarray) -> np.ndarray:
    """Return the sorted edge lengths of the minimum spanning tree, using Prim's algorithm."""
    unvisited = points[1:]
    min_distances = distances_from(points[1:], points[0])
    edge_lengths = []
    while len(unvisited):
        nearest = min_distances.argmin()
        edge_lengths.append(min_distances[nearest])
        min_distances = np.delete(
            np.minimum(min_distances, distances_from(unvisited, unvisited[nearest])),
            nearest,
        )
        unvisited = np.delete(unvisited, nearest, axis=0)
    return np.sort(edge_lengths)


def agglomerate(
    points: np.ndarray, linkage: str
) -> tuple[list[float], dict[int, np.ndarray], float]:
    """Run naive agglomerative clustering and return the merge heights, labels per cut and cophenetic correlation."""
    distances = np.array([distances_from(points, point) for point in points])

    def linkage_distance(a: list[int], b: list[int]) -> float:
        if linkage == "ward":
            return math.sqrt(2 / (1 / len(a) + 1 / len(b))) * math.dist(
                points[a].mean(axis=0), points[b].mean(axis=0)
            )
        return {"single": np.min, "complete": np.max, "average": np.mean}[linkage](
            distances[np.ix_(a, b)]
        )

    clusters, heights, labels_by_k, cophenetic = (
        [[i] for i in range(len(points))],
        [],
        {},
        np.zeros_like(distances),
    )
    while len(clusters) > 1:
        height, a, b = min(
            (linkage_distance(a, b), a, b) for a in clusters for b in clusters if a < b
        )
        clusters = sorted(
            [sorted(a + b), *(cluster for cluster in clusters if cluster not in (a, b))]
        )
        cophenetic[np.ix_(a, b)] = cophenetic[np.ix_(b, a)] = height
        heights.append(height)
        labels_by_k[len(clusters)] = np.zeros(len(points), dtype=int)
        for label, members in enumerate(clusters, 1):
            labels_by_k[len(clusters)][members] = label
    pairs = np.triu_indices(len(points), 1)
    return heights, labels_by_k, np.corrcoef(distances[pairs], cophenetic[pairs])[0, 1]


def distance_matrix_linkage(points: np.ndarray, linkage: str) -> pd.DataFrame:
    """Compute cluster merges by updating the full distance matrix. Only practical for up to a few thousand points."""
    distances = np.array([distances_from(points, point) for point in points])
    sizes = np.ones(len(points))
    merges = []
    np.fill_diagonal(distances, np.inf)
    row_mins = distances.min(axis=1)
    while len(merges) < len(points) - 1:
        a = row_mins.argmin()
        b = distances[a].argmin()
        is_stale = (row_mins < np.inf) & (
            (distances[a] == row_mins) | (distances[b] == row_mins)
        )
        merges.append((a, b, distances[a, b]))
        if linkage == "ward":
            weighted_squares = (
                (sizes[a] + sizes) * distances[a] ** 2
                + (sizes[b] + sizes) * distances[b] ** 2
                - sizes * distances[a, b] ** 2
            )
            merged_distances = np.sqrt(weighted_squares / (sizes[a] + sizes[b] + sizes))
        elif linkage == "average":
            merged_distances = np.average(
                distances[[a, b]], axis=0, weights=sizes[[a, b]]
            )
        else:
            merged_distances = {"single": np.minimum, "complete": np.maximum}[linkage](
                distances[a], distances[b]
            )
        distances[a] = distances[:, a] = merged_distances
        distances[b] = distances[:, b] = distances[a, a] = np.inf
        sizes[a] += sizes[b]
        is_stale &= distances[a] > row_mins
        row_mins = np.minimum(row_mins, distances[a])
        row_mins[is_stale] = distances[is_stale].min(axis=1)
    return pd.DataFrame(merges, columns=["id_a", "id_b", "height"])


def cut_tree(merges: pd.DataFrame, k: int) -> np.ndarray:
    """Cut a ``distance_matrix_linkage`` tree into k clusters, labelled from 1 in order of their first point."""
    labels = np.arange(len(merges) + 1)
    for a, b in zip(merges.id_a[: len(labels) - k], merges.id_b):
        labels[labels == b] = a
    return np.unique(labels, return_inverse=True)[1] + 1


def replay_merges(
    points: np.ndarray, merges: pd.DataFrame, agg_func
) -> tuple[list[float], float]:
    """Return ``agg_func`` of the inter-cluster distances at each merge, and the tree's cophenetic correlation."""
    labels = np.arange(len(points))
    linkage_distances = []
    cross_products = np.zeros((3, 3))
    for a, b, height in zip(merges.id_a, merges.id_b, merges.height):
        smaller_cluster, larger_cluster = sorted(
            (points[labels == labels[a]], points[labels == labels[b]]), key=len
        )
        distances = np.concatenate(
            [distances_from(larger_cluster, point) for point in smaller_cluster]
        )
        terms = np.array(
            [np.ones(len(distances)), distances, np.full(len(distances), height)]
        )
        cross_products += np.einsum("ik,jk->ij", terms, terms)
        linkage_distances.append(agg_func(distances))
        labels[labels == labels[b]] = labels[a]
    scatter = (
        cross_products[1:, 1:]
        - np.outer(cross_products[0, 1:], cross_products[0, 1:]) / cross_products[0, 0]
    )
    return linkage_distances, scatter[0, 1] / math.sqrt(scatter[0, 0] * scatter[1, 1])


def ward_within_cluster_ss(points: np.ndarray) -> np.ndarray:
    """Return the within-cluster sum of squares of the exact Ward tree cut into 1, 2, 3, ... clusters."""
    centroids = points.copy(order="F")
    sizes = np.ones(len(points))
    merge_costs = []
    chain = []
    while len(merge_costs) < len(points) - 1:
        chain = chain or [int(sizes.argmax())]
        a = chain[-1]
        cost = (
            sizes[a]
            * sizes
            / (sizes[a] + sizes)
            * distances_from(centroids, centroids[a]) ** 2
        )
        cost[a] = cost[sizes == 0] = np.inf
        if len(chain) > 1 and cost[chain[-2]] <= cost.min():
            b, chain = chain[-2], chain[:-2]
            centroids[a] = np.average(centroids[[a, b]], axis=0, weights=sizes[[a, b]])
            sizes[a], sizes[b] = sizes[a] + sizes[b], 0
            merge_costs.append(cost[b])
        else:
            chain.append(int(cost.argmin()))
    return np.sort(merge_costs).cumsum()[::-1]


def nearest_neighbours(points: np.ndarray, k: int) -> list[list[int]]:
    """Return each row's k nearest neighbours, excluding itself and breaking ties by lowest row index."""
    neighbours = []
    for i, point in enumerate(points):
        sq_distances = ((points - point) ** 2).sum(axis=1).astype(float)
        sq_distances[i] = np.inf
        candidates = np.flatnonzero(
            sq_distances
            <= np.partition(sq_distances, min(k, len(sq_distances)) - 1)[
                min(k, len(sq_distances)) - 1
            ]
        )
        neighbours.append(
            [
                int(j)
                for j in candidates[sq_distances[candidates].argsort(kind="stable")][:k]
                if j != i
            ]
        )
    return neighbours


def label_counts(
    train_df: pd.DataFrame, query_df: pd.DataFrame, key_specs: dict
) -> np.ndarray:
    """Count the positive and negative training rows matching each query row on each key, imputing missing counts."""
    features = []
    for key_columns, zero_as_mean in key_specs.values():
        for label in (1, 0):
            counts_df = (
                train_df[train_df.label == label]
                .groupby(key_columns)
                .size()
                .rename("n")
                .reset_index()
            )
            train_counts = train_df[key_columns].merge(counts_df).n
            fill_value = (
                train_counts.sum() // len(train_counts)
                if zero_as_mean and len(train_counts)
                else 0
            )
            features.append(
                query_df[key_columns].merge(counts_df, how="left").n.fillna(fill_value)
            )
    return np.array(features, dtype=int).T


def profile_scores(
    opinions_df: pd.DataFrame,
    category: str,
    use_affinity: bool,
    n_components: int,
    max_levels: int | None = None,
):
    """Return the reader ids and their PCA scores, computed from the dense reader-by-level matrix."""
    train_df = opinions_df[opinions_df.label.notna()]
    reader_ids = np.unique(opinions_df.id_lector)
    opinion_counts = (
        train_df.groupby("id_lector")
        .size()
        .reindex(reader_ids, fill_value=0)
        .to_numpy()
    )
    levels = (
        train_df[category]
        .value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index[:max_levels]
    )
    label_stats = (
        train_df[train_df[category].isin(levels)]
        .groupby(["id_lector", category])
        .label.agg(["sum", "count"])
    )
    values = (
        (2 * label_stats["sum"] - label_stats["count"]) * label_stats["count"]
        if use_affinity
        else label_stats["sum"] / label_stats["count"]
    )
    matrix = (
        values.unstack(fill_value=0)
        .reindex(reader_ids, fill_value=0)
        .to_numpy(dtype=float)
    )
    if use_affinity:
        matrix /= np.maximum(opinion_counts, 1)[:, None]
    matrix -= np.average(matrix, axis=0, weights=opinion_counts)
    return (
        reader_ids,
        matrix @ eigen(matrix.T * opinion_counts @ matrix)[1][:, :n_components],
    )
