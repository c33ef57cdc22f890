"""Minimum covariance determinant (MCD) estimation using concentration steps (Rousseeuw and Van Driessen, 1999).

An estimate is represented by its moment matrix: the sum of outer products of the rows (1, x). Moments are additive, so
estimates from several shards are pooled by summing. Points must be scaled so that one unit is the smallest meaningful
difference. The covariance is regularized by adding the identity matrix, so constant features are safe.
"""

import math
from statistics import NormalDist

import numpy as np

_RANDOM_STARTS = 20
_TRIAL_STEPS = 2
_NUM_BEST_CANDIDATES = 3
_REWEIGHTING_TAIL = 0.025


def chi_square_cutoff(dimensions: int, tail_probability: float) -> float:
    """Approximate the squared distance normal points exceed with ``tail_probability`` (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dimensions)
    return (
        dimensions
        * (1 - variance - NormalDist().inv_cdf(tail_probability) * math.sqrt(variance))
        ** 3
    )


def compute_moments(points: np.ndarray) -> np.ndarray:
    """Return the count, sums and sums of products of the points as one matrix."""
    augmented = np.column_stack([np.ones(len(points)), points])
    return augmented.T @ augmented


def centre_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and the covariance, regularized by adding the identity matrix."""
    centre = moments[0, 1:] / moments[0, 0]
    return centre, moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre) + np.eye(
        len(centre)
    )


def compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return the lower triangular matrix that turns Mahalanobis distances into Euclidean distances."""
    return np.linalg.inv(np.linalg.cholesky(covariance))


def centre_and_whitener(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and the whitening matrix of the regularized covariance."""
    centre, covariance = centre_and_covariance(moments)
    return centre, compute_whitening_matrix(covariance)


def _support_size(n_points: int, dimensions: int) -> int:
    return min(n_points, (n_points + dimensions + 1) // 2)


def _reweighting_cutoff(median: float, dimensions: int) -> float:
    """Return the cutoff scaled up by the observed-to-expected median ratio, as the support underestimates variance."""
    return max(1.0, median / chi_square_cutoff(dimensions, 0.5)) * chi_square_cutoff(
        dimensions, _REWEIGHTING_TAIL
    )


def _squared_distances(points: np.ndarray, subset: np.ndarray) -> np.ndarray:
    centre, whitener = centre_and_whitener(compute_moments(points[subset]))
    whitened = (points - centre) @ whitener.T
    return np.einsum("ij,ij->i", whitened, whitened)


def log_determinant(points: np.ndarray) -> float:
    """Return the log-determinant of the points' regularized covariance."""
    return -2 * float(
        np.log(np.diag(centre_and_whitener(compute_moments(points))[1])).sum()
    )


def _run_concentration_steps(
    points: np.ndarray, subset: np.ndarray, support_size: int, remaining_steps: float
) -> tuple[float, np.ndarray]:
    """Replace the subset with its ``support_size`` nearest points while the determinant decreases and steps remain."""
    best_log_det = math.inf
    while remaining_steps > 0:
        nearest = np.sort(
            np.argpartition(_squared_distances(points, subset), support_size - 1)[
                :support_size
            ]
        )
        if (log_det := log_determinant(points[nearest])) >= best_log_det:
            break
        best_log_det = log_det
        subset = nearest
        remaining_steps = remaining_steps - 1
    return best_log_det, subset


def find_mcd_support(points: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return the indices of the MCD support: just over half the points, with the lowest covariance determinant found."""
    n_points, dimensions = points.shape
    support_size = _support_size(n_points, dimensions)
    rng = np.random.default_rng(seed)
    initial_subsets = [
        np.argsort(
            np.abs(points - np.median(points, axis=0)).sum(axis=1), kind="stable"
        )[:support_size]
    ]
    initial_subsets += [
        rng.choice(n_points, min(n_points, dimensions + 1), replace=False)
        for _ in range(_RANDOM_STARTS)
    ]
    trial_fits = sorted(
        (
            _run_concentration_steps(points, initial, support_size, _TRIAL_STEPS)
            for initial in initial_subsets
        ),
        key=lambda fit: fit[0],
    )
    converged_fits = [
        _run_concentration_steps(points, subset, support_size, math.inf)
        for _, subset in trial_fits[:_NUM_BEST_CANDIDATES]
    ]
    return min(converged_fits, key=lambda fit: fit[0])[1]


def robust_moments(points: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return the moments of the reweighted MCD estimate, computed from all inliers of the raw estimate."""
    points = points[np.lexsort(points.T)]
    distances = _squared_distances(points, find_mcd_support(points, seed))
    return compute_moments(
        points[distances <= _reweighting_cutoff(np.median(distances), points.shape[1])]
    )


def concentrate_shell_moments(bin_moments: np.ndarray) -> np.ndarray:
    """Run a concentration step on moments aggregated into narrow distance bins (shells), in ascending order.

    The bin at the support boundary gets a fractional weight.
    """
    counts = bin_moments[:, 0, 0]
    remaining_support = _support_size(counts.sum(), bin_moments.shape[1] - 1) - (
        counts.cumsum() - counts
    )
    return np.tensordot((remaining_support / counts).clip(0, 1), bin_moments, 1)


def reweight_shell_moments(
    bin_moments: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Run the reweighting step on sorted distance bins, given their mean squared ``distances`` from the MCD support."""
    cumulative_counts = bin_moments[:, 0, 0].cumsum()
    median = distances[np.searchsorted(cumulative_counts, cumulative_counts[-1] / 2)]
    return bin_moments[
        distances <= _reweighting_cutoff(median, bin_moments.shape[1] - 1)
    ].sum(axis=0)
