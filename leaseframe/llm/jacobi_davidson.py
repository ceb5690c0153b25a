"""A matrix-free Jacobi-Davidson solver for the top eigenpairs of a symmetric matrix (Sleijpen and van der Vorst, 1996).

Each matrix product is a table scan and costs about the same for one vector as for many, so the solver works on blocks:
every requested pair that has not converged is corrected in each iteration, with all correction equations solved together.
"""

from collections.abc import Callable

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

_MIN_BLOCK_SIZE = 8
_BLOCKS_AFTER_RESTART = 3
_MAX_ITERATIONS = 200


def residual_tolerance(size: int) -> float:
    """Return the residual expected from float64 rounding at this matrix size, relative to the largest eigenvalue."""
    return 16 * np.sqrt(size) * np.finfo(float).eps


def compute_top_eigenpairs(
    matmul: LinearOperator, size: int, wanted: int, inner_steps: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `wanted` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each iteration extracts Ritz pairs from the search subspace (Rayleigh-Ritz), locks the leading pairs whose residuals
    are within `residual_tolerance`, and expands the subspace with corrections from at most `inner_steps` MINRES steps.
    """
    block_size = max(wanted, _MIN_BLOCK_SIZE)
    eigenvalues = np.zeros(0)
    locked_vectors = np.zeros((size, 0))
    basis = images = locked_vectors
    new_vectors = np.random.default_rng(0).normal(size=(size, block_size))
    for iteration in range(1, _MAX_ITERATIONS + 1):
        full_basis = np.hstack([locked_vectors, basis])
        new_vectors = np.linalg.qr(np.hstack([full_basis, new_vectors])).Q[
            :, full_basis.shape[1] :
        ]
        ritz_values, basis, images = _rayleigh_ritz(
            np.hstack([basis, new_vectors]), np.hstack([images, matmul(new_vectors)])
        )
        residuals = _project_out(locked_vectors, images - basis * ritz_values)
        residual_norms = np.linalg.norm(residuals, axis=0)

        # Once the subspace spans the full space, the Ritz vectors are exact and any residual is rounding error.
        converged = (
            residual_norms
            <= residual_tolerance(size) * np.abs([*eigenvalues, *ritz_values]).max()
        ) | (len(eigenvalues) + len(ritz_values) == size)
        num_to_lock = min(int(np.cumprod(converged).sum()), wanted - len(eigenvalues))
        eigenvalues = np.append(eigenvalues, ritz_values[:num_to_lock])
        locked_vectors = np.hstack([locked_vectors, basis[:, :num_to_lock]])
        if len(eigenvalues) == wanted:
            order = np.argsort(-eigenvalues, kind="stable")
            return eigenvalues[order], locked_vectors[:, order]

        active = slice(num_to_lock, num_to_lock + block_size)
        retained = slice(num_to_lock, num_to_lock + _BLOCKS_AFTER_RESTART * block_size)
        deflation_basis = np.hstack([locked_vectors, basis[:, active]])
        # An eigenvalue lies within one residual norm of its Ritz value. Shifting to the upper bound favors large ones.
        correction_operator = _build_correction_operator(
            matmul, deflation_basis, (ritz_values + residual_norms)[active]
        )
        new_vectors = minres(
            correction_operator,
            -_project_out(deflation_basis, residuals[:, active]),
            0.5**iteration,
            inner_steps,
        )
        basis = basis[:, retained]
        images = images[:, retained]
    raise ArithmeticError(
        f"only {len(eigenvalues)} of {wanted} eigenvectors converged in {_MAX_ITERATIONS} rounds"
    )


def minres(
    matmul: LinearOperator, rhs: np.ndarray, tolerance: float, steps: int
) -> np.ndarray:
    """Solve one symmetric, possibly indefinite system per column of `rhs` (Paige and Saunders, 1975).

    Stops after `steps` matrix products, or once every relative residual is at most `tolerance`.
    """
    rhs_norm = residual = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, rhs_norm)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    beta = 0.0
    cosine = 1.0
    sine = 0.0
    prev_cosine = 1.0
    prev_sine = 0.0
    for _ in range(steps):
        image = matmul(lanczos) - beta * prev_lanczos
        alpha = (lanczos * image).sum(axis=0)
        image -= alpha * lanczos
        next_beta = np.linalg.norm(image, axis=0)

        # Apply the last two Givens rotations to the new tridiagonal column, then a third to zero its subdiagonal.
        superdiagonal = cosine * prev_cosine * beta + sine * alpha
        rotated_diagonal = cosine * alpha - sine * prev_cosine * beta
        pivot = np.hypot(rotated_diagonal, next_beta)
        next_direction = _safe_divide(
            lanczos - superdiagonal * direction - prev_sine * beta * prev_direction,
            pivot,
        )
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(rotated_diagonal, pivot)
        sine = _safe_divide(next_beta, pivot)

        solution = solution + cosine * residual * next_direction
        residual = -sine * residual
        if (np.abs(residual) <= tolerance * rhs_norm).all():
            break
        prev_direction = direction
        direction = next_direction
        beta = next_beta
        prev_lanczos = lanczos
        lanczos = _safe_divide(image, next_beta)
    return solution


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a subspace's Ritz values in descending order, the Ritz vectors, and their images under the matrix."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _build_correction_operator(
    matmul: LinearOperator, deflation_basis: np.ndarray, shifts: np.ndarray
) -> LinearOperator:
    """Build the operator (I - QQ')(A - shift)(I - QQ'), with one shift per column and `deflation_basis` as Q."""

    def apply(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(deflation_basis, vectors)
        return _project_out(deflation_basis, matmul(vectors) - shifts * vectors)

    return apply


def _project_out(orthonormal_basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - orthonormal_basis @ (orthonormal_basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the divisor is 0, as it is for a system that is already solved."""
    return values / np.where(divisors > 0, divisors, np.inf)
