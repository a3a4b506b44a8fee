"""Non-negative least squares for matrices whose columns are sums of a few unit vectors."""

import numpy as np

# A column is linearly dependent if its squared distance from the active set's span is below this.
LINEAR_DEPENDENCE_TOLERANCE = 1e-7
STEPS_PER_ROW = 6


def solve_nnls(columns: np.ndarray, target: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the x >= 0 that minimizes |Ax - target|, using the Lawson-Hanson active-set method.

    Column j of A has a 1 for each row index in `columns[j]`. Index 0 is padding, and `target[0]`
    is ignored. The solver converges when no column's gradient exceeds `tolerance`. The solution
    has at most as many positive values as A has rows, so rounding it introduces little error.
    """
    active_set = _ActiveSet(columns, len(target))
    coeffs = np.zeros(0)
    row_indices = np.ascontiguousarray(columns.T)
    for _ in range(STEPS_PER_ROW * len(target)):
        residual = target - active_set.combine(active_set.members, coeffs)
        residual[0] = 0
        gradient = sum(residual.take(indices) for indices in row_indices)
        active_gradient = gradient[active_set.members]
        gradient[active_set.members] = 0
        entering = gradient.argmax()
        if gradient[entering] <= tolerance or not active_set.add(entering):
            break
        coeffs = np.append(coeffs, 0)
        # Solving for the step from the current coefficients also corrects earlier rounding errors.
        candidate = coeffs + active_set.inverse @ np.append(
            active_gradient, gradient[entering]
        )
        while len(negative := np.flatnonzero(candidate < 0)):
            step_sizes = coeffs[negative] / (coeffs[negative] - candidate[negative])
            leaving = negative[step_sizes.argmin()]
            coeffs += step_sizes.min() * (candidate - coeffs)
            candidate -= active_set.inverse[leaving] * (
                candidate[leaving] / active_set.inverse[leaving, leaving]
            )
            remaining = active_set.remove(leaving)
            coeffs = np.maximum(coeffs[remaining], 0)
            candidate = candidate[remaining]
        coeffs = candidate
    solution = np.zeros(len(columns))
    solution[active_set.members] = coeffs
    return solution


class _ActiveSet:
    """The active columns and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, columns: np.ndarray, rows: int) -> None:
        self._columns, self._rows = columns, rows
        self._storage = np.zeros((rows, rows))
        self.members = np.zeros(0, np.intp)

    @property
    def inverse(self) -> np.ndarray:
        return self._storage[: len(self.members), : len(self.members)]

    def combine(self, column_indices: np.ndarray, coeffs: np.ndarray) -> np.ndarray:
        weights = np.repeat(coeffs, self._columns.shape[1])
        total = np.bincount(self._columns[column_indices].ravel(), weights, self._rows)
        total[0] = 0
        return total

    def add(self, column_index: int) -> bool:
        column = self.combine(np.array([column_index]), np.ones(1))
        dot_products = column[self._columns[self.members]].sum(axis=1)
        nonzero = np.flatnonzero(dot_products)
        projection = dot_products[nonzero] @ self.inverse[nonzero]
        squared_distance = column @ column - dot_products @ projection
        if (
            squared_distance < LINEAR_DEPENDENCE_TOLERANCE
            or len(self.members) == self._rows - 1
        ):
            return False
        self.members = np.append(self.members, column_index)
        inverse = self.inverse
        direction = np.append(projection, -1)
        inverse[-1] = inverse[:, -1] = 0
        self._update(direction, 1 / squared_distance)
        return True

    def remove(self, index: int) -> np.ndarray:
        """Replace the member at `index` with the last; return the old indices of those left."""
        inverse = self.inverse
        self._update(inverse[index].copy(), -1 / inverse[index, index])
        inverse[index] = inverse[-1]
        inverse[:, index] = inverse[:, -1]
        old_indices = np.arange(len(self.members))
        old_indices[index] = old_indices[-1]
        self.members = self.members[old_indices[:-1]]
        return old_indices[:-1]

    def _update(self, direction: np.ndarray, factor: float) -> None:
        inverse = self.inverse
        rows = np.flatnonzero(direction)
        if 3 * len(rows) < len(direction):
            inverse[rows] += np.outer(factor * direction[rows], direction)
        else:
            inverse += np.outer(factor * direction, direction)
