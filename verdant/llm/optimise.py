"""Minimise a smooth function of a few thousand numbers with limited-memory BFGS."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def minimise(
    cost: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int = 150, tolerance: float = 1e-6
) -> np.ndarray:
    """``cost`` returns value and gradient. Stops after ``steps`` or once the value falls by less than ``tolerance``."""
    at, (value, slope) = start, cost(start)
    pairs: deque = deque(maxlen=8)
    for _ in range(steps):
        way, used = slope.copy(), []
        for move, change in reversed(pairs):
            part = move @ way / (move @ change)
            way -= part * change
            used.append(part)
        if pairs:
            move, change = pairs[-1]
            way *= move @ change / (change @ change)
        for (move, change), part in zip(pairs, reversed(used)):
            way += move * (part - change @ way / (move @ change))
        size = 1.0 if pairs else min(1.0, 1.0 / max(np.linalg.norm(slope), 1e-12))
        while size > 1e-10:
            new = at - size * way
            new_value, new_slope = cost(new)
            if new_value <= value - 1e-4 * size * (way @ slope):
                break
            size /= 2
        else:
            break
        if (new - at) @ (new_slope - slope) > 1e-12:
            pairs.append((new - at, new_slope - slope))
        gain, at, value, slope = value - new_value, new, new_value, new_slope
        if gain < tolerance * max(1.0, abs(value)):
            break
    return at
