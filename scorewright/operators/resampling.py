"""Bootstrap intervals of band statistics from counts alone."""

from __future__ import annotations

import numpy as np

SEED = 20240229


def lift_interval(low: tuple[int, int], high: tuple[int, int], resamples: int = 20_000, level: float = 0.95) -> tuple[float, float]:
    """The bootstrap interval of the High band's default rate over the Low
    band's, given (rows, defaults) of each band.

    Drawing every row a Poisson-distributed number of times with mean 1 makes the
    number of draws among n rows Poisson-distributed with mean n. The draws are
    therefore made per band and outcome instead of per row: the distribution is
    the same, and so is the work for any number of rows. Without defaults in Low a
    resample's lift is infinite. The generator has a fixed seed, so equal counts
    give equal intervals.
    """
    draw = np.random.default_rng(SEED).poisson
    (low_bad, low_good), (high_bad, high_good) = (
        (draw(defaults, resamples), draw(rows - defaults, resamples)) for rows, defaults in (low, high))
    high_rate = high_bad / np.maximum(high_bad + high_good, 1)
    lifts = np.full(resamples, np.inf)
    np.divide(high_rate * (low_bad + low_good), low_bad, out=lifts, where=low_bad > 0)
    tail = (1 - level) / 2
    return tuple(float(x) for x in np.quantile(lifts, [tail, 1 - tail], method="inverted_cdf"))
