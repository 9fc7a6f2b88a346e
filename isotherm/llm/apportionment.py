"""Weighted apportionment with per-party caps, for fractional shares and integer seats."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate `total` in proportion to `weights`, redistributing any excess until no share exceeds its cap."""
    shares = [0.0] * len(weights)
    cap_ratios = [
        (Fraction(cap) / Fraction(weight), i)
        for i, (weight, cap) in enumerate(zip(weights, caps))
        if weight
    ]
    remaining_total = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    for cap_per_weight, i in sorted(cap_ratios):
        share = Fraction(weights[i]) * min(
            cap_per_weight, remaining_total / remaining_weight
        )
        shares[i] = float(share)
        remaining_total = remaining_total - share
        remaining_weight = remaining_weight - Fraction(weights[i])
    return shares


def sainte_lague(votes: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Allocate each seat to the party with the highest quotient `votes / (2 * seats held + 1)` that is under its cap.

    Ties go to the lowest index. The last seat's quotient is found by bisection instead of allocating seat by seat.
    The method is house-monotone: increasing `seats` never reduces a party's allocation.
    """
    caps = np.where(votes > 0, caps, 0)
    if seats >= caps.sum():
        return caps

    def count_seats(scale: float) -> np.ndarray:
        """Count each party's seats with a quotient of at least `1 / (2 * scale)`, up to its cap."""
        return np.minimum(np.floor(votes * scale + 0.5), caps).astype(np.int64)

    low = 0.0
    high = float((caps[votes > 0] / votes[votes > 0]).max())
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if count_seats(mid).sum() <= seats else (low, mid)
    base_seats = count_seats(low)
    tied_seats = count_seats(high) - base_seats
    return base_seats + np.clip(
        seats - base_seats.sum() - (np.cumsum(tied_seats) - tied_seats), 0, tied_seats
    )
