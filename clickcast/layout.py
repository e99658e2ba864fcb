"""Feature schema of an impression log: its numeric and categorical columns."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement


@dataclass(frozen=True)
class Layout:
    """The feature columns of a log, from which feature ids and vector sizes are derived.

    Feature ids start at 0 and cover numeric features, then categorical features, then crosses.
    """

    numbers: tuple[str, ...]
    categories: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.features or len(set(self.features)) != len(self.features):
            raise ValueError(
                f"a layout needs distinct feature names, got {self.features}"
            )

    @classmethod
    def numbered(cls, n_numeric: int, n_categorical: int) -> Layout:
        """Create a layout for a headerless log: numeric i1, i2, ... and categorical c1, c2, ..."""
        return cls(
            numbers=tuple(f"i{k + 1}" for k in range(n_numeric)),
            categories=tuple(f"c{k + 1}" for k in range(n_categorical)),
        )

    @classmethod
    def from_json(cls, data: dict) -> Layout:
        return cls(tuple(data["numbers"]), tuple(data["categories"]))

    @property
    def features(self) -> tuple[str, ...]:
        return self.numbers + self.categories

    @property
    def feature_ids(self) -> dict[str, int]:
        return {name: feature_id for feature_id, name in enumerate(self.features)}

    @property
    def category_ids(self) -> dict[str, int]:
        return {
            name: k for k, name in enumerate(self.categories, start=len(self.numbers))
        }

    @property
    def crosses(self) -> dict[int, tuple[str, str]]:
        """All pairs of categorical columns, including self-pairs, keyed by feature id."""
        pairs = combinations_with_replacement(self.categories, 2)
        return dict(enumerate(pairs, start=len(self.features)))

    @property
    def n_numeric_terms(self) -> int:
        """The number of linear and quadratic terms over the numeric features."""
        n = len(self.numbers)
        return n + n * (n + 1) // 2


CLICK_LOG = Layout.numbered(13, 26)
