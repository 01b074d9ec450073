"""Walk-forward folds over whole calendar months."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
VALID = "valid"
HOLDOUT = "holdout"
SCORE = "score"


def add_months(month: date, n: int) -> date:
    """Return the first day of the month `n` months after the given date."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + n, 12)
    return date(year, month_index + 1, 1)


@dataclass(frozen=True)
class Fold:
    """Contiguous training, validation and test periods."""

    number: int
    train_start: date
    valid_start: date
    test_start: date
    test_end: date

    def period(self, split: str) -> tuple[date, date]:
        """Return the start (inclusive) and end (exclusive) dates of a split.

        The test period has two splits: `holdout` rows are labelled, `score` rows are not yet.
        """
        return {
            TRAIN: (self.train_start, self.valid_start),
            VALID: (self.valid_start, self.test_start),
            HOLDOUT: (self.test_start, self.test_end),
            SCORE: (self.test_start, self.test_end),
        }[split]

    def cutoff(self, split: str) -> date:
        """Return the exclusive cutoff date for the history used in a split's features.

        Evaluation uses the same history as training. Production forecasts also use the validation
        period.
        """
        return self.test_start if split == SCORE else self.valid_start


@dataclass(frozen=True)
class FoldPlan:
    """A sequence of folds with contiguous, non-overlapping test periods.

    Training uses a rolling window, or with `expanding`, always starts where the first fold does.
    """

    first_test_month: date
    n_folds: int = 12
    train_months: int = 11
    valid_months: int = 1
    test_months: int = 1
    expanding: bool = False

    def __post_init__(self):
        if self.first_test_month.day != 1:
            raise ValueError("first_test_month must be the first day of a month")
        if (
            min(self.n_folds, self.train_months, self.valid_months, self.test_months)
            < 1
        ):
            raise ValueError(
                "a plan needs at least one fold and one month in each period"
            )

    @property
    def test_period(self) -> tuple[date, date]:
        """The start (inclusive) and end (exclusive) dates spanning all test periods."""
        start = self.first_test_month
        return start, add_months(start, self.n_folds * self.test_months)

    def folds(self) -> list[Fold]:
        return [self._fold(number) for number in range(self.n_folds)]

    def _fold(self, number: int) -> Fold:
        test_offset = number * self.test_months
        valid_offset = test_offset - self.valid_months
        train_offset = (
            (0 if self.expanding else test_offset)
            - self.valid_months
            - self.train_months
        )
        offsets = (
            train_offset,
            valid_offset,
            test_offset,
            test_offset + self.test_months,
        )
        return Fold(
            number, *(add_months(self.first_test_month, offset) for offset in offsets)
        )


def get_fold_cutoffs(
    folds: Sequence[Fold], splits: Sequence[str] = (HOLDOUT, SCORE)
) -> list[date]:
    """Return the sorted, distinct cutoffs of `splits`. Adjacent folds share most of them."""
    return sorted({fold.cutoff(split) for fold in folds for split in splits})


def get_fold_date_range(folds: Sequence[Fold]) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) dates spanning all folds."""
    return min(fold.train_start for fold in folds), max(fold.test_end for fold in folds)


def assign_folds(
    frame: DataFrame,
    folds: Sequence[Fold],
    splits: Sequence[str],
    month: str = "month_start",
) -> DataFrame:
    """Explode each row into one per `fold` and `split` covering its month; drop unmatched rows.

    The month lookup is a map literal in the query plan, which avoids a join or shuffle.
    """
    splits_by_month = defaultdict(list)
    for fold in folds:
        for split in splits:
            current, end = fold.period(split)
            while current < end:
                splits_by_month[current].append(
                    f"named_struct('fold', {fold.number}, 'split', '{split}')"
                )
                current = add_months(current, 1)
    entries = (
        f"DATE '{start}', array({', '.join(structs)})"
        for start, structs in splits_by_month.items()
    )
    month_lookup = F.expr(f"map({', '.join(entries)})")
    return frame.select("*", F.inline(F.try_element_at(month_lookup, F.col(month))))
