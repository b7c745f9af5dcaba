"""Scorecards: additive rule-based risk scores.

A scorecard is a row of the ``scorecards`` table. Its score is the sum of
five terms, added in this order, higher meaning riskier:

    w_leverage * coalesce(debt_to_income_ratio, leverage_if_null)
  + w_tenure   * tenure points
  + w_ext2     * (1 - ext_source_2)
  + w_ext3     * (1 - ext_source_3)
  + w_anomaly  * is_employment_anomaly
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import col, tenure_points

SCORECARD_FIELDS = (
    "scorecard", "status", "w_leverage", "leverage_if_null", "w_tenure",
    "tenure_null_points", "tenure_lt1_points", "tenure_lt3_points",
    "w_ext2", "w_ext3", "w_anomaly", "band_p_low", "band_p_high",
)
SCORECARD_SCHEMA = ", ".join(f"{f} {'string' if f in ('scorecard', 'status') else 'int' if f.endswith('_points') else 'double'}"
                             for f in SCORECARD_FIELDS)


def _number(value: float | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


@dataclass(frozen=True)
class Scorecard:
    """One scorecard. Its numbers may also be columns, to score every
    row with the scorecard that was joined to it."""
    scorecard: str
    status: str
    w_leverage: float
    leverage_if_null: float
    w_tenure: float
    tenure_null_points: int
    tenure_lt1_points: int
    tenure_lt3_points: int
    w_ext2: float
    w_ext3: float
    w_anomaly: float
    band_p_low: float = 0.33
    band_p_high: float = 0.67

    def terms(self, dti="debt_to_income_ratio", years="employment_years",
              ext2="ext_source_2", ext3="ext_source_3", flag="is_employment_anomaly") -> list[tuple[str, Column]]:
        """The five unweighted terms, in the order they are added."""
        lev = F.coalesce(col(dti), _number(self.leverage_if_null))
        ten = tenure_points(years, self.tenure_null_points, self.tenure_lt1_points, self.tenure_lt3_points)
        return [("leverage", lev), ("tenure", ten), ("ext2_shortfall", F.lit(1.0) - col(ext2)),
                ("ext3_shortfall", F.lit(1.0) - col(ext3)), ("anomaly", col(flag))]

    def weights(self) -> list[float]:
        """The weights of :meth:`terms`, in the same order."""
        return [float(self.w_leverage), float(self.w_tenure), float(self.w_ext2), float(self.w_ext3),
                float(self.w_anomaly)]

    def score(self, **columns) -> Column:
        """The risk score as one arithmetic expression."""
        total = None
        weights = (self.w_leverage, self.w_tenure, self.w_ext2, self.w_ext3, self.w_anomaly)
        for (_, term), w in zip(self.terms(**columns), weights):
            part = term * _number(w)
            total = part if total is None else total + part
        return total

    def as_dict(self) -> dict:
        return asdict(self)


# The two scorecards of the original analysis: the first attempt, rejected by
# its back-test, and the reweighted active one (leverage 5 -> 1, bureau
# scores 20 -> 40).
V1 = Scorecard("v1", "retired", 5.0, 3.0, 1.0, 15, 10, 5, 20.0, 20.0, 10.0)
V2 = Scorecard("v2", "active", 1.0, 3.0, 1.0, 15, 10, 5, 40.0, 40.0, 10.0)


def load_scorecards(scorecards: DataFrame) -> list[Scorecard]:
    """Read the scorecard table. It is a small fixed table of rule versions,
    so it is collected to build literal expressions."""
    rows = scorecards.select(*SCORECARD_FIELDS).orderBy("scorecard").collect()
    out = []
    for r in rows:
        d = r.asDict()
        out.append(Scorecard(**{k: d[k] for k in SCORECARD_FIELDS}))
    return out


def scorecard_by_name(scorecards: DataFrame, name: str) -> Scorecard:
    found = [s for s in load_scorecards(scorecards.where(F.col("scorecard") == name)) if s.scorecard == name]
    if not found:
        raise KeyError(f"no scorecard named {name!r}")
    return found[0]
