"""Standardisation with mean and population standard deviation fitted on training rows."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class StandardScaler:
    """Frozen means and population deviations; a zero deviation gives null."""

    columns: list[str]
    means: dict[str, float | None]
    stds: dict[str, float | None]

    def transform(self, df: DataFrame, constant: float | None = None) -> DataFrame:
        """Scale the columns; those without deviation become ``constant``."""
        out = []
        for c in df.columns:
            if c in self.columns:
                m, s = self.means[c], self.stds[c]
                expr = F.try_divide(F.col(c).cast("double") - F.lit(m), F.lit(s)) if s else F.lit(constant)
                out.append(expr.cast("double").alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "StandardScaler":
        return cls(**json.loads(text))


def fit_standard_scaler(train: DataFrame, columns: list[str]) -> StandardScaler:
    """One aggregate pass over the training rows only."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(columns)],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}")
                      for i, c in enumerate(columns)]).first()
    return StandardScaler(columns, {c: row[f"m_{i}"] for i, c in enumerate(columns)},
                          {c: row[f"s_{i}"] for i, c in enumerate(columns)})
