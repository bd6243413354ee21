"""Model inputs: hold-out split, fill values and labels learned on training rows,
one-hot indicators and the assembled input vector.

The fitted preprocessing is model-sized (a few fill values and the training
labels), so it is collected once after two aggregate jobs over the training
rows and then applied as plain column expressions (or, for persistence, as a
``SQLTransformer`` statement). Test rows never reach those aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakhwise.config import CATEGORICAL_INPUTS, NUMERIC_INPUTS, ROW_ID, TARGET
from lakhwise.functions.split import is_test
from lakhwise.operators.clean import fill_mode, modes_long
from lakhwise.operators.profile import long_values
from lakhwise.operators.quantiles import for_every_name, grouped_quantiles


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of a regression table."""
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_INPUTS))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL_INPUTS))
    target: str = TARGET
    id_col: str = ROW_ID

    def __post_init__(self):
        if self.target in self.numeric or self.target in self.categorical:
            raise ValueError(f"the target {self.target!r} cannot also be a model input")

    @property
    def inputs(self) -> list[str]:
        return [*self.numeric, *self.categorical]


def with_split(df: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """Adds ``is_test`` from the repeatable hash split."""
    return df.withColumn("is_test", is_test(id_col))


def training_rows(df: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    return df.filter(~is_test(id_col))


def project_inputs(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """id, the inputs and the target, values unchanged."""
    return df.select(spec.id_col, *spec.inputs, spec.target)


def numeric_fills(train: DataFrame, cols: list[str]) -> DataFrame:
    """(name, n, fill): exact median of each input's non-null training values."""
    lv = long_values(train, cols)
    q = grouped_quantiles(lv, ["name"], "value", [0.5]).select("name", F.col("q")[0].alias("fill"))
    counts = lv.groupBy("name").agg(F.count("value").cast("long").alias("n"))
    return for_every_name(counts.join(q, "name", "left"), cols, "n")


def categorical_fills(train: DataFrame, cols: list[str]) -> DataFrame:
    """(name, fill, count): most frequent training label; smallest wins a tie."""
    return modes_long(train, cols)


def training_labels(train: DataFrame, cols: list[str]) -> DataFrame:
    """(name, label): distinct non-null training labels per input."""
    lv = long_values(train, cols, "string").filter(F.col("value").isNotNull())
    return lv.select("name", F.col("value").alias("label")).distinct()


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class Preprocessing:
    """Fill values and label lists learned from training rows."""
    spec: FeatureSpec
    numeric_fill: dict[str, float | None]
    categorical_fill: dict[str, str | None]
    labels: dict[str, list[str]]

    @classmethod
    def fit(cls, train: DataFrame, spec: FeatureSpec) -> "Preprocessing":
        nf, cf = {}, {}
        labels: dict[str, list[str]] = {c: [] for c in spec.categorical}
        if spec.numeric:
            nf = {r["name"]: r["fill"] for r in numeric_fills(train, spec.numeric).collect()}
        if not spec.categorical:
            return cls(spec, {c: nf.get(c) for c in spec.numeric}, {}, labels)
        # One job: training rows per (input, label); as many rows as the model has inputs.
        lv = long_values(train, spec.categorical, "string").filter(F.col("value").isNotNull())
        counts = lv.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
        for r in counts.collect():
            labels[r["name"]].append(r["value"])
            best = cf.get(r["name"])
            # Most frequent label; the smallest (code-point order) wins a tie.
            if best is None or (-r["n"], r["value"]) < (-best[1], best[0]):
                cf[r["name"]] = (r["value"], r["n"])
        cf = {c: v[0] for c, v in cf.items()}
        for c in labels:
            labels[c].sort()
        return cls(spec, {c: nf.get(c) for c in spec.numeric},
                   {c: cf.get(c) for c in spec.categorical}, labels)

    # Encoded names, e.g. num__Present_Price, cat__Fuel_Type_Diesel.
    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.spec.numeric]
        for c in self.spec.categorical:
            names += [f"cat__{c}_{lab}" for lab in self.labels[c]]
        return names

    def filled(self, c: str) -> Column:
        if c in self.numeric_fill:
            v = self.numeric_fill[c]
            x = F.col(c).cast("double")
            return x if v is None else F.coalesce(x, F.lit(float(v)))
        v = self.categorical_fill[c]
        return F.col(c) if v is None else F.coalesce(F.col(c), F.lit(v))

    def feature_columns(self) -> list[Column]:
        """One double column per encoded input, in ``feature_names`` order."""
        cols = [self.filled(c) for c in self.spec.numeric]
        for c in self.spec.categorical:
            f = self.filled(c)
            cols += [F.coalesce((f == F.lit(lab)).cast("double"), F.lit(0.0)) for lab in self.labels[c]]
        return cols

    def feature_array(self) -> Column:
        return F.array(*self.feature_columns())

    def sql_statement(self, prefix: str = "__f") -> str:
        """SELECT adding the encoded inputs as ``<prefix><i>`` columns (persistable)."""
        parts = []
        i = 0
        for c in self.spec.numeric:
            v = self.numeric_fill[c]
            e = f"CAST({_sql_name(c)} AS DOUBLE)"
            parts.append((f"coalesce({e}, CAST({float(v)!r} AS DOUBLE))" if v is not None else e)
                         + f" AS {prefix}{i}")
            i += 1
        for c in self.spec.categorical:
            v = self.categorical_fill[c]
            e = _sql_name(c) if v is None else f"coalesce({_sql_name(c)}, {_sql_str(v)})"
            for lab in self.labels[c]:
                parts.append(f"coalesce(CAST({e} = {_sql_str(lab)} AS DOUBLE), 0D) AS {prefix}{i}")
                i += 1
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def transformer(self, prefix: str = "__f") -> SQLTransformer:
        return SQLTransformer(statement=self.sql_statement(prefix))

    def input_names(self, prefix: str = "__f") -> list[str]:
        return [f"{prefix}{i}" for i in range(len(self.feature_names()))]


def one_hot_long(df: DataFrame, train: DataFrame, cols: list[str], id_col: str = ROW_ID) -> DataFrame:
    """(id, name, label, value): one 0/1 row per row, input and training label.

    Labels and modes stay on the cluster. Nulls take the training mode first; unseen labels
    give zeros everywhere.
    """
    filled = fill_mode(df.select(id_col, *cols), cols, fitted_on=train)
    lv = filled.unpivot([id_col], cols, "name", "__v")
    return (lv.join(training_labels(train, cols), "name")
            .select(id_col, "name", "label",
                    F.coalesce((F.col("__v") == F.col("label")).cast("int"), F.lit(0)).alias("value")))
