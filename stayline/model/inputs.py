"""Model input preparation: feature column definitions and a deterministic train/validation split."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from stayline.functions.scalars import category, percentile_bucket
from stayline.functions.sql import identifier
from stayline.schema import KEY, LABEL_COLUMNS
from stayline.sources.scratch import materialize

SPLIT_SEED = 1234


def side(
    seed: int = SPLIT_SEED, train_percent: int = 80, keys: Sequence[str] = KEY
) -> Column:
    """Assign ``train`` or ``validation`` by hashing the keys, independent of labels and row order.

    With ``keys=["account_id"]``, all periods of an account are assigned to the same split.
    """
    return expr(
        f"IF({percentile_bucket(seed, *keys)} < {train_percent}, 'train', 'validation')"
    )


@dataclass(frozen=True)
class Inputs:
    """A model's feature columns, excluding the key and label columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "Inputs":
        """Infer features from the schema, treating all non-numeric columns as categorical."""
        fields = [
            field for field in df.schema if field.name not in (*KEY, *LABEL_COLUMNS)
        ]
        return cls(
            tuple(
                field.name
                for field in fields
                if isinstance(field.dataType, NumericType)
            ),
            tuple(
                field.name
                for field in fields
                if not isinstance(field.dataType, NumericType)
            ),
        )

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def prepare(self, df: DataFrame) -> DataFrame:
        """Select the key, categoricals as strings, numeric features as doubles, and ``label``."""
        return df.selectExpr(
            *KEY,
            *(
                f"{category(name)} AS {name}"
                for name in map(identifier, self.categorical)
            ),
            *(f"double({name}) AS {name}" for name in map(identifier, self.numeric)),
            "retained AS label",
        )


def _typed_array_sql(items: Sequence[str], element_type: str) -> str:
    elements_sql = ", ".join(f"CAST({item} AS {element_type})" for item in items)
    return f"CAST(array({elements_sql}) AS ARRAY<{element_type}>)"


@dataclass(frozen=True)
class Examples:
    """A dataset with features packed into two array columns, ``numbers`` and ``categories``.

    Training runs many jobs over the same rows, and packing avoids planning each one over hundreds
    of columns. The key and ``retained``, if available, remain separate columns.
    """

    inputs: Inputs
    rows: DataFrame

    @classmethod
    def pack(cls, df: DataFrame, inputs: Inputs | None = None) -> "Examples":
        """Pack a wide table's features into arrays and materialize the result to shared storage."""
        inputs = inputs or Inputs.of(df)
        numeric_sql = _typed_array_sql([*map(identifier, inputs.numeric)], "DOUBLE")
        categorical_sql = _typed_array_sql(
            [*map(identifier, inputs.categorical)], "STRING"
        )
        packed = df.selectExpr(
            *(name for name in (*KEY, "retained") if name in df.columns),
            f"{numeric_sql} AS numbers",
            f"transform({categorical_sql}, value -> {category('value')}) AS categories",
        )
        return cls(inputs, materialize(packed))

    def where(self, condition: Column | str) -> "Examples":
        return replace(self, rows=self.rows.where(condition))

    def split(self, split_col: Column | None = None) -> tuple["Examples", "Examples"]:
        """Split the examples into training and validation sets."""
        split_col = side() if split_col is None else split_col
        return self.where(split_col == "train"), self.where(split_col == "validation")

    def only(self, names: Collection[str]) -> "Examples":
        """Select only the features in ``names``."""

        def select_features(array_col: str, features: Sequence[str]) -> Column:
            if all(name in names for name in features):
                return col(array_col)
            indices = _typed_array_sql(
                [str(i) for i, name in enumerate(features) if name in names], "INT"
            )
            return expr(f"transform({indices}, at -> {array_col}[at])")

        numeric = self.inputs.numeric
        categorical = self.inputs.categorical
        arrays = {"numbers": numeric, "categories": categorical}
        return Examples(
            Inputs(
                *(
                    tuple(name for name in features if name in names)
                    for features in arrays.values()
                )
            ),
            self.rows.withColumns(
                {
                    array_col: select_features(array_col, features)
                    for array_col, features in arrays.items()
                }
            ),
        )
