"""A row-level random train/test split, for jobs that need the individual incidents after training."""

from pyspark.sql import DataFrame

from beatbook.functions.draws import SEED
from beatbook.learning.model import ArrestModel
from beatbook.learning.prepare import (
    FEATURE_COLUMNS,
    filter_complete_rows,
    aggregate_feature_cells,
    in_split,
)
from beatbook.learning.training import TrainingSet
from beatbook.operators.sampling import random_split
from beatbook.workspace import checkpoint_dataframe, staged


class Holdout:
    """An 80/20 split of the complete incidents, materialised so that row assignments are stable across passes."""

    def __init__(self, incidents: DataFrame, seed: int = SEED) -> None:
        projected_df = filter_complete_rows(incidents).select(
            "incident_id", *FEATURE_COLUMNS, "label"
        )
        self.rows = staged(random_split(projected_df, seed=seed))
        self.test_rows = self.rows.filter(in_split("test"))
        self._cells = checkpoint_dataframe(
            aggregate_feature_cells(self.rows, "split_name")
        )
        self.training_set = TrainingSet(self._cells.filter(in_split("train")))

    def scored_by(self, model: ArrestModel) -> DataFrame:
        """Score both the training and test rows with ``model``."""
        return model.score_table(self.rows, self._cells)
