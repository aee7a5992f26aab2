import pytest
from pickwise.queries.training import cross_validate_predictor
from pickwise.sources.datasets import read_examples
from tests.helpers import collect_tuples

FAST_TRAINING_PARAMS = {
    "embedding_size": 8,
    "graph_layers": [8],
    "dense_layers": [4],
    "max_epochs": 2,
    "learning_rate": 0.01,
}
TEAMS = [
    ("1,2,3,4,5", " 6, 7,8,9,+10"),
    ("0,0,0,0,0", "3,3,3,3,138"),
    ("1,2,3,4", "5,6,7,8,9,10"),
    ("1,2,3,4,139", "6,7,8,9,10"),
    (None, "6,7,8,9,10"),
]


@pytest.fixture(scope="module")
def examples(spark, tiny_dir):
    return spark.createDataFrame(
        read_examples(spark, f"{tiny_dir}/dataset_lines.parquet").toArrow()
    )


def test_cross_validation_returns_no_rows_for_empty_input(spark, empty_dir):
    assert collect_tuples(cross_validate_predictor(spark, empty_dir, folds=2)) == []
