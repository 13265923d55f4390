"""Tests that a single tree is independent of row order, so its input is neither sorted nor checkpointed."""

from netsift.models import subtrees, training_set
from netsift.models.training_set import TrainingSet
from netsift.models.trees import TreeSettings
from netsift.operators.labelling import filter_usable_rows
from netsift.queries import training as queries
from netsift.sources.tables import Tables
from tests.made_up import make_df, generate_traffic


def test_tree_queries_do_not_sort_or_checkpoint_input(spark, odd_dir, monkeypatch):
    tables = Tables(spark, odd_dir)
    expected_rules = sorted(
        TreeSettings().rules(TrainingSet.of(tables.usable_train)).collect()
    )
    monkeypatch.setattr(training_set, "in_fitting_order", None)
    monkeypatch.setattr(training_set, "materialize", None)
    assert (
        sorted(queries.decision_tree_rules(spark, odd_dir).collect()) == expected_rules
    )
    assert (
        queries.decision_tree_predictions(spark, odd_dir).count()
        == tables.usable_test.count()
    )


def test_distributed_split_search_is_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(subtrees, "ROWS_PER_TASK", 200)
    usable_df = filter_usable_rows(make_df(spark, generate_traffic(600, seed=10)))
    settings = TreeSettings(max_depth=4)
    expected_rules = sorted(settings.rules(TrainingSet.of(usable_df)).collect())
    assert (
        sorted(
            settings.rules(TrainingSet.unordered(usable_df.repartition(3))).collect()
        )
        == expected_rules
    )
