"""End-to-end tests of the batch jobs and their output folders, using small models."""

import json
from pathlib import Path

import pytest

from netsift.cli import main
from netsift.models.selection import predict
from netsift.models.trees import ForestSettings
from netsift.schema import FEATURES
from netsift.sources.outputs import OutputFolder
from netsift.sources.tables import Tables
from tests.made_up import make_csv_line

STUMP = ForestSettings(n_trees=1, max_depth=1)
FOREST = ForestSettings(n_trees=20, max_depth=7)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def test_cli_scores_csv_file(spark, small_dir, tmp_path, capsys):
    (tmp_path / "new.csv").write_text(
        "\n".join(
            [
                ",".join(FEATURES),
                make_csv_line(FEATURES),
                make_csv_line(FEATURES, hot=-1),
            ]
        )
    )
    main(
        [
            "score",
            small_dir,
            str(tmp_path / "new.csv"),
            str(tmp_path / "output"),
            "--csv",
        ]
    )
    version = OutputFolder(spark, str(tmp_path / "output")).current()
    assert [
        version.read(name).first().record_id for name in ("predictions", "quarantine")
    ] == [0, 1]
    assert "predicted_class" in capsys.readouterr().out
