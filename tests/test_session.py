"""Where intermediate tables may go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from touchline.session import checkpoint_dir


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="spark://head:7077", getConf=lambda: {}, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(sparkContext=context))
