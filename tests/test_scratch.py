from types import SimpleNamespace

import pytest

from epiframe.sources.scratch import shared_folder


def session(master, context_conf, conf):
    """As much of a session as tells where it may write."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, getConf=lambda: SimpleNamespace(contains=context_conf.__contains__))
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)))


def test_a_cluster_needs_a_shared_folder():
    default = {"spark.sql.warehouse.dir": "spark-warehouse"}
    with pytest.raises(RuntimeError, match="share"):
        shared_folder(session("spark://host:7077", {}, default))
    assert shared_folder(session("local[2]", {}, default)) == "spark-warehouse/_scratch"
    chosen = {"spark.sql.warehouse.dir": "hdfs:///wh/"}
    assert shared_folder(session("yarn", chosen, chosen)) == "hdfs:///wh/_scratch"
    assert shared_folder(session("yarn", {}, {**default, "spark.checkpoint.dir": "hdfs:///c/"})) == "hdfs:///c"
