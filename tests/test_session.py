"""Where jobs write their working tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from candlewright.session import shared_dir


def session(master):
    """Just what is asked of a session without a shared folder."""
    nothing = SimpleNamespace(get=lambda name, default=None: default, set=lambda name, value: None)
    context = SimpleNamespace(master=master, getConf=lambda: nothing, getCheckpointDir=lambda: "set")
    return SimpleNamespace(conf=nothing, sparkContext=context)


def test_only_a_local_session_may_do_without_a_shared_folder():
    assert shared_dir(session("local[4]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session("yarn"))
