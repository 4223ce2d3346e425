import runpy
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from beatbook.llm import pseudonyms
from beatbook.llm.feistel import FeistelCipher


def test_cli_help_lists_jobs(monkeypatch, capsys):
    monkeypatch.setattr(sys, "argv", ["beatbook.llm", "--help"])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("beatbook.llm", run_name="__main__")
    assert "similar_documents" in capsys.readouterr().out


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (pseudonyms.rewrite_text, FeistelCipher(b"a key for tests"))
    )
    script = """import pickle, sys
sys.modules["beatbook"] = None
rewrite, cipher = pickle.load(sys.stdin.buffer)
assert rewrite("1984-02-29", cipher)[1] == {"date": 1}"""
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )
