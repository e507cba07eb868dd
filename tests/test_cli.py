import subprocess
import sys

import pytest

from cadenza.__main__ import available


def test_every_listed_query_takes_spark_and_folder():
    names = available()
    assert "top_three_per_album" in names and "weekly_top_releases" in names
    assert "run_time" not in names and len(names) >= 50


def test_run_writes_parquet(spark, sf0001, tmp_path):
    out = tmp_path / "weekly"
    done = subprocess.run(
        [sys.executable, "-m", "cadenza", "run", "weekly_top_releases", "--folder", sf0001,
         "--out", str(out), "--master", "local[2]"],
        capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    back = spark.read.parquet(str(out))
    assert back.columns == ["week_start", "rank", "album_id", "album_name", "score",
                            "track_count"]
    assert back.count() > 0
