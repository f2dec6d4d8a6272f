"""The command line lists and runs named queries."""

from __future__ import annotations

from wayfare.__main__ import main


def test_stream_once_cleans_landed_files(spark, tmp_path):
    import shutil

    from tests.conftest import data_dir
    from wayfare import schemas
    from wayfare.operators.cleaning import clean_arrivals
    from wayfare.sources.tables import read_table

    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{data_dir('sf0.001')}/arrivals.parquet", landing / "arrivals.parquet")
    out, ckpt = tmp_path / "fact", tmp_path / "ckpt"
    args = ["stream", "clean", "--landing", str(landing), "--out", str(out), "--checkpoint", str(ckpt), "--once"]
    assert main(args) == 0
    got = spark.read.schema(schemas.FACT).parquet(str(out)).count()
    assert got == clean_arrivals(read_table(spark, data_dir("sf0.001"), "arrivals")).count()
