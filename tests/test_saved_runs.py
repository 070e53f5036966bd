"""Commands over saved listings, and the files of a run that sets bad rows aside."""

from __future__ import annotations

import shutil

import pytest

from termstats.cli import main


def test_report_and_comparison_need_no_corpus(spark, tmp_path, small_dir, capsys):
    data = tmp_path / "data"
    shutil.copytree(small_dir, data)
    run = str(tmp_path / "run")
    main(["save", str(data), run])
    main(["index", str(data), str(tmp_path / "index")])
    data.rename(tmp_path / "gone")
    main(["report", run, str(tmp_path / "out"), "-k", "120"])
    lines = [r.value for r in spark.read.text(str(tmp_path / "out/corpus_report")).collect()]
    assert len(lines) == 120 and lines[0].startswith("1: ") and lines[119].startswith("120: ")
    main(["compare", run, run, str(tmp_path / "same")])
    assert spark.read.parquet(str(tmp_path / "same")).count() == 0
    main(["search", str(tmp_path / "index"), lines[0].split(": ")[1].split(",")[0]])
    assert capsys.readouterr().out.startswith("1: ")
    # A damaged line, added for this test.
    (tmp_path / "run/corpus/part-damaged.txt").write_text("no count here\n")
    with pytest.raises(Exception, match="does not parse"):
        main(["report", run, str(tmp_path / "again")])
