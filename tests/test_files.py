"""Sources and sinks on files: exact bytes, loader edge cases and the job entry point."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from termstats import cli
from termstats.sources import load_skip_patterns, load_stop_words, read_text_corpus
from termstats.sources.lists import collect_patterns, collect_stop_words

# A two-file corpus of invented lines.
MINI = {
    "a.txt": "The red fox saw the Red hen.\nRed-fox, red-hen: 2024 foxes!\n",
    "b.txt": "A hen's egg and the owl\nOWL owl -17 3rd ré\n",
}


def write(folder, name, data: str | bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data.encode("utf-8") if isinstance(data, str) else data)
    return path


def read_parts(folder: str) -> str:
    parts = sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


@pytest.fixture()
def mini(tmp_path):
    corpus = tmp_path / "corpus"
    corpus.mkdir()
    for name, text in MINI.items():
        write(corpus, name, text)
    write(tmp_path, "punct.txt", "\\p{Punct}\n")
    write(tmp_path, "stop.txt", "the\nand\n")
    return tmp_path


def test_corpus_job_writes_listing_and_report(spark, mini, capsys):
    out = mini / "out"
    args = ["corpus", str(mini / "corpus"), str(out / "listing"), str(out / "report"), "-k", "3",
            "--skip", str(mini / "punct.txt"), "--stop", str(mini / "stop.txt")]
    assert cli.main(args) == 0
    assert '"input_words": 23' in capsys.readouterr().out
    assert read_parts(str(out / "listing")) == (
        "4\tred\n3\then\n3\towl\n2\tfox\n1\t3rd\n1\tegg\n1\tfoxes\n1\tré\n1\tsaw\n"
    )
    assert read_parts(str(out / "report")) == "1: red,4\n2: hen,3\n3: owl,3\n"
    with pytest.raises(AnalysisException):
        cli.main(args)
    assert cli.main(args + ["--overwrite"]) == 0


def test_work_job_writes_listings_and_blocks(spark, mini):
    out = mini / "out"
    args = ["works", str(mini / "corpus"), str(out / "listing"), str(out / "report"), "-k", "2",
            "--skip", str(mini / "punct.txt"), "--stop", str(mini / "stop.txt")]
    assert cli.main(args) == 0
    assert read_parts(str(out / "report")) == (
        "a.txt\n1: red,4\n2: fox,2\n" + "-" * 27 + "\nb.txt\n1: owl,3\n2: 3rd,1\n" + "-" * 27 + "\n"
    )
    a_files = glob.glob(str(out / "listing" / "work=a.txt" / "part-*"))
    assert len(a_files) == 1
    assert open(a_files[0], encoding="utf-8").read() == (
        "4\ta.txt red\n2\ta.txt fox\n2\ta.txt hen\n1\ta.txt foxes\n1\ta.txt saw\n"
    )


def test_work_with_only_stop_words_gets_no_block(spark, mini):
    write(mini / "corpus", "empty.txt", "the and the\n")
    out = mini / "out2"
    args = ["works", str(mini / "corpus"), str(out / "l"), str(out / "r"), "--stop", str(mini / "stop.txt")]
    assert cli.main(args) == 0
    assert "empty.txt" not in read_parts(str(out / "r"))


def test_pattern_files_union_in_first_seen_order(spark, tmp_path):
    f1 = write(tmp_path, "p1.txt", "a\n\nb\n")
    f2 = write(tmp_path, "p2.txt", "b\nc \n")
    assert collect_patterns(load_skip_patterns(spark, [f1, f2])) == ("a", "b", "c ")


@pytest.mark.parametrize("text", ["the\nand\n", "the\nand"])
def test_stop_file_with_and_without_last_line(spark, tmp_path, text):
    f = write(tmp_path, "stop.txt", text)
    assert collect_stop_words(load_stop_words(spark, f)) == ("and", "the")
    assert collect_stop_words(load_stop_words(spark, f, drop_last_line=True)) == ("the",)


def test_empty_and_missing_stop_file(spark, tmp_path):
    f = write(tmp_path, "empty.txt", "")
    assert collect_stop_words(load_stop_words(spark, f)) == ()
    with pytest.raises(AnalysisException):
        load_stop_words(spark, str(tmp_path / "missing.txt")).collect()


def test_many_files_with_odd_names(spark, tmp_path):
    names = [f"w{i:02d}.txt" for i in range(39)] + ["a b.txt", "c+d.txt"]
    for n in names:
        write(tmp_path, n, "alpha beta\n")
    works = {r.work for r in read_text_corpus(spark, str(tmp_path)).select("work").distinct().collect()}
    assert works == set(names)


def test_bom_line_ends_bad_bytes_and_hidden_files(spark, tmp_path):
    write(tmp_path, "x.txt", b"\xef\xbb\xbfone\r\ntwo\rthree\nbad \xff byte\n")
    write(tmp_path, "_x.txt", "hidden\n")
    rows = read_text_corpus(spark, str(tmp_path)).collect()
    assert {r.work for r in rows} == {"x.txt"}
    assert sorted(r.line for r in rows) == sorted(["one", "two", "three", "bad \ufffd byte"])


def test_invalid_skip_pattern_is_refused(spark, tmp_path):
    f = write(tmp_path, "broken.txt", "[a-\n")
    with pytest.raises(ValueError, match=r"broken\.txt line 1 does not compile"):
        cli.main(["corpus", str(tmp_path), str(tmp_path / "l"), str(tmp_path / "r"), "--skip", f])


def test_corpus_job_reads_a_table_of_lines(spark, mini, capsys):
    rows = [(f"/shelf/{name}", line) for name, text in MINI.items() for line in text.splitlines()]
    table = str(mini / "lines.parquet")
    spark.createDataFrame(rows, "path string, line string").write.parquet(table)
    out = mini / "table_out"
    args = ["corpus", table, str(out / "listing"), str(out / "report"), "-k", "3", "--table",
            "--skip", str(mini / "punct.txt"), "--stop", str(mini / "stop.txt")]
    assert cli.main(args) == 0
    assert '"input_words": 23' in capsys.readouterr().out
    assert read_parts(str(out / "report")) == "1: red,4\n2: hen,3\n3: owl,3\n"


def test_view_command_writes_a_query(spark, tmp_path):
    from conftest import corpus_dir
    from termstats.plans.vocabulary import word_length_distribution

    data_dir = corpus_dir("sf0.001")
    out = str(tmp_path / "lengths")
    assert cli.main(["view", "vocabulary.word_length_distribution", data_dir, out]) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, word_length_distribution(spark, data_dir).collect()))
