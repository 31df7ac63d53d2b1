import os
import tempfile

import pytest

from linkrank.plans import jobs
from tests.conftest import write_table_set

LINKS = ["1: 2 3", "2: 3", "3: 1", "4: 1 9"]
TITLES = ["Old Mill", "North Pier Light", "Rope Works"]


@pytest.fixture()
def tables_dir(spark):
    return write_table_set(spark, tempfile.mkdtemp(prefix="tables-"), LINKS, TITLES)


def _read_lines(spark, folder):
    return [r.value for r in spark.read.text(folder).collect()]


def test_both_jobs_write_best_first_and_refuse_existing_folders(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="out-")
    rows = jobs.rank_both_job(spark, tables_dir, out).collect()
    assert {r.variant for r in rows} == {"ideal", "taxation"}
    taxed = _read_lines(spark, os.path.join(out, "top10taxation"))
    assert len(taxed) == 3 and all(line.startswith("(") and line.endswith(")") for line in taxed)
    ranks = [float(line.rsplit(", ", 1)[1][:-1]) for line in taxed]
    assert ranks == sorted(ranks, reverse=True)
    with pytest.raises(FileExistsError):
        jobs.ideal_top10_job(spark, tables_dir, out)


def test_command_line_on_text_folders(spark, tmp_path, capsys):
    """Links over two files, and titles whose ids run on from the first file to the second."""
    for name, lines in {"links/a.txt": LINKS[:2], "links/b.txt": LINKS[2:], "titles/a.txt": TITLES[:1], "titles/b.txt": TITLES[1:]}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    out = tmp_path / "out"
    assert jobs.main([str(tmp_path / "links"), str(tmp_path / "titles"), str(out)], spark) == 0
    assert "PageID 4 links: [1, 9]" in capsys.readouterr().out
    assert _read_lines(spark, str(out / "top10ideal")) == [
        "(Old Mill, 0.350006103515625)", "(Rope Works, 0.350006103515625)", "(North Pier Light, 0.17498779296875)",
    ]
    taxed = _read_lines(spark, str(out / "top10taxation"))
    assert [line.split(",")[0] for line in taxed] == ["(Old Mill", "(Rope Works", "(North Pier Light"]


def test_usage_without_two_paths(capsys):
    assert jobs.main(["only-one"]) == 1
    assert "Usage" in capsys.readouterr().err


def test_restart_resumes_and_matches_an_uninterrupted_run(spark, tables_dir):
    whole = jobs.rank_job_restart(spark, tables_dir, tempfile.mkdtemp(prefix="whole-"))
    expected = sorted((r.position, r.id, r.rank) for r in whole.collect())
    out = tempfile.mkdtemp(prefix="resumed-")
    with pytest.raises(InterruptedError):
        jobs.rank_job_restart(spark, tables_dir, out, stop_after=7)
    assert not os.path.exists(os.path.join(out, "top10taxation"))
    resumed = jobs.rank_job_restart(spark, tables_dir, out)
    assert sorted((r.position, r.id, r.rank) for r in resumed.collect()) == expected
    again = jobs.rank_job_restart(spark, tables_dir, out)
    assert again.count() == len(expected)


def test_rank_table_is_published_whole(spark, tables_dir):
    folder = tempfile.mkdtemp(prefix="table-")
    first = jobs.write_rank_table(spark, tables_dir, folder)
    second = jobs.write_rank_table(spark, tables_dir, folder)
    assert first.count() == second.count() > 0
    assert {r.variant for r in jobs.read_rank_table(spark, folder).collect()} == {"ideal", "taxation"}
