"""Whole ranking jobs: read link and title lines, rank, write the top-k as text.

Each job writes ``<out>/top<k><variant>``, one line ``(title, rank)`` per
page, best first, and returns the same rows as a DataFrame
``position, id, title, rank``.  Writing into an existing folder fails, as
does any unparsable link line.  Output folders default to a fresh folder
under the session's shared checkpoint folder.

``python -m linkrank.plans.jobs LINKS TITLES [OUT]`` runs both variants.
Inputs are folders of text files, or ``*.parquet`` tables of
``file, line, value`` rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.formatting import preview_line, ranking_line
from linkrank.operators import pagerank as PR
from linkrank.operators.links import parse_links
from linkrank.operators.report import top_pages
from linkrank.operators.titles import number_titles
from linkrank.session import ensure_checkpoint_dir, new_run_dir, stored
from linkrank.sources import tables
from linkrank.sources.files import complete_attempts, file_system, path_exists, rename_path, write_small_text
from linkrank.sources.text import read_text_lines, write_text_lines

USAGE = "Usage: linkrank-rank LINKS TITLES [OUTPUT_DIR]"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line, value`` rows from a Parquet table or a folder of text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_text_lines(spark, path)


def print_preview(links: DataFrame, rows: int = 5) -> None:
    """Print up to ``rows`` adjacency lines, lowest source first."""
    for row in (
        links.orderBy("src", "file", "line")
        .limit(rows)
        .select(preview_line(F.col("src"), F.col("dsts")).alias("p"))
        .collect()
    ):
        print(row["p"])


def write_top(top: DataFrame, folder: str) -> None:
    """Text lines best first; fails if ``folder`` exists, creates it when empty."""
    lines = top.orderBy("position").select(ranking_line(F.col("title"), F.col("rank")).alias("value"))
    write_text_lines(lines, folder)


def _top_rows(graph: PR.LinkGraph, titles: DataFrame, variant: str, k: int) -> DataFrame:
    ranks = PR.run_ranks(graph, variant)
    return top_pages(ranks, titles, k).checkpoint(eager=True)


def rank_files(
    spark: SparkSession,
    link_lines: DataFrame,
    title_lines: DataFrame,
    out_dir: str,
    variants: tuple[str, ...] = ("ideal", "taxation"),
    k: int = 10,
) -> DataFrame:
    """Run the variants in order on one parsed graph; each starts from 1/N.

    Returns ``variant, position, id, title, rank``.  A failed write (for
    example an existing folder) stops the remaining variants.
    """
    if path_exists(spark, os.path.join(out_dir, f"top{k}{variants[0]}")):
        raise FileExistsError(f"{out_dir} holds a ranking already")
    ensure_checkpoint_dir(spark)
    links = stored(parse_links(link_lines), "lines")
    print_preview(links)
    titles = number_titles(title_lines)
    graph = PR.prepare_graph(links)
    results = []
    try:
        for variant in variants:
            top = _top_rows(graph, titles, variant, k)
            write_top(top, os.path.join(out_dir, f"top{k}{variant}"))
            results.append(top.select(F.lit(variant).alias("variant"), "*"))
    finally:
        graph.release()
    out = results[0]
    for frame in results[1:]:
        out = out.unionByName(frame)
    return out


def ideal_top10_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Undamped 25-step ranking of the table set; writes ``<out>/top10ideal``."""
    out_dir = out_dir or new_run_dir(spark, "ideal-job")
    rows = rank_files(
        spark, tables.link_lines(spark, base), tables.title_lines(spark, base), out_dir, ("ideal",)
    )
    return rows.drop("variant")


def taxation_top10_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Taxed 25-step ranking of the table set; writes ``<out>/top10taxation``."""
    out_dir = out_dir or new_run_dir(spark, "taxation-job")
    rows = rank_files(
        spark, tables.link_lines(spark, base), tables.title_lines(spark, base), out_dir, ("taxation",)
    )
    return rows.drop("variant")


def rank_both_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Ideal, then taxation, on the same table set; both folders under ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "rank-job")
    return rank_files(
        spark, tables.link_lines(spark, base), tables.title_lines(spark, base), out_dir
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command line: ``LINKS TITLES [OUTPUT_DIR]``; prints usage and returns 1 on bad arguments."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) < 2:
        print(USAGE, file=sys.stderr)
        return 1
    spark = spark or SparkSession.builder.appName("linkrank").getOrCreate()
    out_dir = args[2] if len(args) > 2 else new_run_dir(spark, "rank-job")
    rank_files(spark, read_lines(spark, args[0]), read_lines(spark, args[1]), out_dir).collect()
    return 0


# ---------------------------------------------------------------- restartable job


def input_fingerprint(spark: SparkSession, paths: list[str], params: dict) -> str:
    """Hash of the input files (name, size, modification time) and parameters."""
    entries = []
    for path in paths:
        fs, jpath = file_system(spark, path)
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            st = it.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    payload = json.dumps({"files": sorted(entries), "params": params}, sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()


def rank_job_restart(
    spark: SparkSession,
    base: str,
    out_dir: str | None = None,
    state_dir: str | None = None,
    iterations: int = PR.ITERATIONS,
    beta: float = PR.BETA,
    k: int = 10,
    stop_after: int | None = None,
) -> DataFrame:
    """Taxation top-k job that resumes from its last completed step.

    After every step the ranks are written to a new folder
    ``<state>/<fingerprint>/step-NNN-<attempt>``; Spark's ``_SUCCESS`` marker
    makes each one complete or ignorable, and nothing is ever overwritten.
    The fingerprint covers the input files and the parameters, so state of
    other inputs is ignored.  The result is written to a staging folder and
    renamed into place, so it is either absent or whole; a restart that finds
    it whole returns it instead of failing.  ``stop_after`` ends the run after
    that step, as an interruption would.
    """
    out_dir = out_dir or new_run_dir(spark, "restart-job")
    state_dir = state_dir or os.path.join(out_dir, "_state")
    final = os.path.join(out_dir, f"top{k}taxation")
    params = {"iterations": iterations, "beta": beta, "k": k, "variant": "taxation"}
    links_path = tables.table_path(base, "link_lines")
    titles_path = tables.table_path(base, "title_lines")
    run_state = os.path.join(state_dir, input_fingerprint(spark, [links_path, titles_path], params)[:24])
    attempt = os.urandom(4).hex()

    links = parse_links(spark.read.parquet(links_path))
    titles = number_titles(spark.read.parquet(titles_path))
    saved_rows = complete_attempts(spark, os.path.join(run_state, "result-rows-*"))
    if path_exists(spark, final):
        if saved_rows:
            return spark.read.parquet(saved_rows[-1])
        raise FileExistsError(f"{final} holds the result of other inputs; choose a new output folder")

    done, start = 0, None
    for step in range(iterations, 0, -1):
        saved = complete_attempts(spark, os.path.join(run_state, f"step-{step:03d}-*"))
        if saved:
            done, start = step, spark.read.parquet(saved[-1])
            break

    print_preview(links)
    graph = PR.prepare_graph(links)
    try:

        def keep(step: int, ranks: DataFrame, last: bool = False) -> DataFrame:
            folder = os.path.join(run_state, f"step-{step:03d}-{attempt}")
            ranks.write.parquet(folder)
            if stop_after is not None and step >= stop_after:
                raise InterruptedError(f"stopped after step {step}")
            return spark.read.parquet(folder)

        if done < iterations:
            ranks = PR.run_ranks(
                graph, "taxation", iterations, beta, start=start, first_step=done + 1, keep=keep
            )
        else:
            ranks = start
        rows_dir = os.path.join(run_state, f"result-rows-{attempt}")
        top_pages(ranks, titles, k).write.parquet(rows_dir)
        top = spark.read.parquet(rows_dir)
        if not path_exists(spark, final):
            staging = os.path.join(run_state, f"result-staging-{attempt}")
            write_top(top, staging)
            if not rename_path(spark, staging, final):
                raise RuntimeError(f"could not move the result into {final}")
        return top
    finally:
        graph.release()


# ---------------------------------------------------------------- full rank table


def write_rank_table(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Write both full rank tables, with titles, partitioned by variant.

    Each run writes a new version folder and then replaces the small
    ``_CURRENT`` pointer, so readers of :func:`read_rank_table` see one whole
    run or the previous one, never a mix.
    """
    table_dir = table_dir or new_run_dir(spark, "rank-table")
    links = parse_links(tables.link_lines(spark, base))
    titles = number_titles(tables.title_lines(spark, base))
    graph = PR.prepare_graph(links)
    try:
        parts = [
            PR.run_ranks(graph, v).select(F.lit(v).alias("variant"), "id", "rank")
            for v in ("ideal", "taxation")
        ]
        ranks = parts[0].unionByName(parts[1])
        table = ranks.join(titles, "id", "left").select("variant", "id", "title", "rank")
        version = f"v-{time.time_ns():020d}-{os.urandom(3).hex()}"
        table.write.partitionBy("variant").parquet(os.path.join(table_dir, version))
    finally:
        graph.release()
    # Publishing is one rename of a new pointer file; older pointers stay and
    # readers take the newest, so no reader sees a partly written version.
    pointer_tmp = os.path.join(table_dir, f"_tmp-{version}")
    write_small_text(spark, pointer_tmp, version)
    rename_path(spark, pointer_tmp, os.path.join(table_dir, f"_version-{version}"))
    return read_rank_table(spark, table_dir)


def read_rank_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest published version of a table written by :func:`write_rank_table`."""
    fs, jpattern = file_system(spark, os.path.join(table_dir, "_version-*"))
    pointers = sorted(st.getPath().getName() for st in (fs.globStatus(jpattern) or []))
    if not pointers:
        raise FileNotFoundError(f"no published rank table in {table_dir}")
    version = pointers[-1][len("_version-"):]
    schema = "id bigint, title string, rank double, variant string"  # an empty table has no file to tell it
    return spark.read.schema(schema).parquet(os.path.join(table_dir, version)).select(
        "variant", "id", "title", "rank"
    )


if __name__ == "__main__":
    sys.exit(main())
