"""Run one job from the command line and write its result.

    python -m granary list
    python -m granary JOB BASE_DIR --out PATH [--format parquet|json|csv] [--show N]
    python -m granary edges_at_city BASE_DIR --city NAME --show 2
    python -m granary route_matches BASE_DIR --route A B C --out PATH
    python -m granary top_words_of_text_folder TEXT_FOLDER --out PATH
    python -m granary basket_recommendations ORDER_LINES.csv PRODUCTS.csv --out PATH
    python -m granary label_new_messages MESSAGES.csv --out PATH
    python -m granary route_graph_report_for_city FLIGHTS.csv --city NAME --route A B C --out PATH

``BASE_DIR`` is the folder holding the input tables, as Parquet or as CSV with
a header; the last four jobs read files instead.  ``PATH`` must not exist yet;
jobs that write reports of their own put them there.  Use ``spark-submit``
(with ``--py-files`` for the package) to run on a cluster; set
``spark.checkpoint.dir`` to a shared folder there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from granary.plans import baskets, classify, graph, ingest, posts, ratings, streams, topics, words

MODULES = (words, ratings, posts, classify, topics, baskets, graph, streams, ingest)


def jobs() -> dict[str, object]:
    """Every documented job ``(spark, base_dir) -> DataFrame`` of the plan modules
    (table readers and other helpers without a docstring are left out)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__ or not inspect.getdoc(fn):
                continue
            sig = inspect.signature(fn)
            extra = [p for p in sig.parameters.values() if p.name not in ("spark", "base_dir")]
            if (list(sig.parameters)[:2] == ["spark", "base_dir"] and sig.return_annotation == "DataFrame"
                    and all(p.default is not inspect.Parameter.empty for p in extra)):
                found[name] = fn
    return found


def file_jobs() -> dict[str, object]:
    """Jobs ``(spark, input path, ..., out_dir) -> DataFrame`` that start from text or CSV files."""
    return {fn.__name__: fn for fn in (words.top_words_of_text_folder, baskets.basket_recommendations,
                                       classify.label_new_messages, graph.route_graph_report_for_city)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="granary", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("inputs", nargs="*", help="folder holding the input tables, or the files that the job reads")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--city", help="city of a route-graph job")
    parser.add_argument("--route", nargs=3, metavar=("A", "B", "C"), help="cities of a two-leg route")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    args = parser.parse_args(argv)
    known = jobs() | file_jobs()
    if args.job == "list":
        for name in sorted(known):
            doc = (inspect.getdoc(known[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in known:
        parser.error(f"unknown job {args.job!r} (try 'list')")
    accepted = inspect.signature(known[args.job]).parameters
    needed = [p.name for p in list(accepted.values())[1:] if p.default is inspect.Parameter.empty]
    if "out_dir" in needed and not args.out:
        parser.error(f"{args.job} needs --out")
    paths = [name for name in needed if name != "out_dir"]
    if len(args.inputs) != len(paths):
        parser.error(f"{args.job} takes {' '.join(paths).upper()}")
    chosen = {k: v for k, v in (("city", args.city), ("route", args.route and tuple(args.route))) if v}
    if not set(chosen) <= set(accepted):
        parser.error(f"{args.job} takes no {' or '.join(sorted(set(chosen) - set(accepted)))}")
    writes_itself = "out_dir" in accepted
    if writes_itself and args.out:
        chosen["out_dir"] = args.out
    from granary.session import build_session

    spark = build_session(app_name=f"granary-{args.job}")
    result = known[args.job](spark, **dict(zip(paths, args.inputs)), **chosen)
    if args.show:
        result.show(args.show, truncate=False)
    if args.out and not writes_itself:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
