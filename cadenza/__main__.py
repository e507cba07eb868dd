"""Command line: run one query over a folder of catalogue tables, or one load
into a store.

    python -m cadenza list
    python -m cadenza run top_three_per_album --folder /data/catalogue --show 20
    python -m cadenza run weekly_top_releases --folder /data/catalogue --out /data/out/weekly
    python -m cadenza load incremental --folder /data/landing --database catalogue --store /data/store
    python -m cadenza versions --database catalogue --store /data/store

A store is kept in its folder, so each command goes on where the last one
stopped, with or without a lasting Spark catalogue.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from cadenza import jobs
from cadenza.pipelines import loads, releases
from cadenza.session import build_session, fresh_folder
from cadenza.sinks.store import TableStore
from cadenza.sources.tables import TableFolder
from cadenza.streaming import jobs as stream_jobs
from cadenza.streaming.landing import landing_stream

LOADS = {
    "incremental": "load albums that are new in the landed feed",
    "full": "rebuild the wide track table and its CSV export",
    "raw": "upsert every landed album, feature row and track",
    "replicate": "copy stored tracks that the store has not seen yet",
    "continuous": "keep loading new albums as responses land",
}


def run_load(spark: SparkSession, name: str, folder: str, store: TableStore, run_time: dt.datetime,
             csv: str | None = None, once: bool = False) -> DataFrame:
    """Run one of ``LOADS`` from the tables of ``folder`` into ``store``."""
    source = TableFolder(spark, folder)
    if name == "incremental":
        return releases.incremental_release_load(store, source.responses, run_time)
    if name == "full":
        return releases.full_track_facts_load(store, source.responses, run_time, csv or fresh_folder(spark, "track-facts-csv"))
    if name == "raw":
        return loads.raw_tables_upsert(store, source.responses, run_time)
    if name == "replicate":
        return loads.replicate_new_tracks(store, source.audio_features, source.track_details, run_time)
    # A pattern also finds the part files when the table is a folder.
    stream = landing_stream(spark, f"{folder}/responses.parque[t]")
    return stream_jobs.stream_new_releases(stream, store, run_time if once else None, once=once)


def available() -> dict:
    """Every public job of ``cadenza.jobs`` taking (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cadenza")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name")
    run.add_argument("--folder", required=True, help="folder with one <table>.parquet each")
    run.add_argument("--out", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    load = sub.add_parser("load", help="run one load into a store")
    load.add_argument("name", choices=LOADS, help="; ".join(f"{name}: {text}" for name, text in LOADS.items()))
    load.add_argument("--folder", required=True, help="folder with the landed responses and source tables")
    load.add_argument("--database", required=True, help="the store's database")
    load.add_argument("--store", required=True, help="folder of the store's tables")
    load.add_argument("--buckets", type=int, help="hash buckets of newly created keyed tables")
    load.add_argument("--slots", type=int, help="slots of newly created keyed tables, for joins that move no rows; needs --buckets")
    load.add_argument("--run-time", type=dt.datetime.fromisoformat, help="time stamped on loaded rows; default now (UTC)")
    load.add_argument("--csv", help="where the full load exports its CSV")
    load.add_argument("--once", action="store_true", help="let the continuous load stop when it has caught up")
    load.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    versions = sub.add_parser("versions", help="list replaced table versions, which may be deleted")
    versions.add_argument("--database", required=True, help="the store's database")
    versions.add_argument("--store", required=True, help="folder of the store's tables")
    versions.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    queries = available()
    if args.command == "list":
        for name in sorted(queries):
            print(name)
        return
    if args.command == "versions":
        print("\n".join(TableStore(build_session(args.master), args.database, args.store).old_versions()))
        return
    if args.command == "load":
        spark = build_session(args.master)
        run_time = args.run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        loaded = run_load(spark, args.name, args.folder, TableStore(spark, args.database, args.store, args.buckets, args.slots),
                          run_time, args.csv, args.once)
        if loaded is not None:
            print(f"{args.name}: {loaded.count()} rows")
        return
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see `python -m cadenza list`")
    spark = build_session(args.master)
    result = queries[args.name](spark, args.folder)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
