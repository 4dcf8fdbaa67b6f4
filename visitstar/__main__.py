"""Command line: run the visit jobs on files.

    python -m visitstar batch  --backlog 'in/backlog/*/*/*/*.jsonl' --out warehouse/
    python -m visitstar elt    --backlog 'in/backlog/*/*/*/*.jsonl' --out warehouse_elt/
    python -m visitstar load   --backlog 'in/backlog/*/*/*/*.jsonl' --out warehouse/   # new files only
    python -m visitstar stream --messages in/messages/ --out live/ [--keep-running]
    python -m visitstar ingest --messages in/messages/ --out live/
    python -m visitstar push   --requests in/push/ --out live/
    python -m visitstar merge  --out live/                         # small files, between ingests

``--messages`` and ``--requests`` are folders of Parquet files with the
message (message_id, publish_time, data) or push request (request_id,
received_at, body) columns, read as streams.  Without ``--keep-running`` a
stream job processes what is there and stops; run it again to continue from
its checkpoint.
"""

from __future__ import annotations

import argparse
import logging

from visitstar import schemas as S
from visitstar.config import build_session
from visitstar.plans import batch as B
from visitstar.plans.incremental import new_visit_files, run_incremental
from visitstar.sources.readers import read_visit_files
from visitstar.streaming import jobs as J
from visitstar.streaming.tables import merge_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="visitstar")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("batch", "elt"):
        p = sub.add_parser(name)
        p.add_argument("--backlog", required=True, help="glob of JSON-lines files")
        p.add_argument("--archive", help="archive folder of a stream, to replay with the backlog (batch only)")
        p.add_argument("--out", required=True)
    for name, arg in (("stream", "--messages"), ("ingest", "--messages"), ("push", "--requests")):
        p = sub.add_parser(name)
        p.add_argument(arg, required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--lateness", default="1 minute")
        p.add_argument("--keep-running", action="store_true")
    load = sub.add_parser("load")
    load.add_argument("--backlog", required=True, help="glob of JSON-lines files, loaded ones included")
    load.add_argument("--out", required=True)
    sub.add_parser("merge").add_argument("--out", required=True)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()

    if args.job == "load":
        if files := new_visit_files(spark, args.backlog, args.out):
            run_incremental(spark, read_visit_files(spark, files, numbered=False), args.out)
        print(f"{len(files)} new files")
        return
    if args.job == "merge":
        for table in merge_tables(spark, args.out):
            print(*table)
        return
    if args.job in ("batch", "elt"):
        lines = read_visit_files(spark, args.backlog, numbered=False)
        if args.job == "elt":
            out = B.run_elt(spark, lines, args.out)
        elif args.archive:
            archive = J.read_archive(spark, args.archive).selectExpr("'archive' as source_file", "cast(value as binary) as data")
            out = B.rebuild_from_archive(spark, lines, archive, args.out)
        else:
            out = B.run_batch(spark, lines, args.out)
        out.counts(spark).show()
        return

    trigger = {"processingTime": "1 minute"} if args.keep_running else None
    if args.job == "push":
        source = spark.readStream.schema(S.PUSH_REQUESTS).parquet(args.requests)
        out = J.run_push_ingest(source, args.out, trigger)
    else:
        source = spark.readStream.schema(S.VISIT_MESSAGES).parquet(args.messages)
        out = (J.run_stream(source, args.out, args.lateness, trigger=trigger) if args.job == "stream"
               else J.run_ingest(source, args.out, trigger))
    out.await_done().counts(spark).show()


if __name__ == "__main__":
    main()
