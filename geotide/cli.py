"""Command line: run one query over a folder of tables and write or show its result.

    spark-submit --py-files geotide.zip geotide/cli.py run closed_quarter_counts s3a://bucket/positions \\
        --output s3a://bucket/results/closed_quarter_counts
    python -m geotide list

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever spark-submit or the
environment configures; the web UI is left off.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geotide.plans import archive, counts, decode, history, jobs, lookups, reports, topics

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "decode_geo_json": decode.decode_geo_json,
    "rejected_messages": decode.rejected_messages,
    "extract_latitude": decode.extract_latitude,
    "drop_equator": decode.drop_equator,
    "filter_northern": decode.filter_northern,
    "filter_southern": decode.filter_southern,
    "key_by_hemisphere": decode.key_by_hemisphere,
    "key_by_quarter_start": decode.key_by_quarter_start,
    "key_by_quarter_label": decode.key_by_quarter_label,
    "count_quarter_hour_by_id": counts.count_quarter_hour_by_id,
    "count_last_30_minutes_by_id": counts.count_last_30_minutes_by_id,
    "count_with_grace": counts.count_with_grace,
    "count_quarter_hour": counts.count_quarter_hour,
    "quarter_hour_status": counts.quarter_hour_status,
    "closed_quarter_counts": counts.closed_quarter_counts,
    "rollup_quarter_hour": counts.rollup_quarter_hour,
    "count_by_quarter_label": counts.count_by_quarter_label,
    "retain_recent_windows": counts.retain_recent_windows,
    "drop_late_events": counts.drop_late_events,
    "late_events_by_quarter": counts.late_events_by_quarter,
    "totals_by_quarter_window": counts.totals_by_quarter_window,
    "totals_by_sliding_window": counts.totals_by_sliding_window,
    "hemisphere_counts_by_quarter": counts.hemisphere_counts_by_quarter,
    "hemisphere_changelog": counts.hemisphere_changelog,
    "quarter_start": lookups.quarter_start,
    "previous_quarter_start": lookups.previous_quarter_start,
    "last_30_minutes_start": lookups.last_30_minutes_start,
    "window_label": lookups.window_label,
    "count_by_hemisphere": lookups.count_by_hemisphere,
    "hemisphere_count_lookup": lookups.hemisphere_count_lookup,
    "quarter_count_at": lookups.quarter_count_at,
    "quarter_counts_by_id_at": lookups.quarter_counts_by_id_at,
    "last_30_minutes_at": lookups.last_30_minutes_at,
    "answer_lookups": lookups.answer_lookups,
    "rejects_by_hour": reports.rejects_by_hour,
    "redelivery_report": reports.redelivery_report,
    "clock_disagreements": reports.clock_disagreements,
    "key_payload_mismatches": reports.key_payload_mismatches,
    "emitter_report": reports.emitter_report,
    "partition_lateness": reports.partition_lateness,
    "backfill_archive_counts": archive.backfill_archive_counts,
    "archive_hemisphere_counts": archive.archive_hemisphere_counts,
    "publish_geo_json": archive.publish_geo_json,
    "latest_published_totals": topics.latest_published_totals,
    "reconcile_published_quarters": topics.reconcile_published_quarters,
    "quarter_republications": topics.quarter_republications,
    "read_geo_stream": jobs.read_geo_stream,
    "quarantine_malformed": jobs.quarantine_malformed,
    "deployed_position_job": jobs.deployed_position_job,
    "publish_closed_quarter_totals": jobs.publish_closed_quarter_totals,
    "export_quarters_since": jobs.export_quarters_since,
    "hemisphere_routing_job": jobs.hemisphere_routing_job,
    "hemisphere_stats_job": jobs.hemisphere_stats_job,
    "labelled_quarter_counts_job": jobs.labelled_quarter_counts_job,
    "rolled_up_quarter_job": jobs.rolled_up_quarter_job,
    "observe_hemispheres": jobs.observe_hemispheres,
    "custom_outputs_job": jobs.custom_outputs_job,
    "current_positions_job": jobs.current_positions_job,
    "hemisphere_crossings": history.hemisphere_crossings,
    "compare_quarters_with_usual": history.compare_quarters_with_usual,
    "read_count_stream": jobs.read_count_stream,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="geotide", description="Run a geotide query.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query over a folder of tables")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("tables", help="folder holding geo_messages.parquet and the other tables")
    run.add_argument("--output", help="write the result here as parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run the command line; returns the process exit code."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    spark = (
        SparkSession.builder.appName(f"geotide-{args.query}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = QUERIES[args.query](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
