"""Command-line interface with one subcommand per job. Each prints its result as JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from channelmart import schemas
from channelmart.errors import (
    ChecksFailedError,
    IncompleteExportError,
    StepFailedError,
    UnknownChannelError,
)
from channelmart.functions.boxes import MIN_CONFIDENCE
from channelmart.functions.dates import utc_now
from channelmart.operators import activity, quality, reports, search
from channelmart.operators.fetches import POSTS_PER_CHANNEL
from channelmart.plans import (
    builds,
    catch_up,
    detection,
    landing,
    loading,
    nightly,
    renames,
)
from channelmart.plans.registry import PictureRegistry
from channelmart.session import get_spark
from channelmart.sources.datasets import read_parquet
from channelmart.sources.files import read_images
from channelmart.sources.warehouse import GRAINS, Warehouse
from channelmart.streaming import batches, raw_tables
from channelmart.vision.colour_model import build_colour_model
from channelmart.vision.inference import Model
from channelmart.vision.neural_model import build_neural_model

Arguments = argparse.Namespace

OPTIONS = {
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "buckets": {
        "type": int,
        "help": "buckets of the message fact and the raw detections (default: as they are)",
    },
    "grain": {
        "choices": list(GRAINS),
        "help": "time that a folder of the facts holds (default: as it is, or a month)",
    },
    "crawls": {
        "required": True,
        "nargs": "+",
        "help": "Parquet tables of exported posts, of which later ones win",
    },
    "rescan": {
        "action": "store_true",
        "help": "list finished folders too, to find files that were edited in place",
    },
    "goods": {
        "required": True,
        "help": "Parquet table of outlined photographs of goods",
    },
    "labels": {
        "required": True,
        "help": "Parquet table of the stored pictures' outlines",
    },
    "output": {
        "required": True,
        "help": "folder for the tuned model, its boxes and its accuracy",
    },
    "tuned": {
        "help": "output folder of finetune, whose model is used instead of the colour model"
    },
    "posts": {"required": True, "help": "Parquet table of exported posts"},
    "lake": {"required": True, "help": "root of the message lake"},
    "pictures": {
        "required": True,
        "help": "picture store: a folder named images, with one folder per channel",
    },
    "csv": {"required": True, "help": "location of the detections CSV"},
    "classes": {"required": True, "help": "Parquet table of the detector's classes"},
    "weights": {"help": "ONNX detector to use instead of the colour model"},
    "min-confidence": {"type": float, "default": MIN_CONFIDENCE},
    "channels": {"nargs": "+", "help": "channels to land (default: all)"},
    "posts-per-channel": {"type": int, "default": POSTS_PER_CHANNEL},
    "now": {
        "type": datetime.fromisoformat,
        "help": "time of the run, in UTC (default: now)",
    },
    "ids-per-channel": {
        "action": "store_true",
        "help": "require ids to be unique only within a channel",
    },
    "report-only": {"action": "store_true", "help": "go on after failed checks"},
    "rewrite-all": {
        "action": "store_true",
        "help": "load unchanged rows too, and rebuild every mart",
    },
    "first-run": {"type": date.fromisoformat},
    "last-run": {"type": date.fromisoformat},
    "top": {"type": int, "default": 10, "help": "number of terms"},
    "min-mentions": {"type": int, "default": 1},
    "channel": {"required": True},
    "period": {"choices": activity.PERIOD_TYPES, "default": "daily"},
    "days-back": {"type": int, "default": activity.DEFAULT_DAYS_BACK},
    "query": {"required": True},
    "in-channel": {"help": "search this channel only"},
    "limit": {"type": int, "default": search.DEFAULT_LIMIT},
}


def run_nightly(args: Arguments) -> Any:
    """Run the whole nightly job, or resume the run with the same --now."""
    paths = nightly.Locations(args.posts, args.lake, args.pictures, args.csv)
    options = nightly.Options(
        args.channels,
        args.posts_per_channel,
        args.min_confidence,
        _get_key_columns(args),
        stop_on_failed_checks=not args.report_only,
        rewrite_all=args.rewrite_all,
    )
    return nightly.refresh_warehouse(
        _get_warehouse(args), paths, _load_detection_model(args), args.now, options
    )


def land(args: Arguments) -> Any:
    """Merge exported posts into the lake."""
    return landing.land_posts(
        _read_fetched_posts(args), args.lake, args.channels, args.posts_per_channel
    )


def load(args: Arguments) -> Any:
    """Upsert the whole lake into the raw message table."""
    return loading.load_lake(args.lake, _get_warehouse(args).raw_messages, args.now)


def ingest(args: Arguments) -> Any:
    """Incrementally upsert collector files that are new or changed since the last run."""
    table = _get_warehouse(args).raw_messages
    file_stream = batches.read_lake_stream(
        table.spark, args.lake, f"{table.location}/landing", args.rescan
    )
    raw_tables.ingest_lake_files(
        file_stream, table, f"{table.location}/checkpoint", args.now
    )
    return {"version": table.version().number, "bytes_freed": table.free_unused()}


def run_catch_up(args: Arguments) -> Any:
    """Backfill missed collection runs into the raw message table."""
    table = _get_warehouse(args).raw_messages
    log_df = catch_up.catch_up(
        _read_fetched_posts(args), table, args.first_run, args.last_run
    )
    table.free_unused()
    return [row.asDict() for row in sorted(log_df.collect())]


def detect(args: Arguments) -> Any:
    """Run object detection on the image store and write the detections CSV."""
    model = _load_detection_model(args)
    return detection.detect_to_csv(
        get_spark(), args.pictures, model, args.csv, args.min_confidence
    )


def detect_new(args: Arguments) -> Any:
    """Run object detection on images that are new or changed since the last run, and upsert the results."""
    table = _get_warehouse(args).raw_detections
    file_stream = batches.read_image_stream(
        table.spark, args.pictures, f"{table.location}/landing", args.rescan
    )
    checkpoint = f"{table.location}/checkpoint"
    raw_tables.ingest_image_detections(
        file_stream,
        _load_detection_model(args),
        table,
        checkpoint,
        args.min_confidence,
        args.now,
    )
    return {"version": table.version().number, "bytes_freed": table.free_unused()}


def register_pictures(args: Arguments) -> Any:
    """Update the registry of distinct images, running inference only on content the model has not processed."""
    registry = PictureRegistry(get_spark(), _get_warehouse(args).picture_registry)
    return registry.register(
        args.pictures, _load_detection_model(args), args.min_confidence
    )


def finetune(args: Arguments) -> Any:
    """Fine-tune the colour model on annotated product photos, save it for --tuned, and count images by new category."""
    spark = get_spark()
    detections_df = detection.tune_and_detect(
        read_parquet(spark, args.goods, schemas.GOODS_PHOTOS, spread=True),
        read_images(spark, args.pictures),
        read_parquet(spark, args.labels, schemas.IMAGE_LABELS),
        read_parquet(spark, args.classes, schemas.OBJECT_CLASSES),
        args.output,
    )
    return dict(detections_df.groupBy("image_category").count().collect())


def load_detections(args: Arguments) -> Any:
    """Upsert detection CSV files into the raw detection table."""
    return loading.load_detection_csv(
        args.csv, _get_warehouse(args).raw_detections, args.now
    )


def build(args: Arguments) -> Any:
    """Rebuild and check all marts."""
    warehouse = _get_warehouse(args)
    key_columns = _get_key_columns(args)
    message_report = builds.build_message_marts(
        warehouse, now=args.now, message_identity=key_columns
    )
    image_report = builds.build_image_mart(
        warehouse, args.now, key_columns, args.report_only
    )
    if not args.report_only:
        warehouse.require_passed(quality.IMAGE_MODELS)
    return [
        row.asDict() for row in message_report.rows.union(image_report.rows).collect()
    ]


def publish_catalog(args: Arguments) -> Any:
    """Rebuild all marts, publish them with column statistics, and print their data dictionary."""
    data_dictionary_df = builds.publish_catalog(
        _get_warehouse(args), args.now, _get_key_columns(args)
    )
    return [row.asDict() for row in data_dictionary_df.collect()]


def merge_renames(args: Arguments) -> Any:
    """Load crawls and publish a message fact table with posts deduplicated across channel renames."""
    crawl_dfs = [
        read_parquet(get_spark(), path, schemas.CHANNEL_POSTS) for path in args.crawls
    ]
    merged_df = renames.merge_renamed_channels(
        _get_warehouse(args), crawl_dfs, args.now
    )
    return {
        "posts": merged_df.count(),
        "seen_under_several_names": merged_df.filter("names_seen > 1").count(),
    }


def update(args: Arguments) -> Any:
    """Overwrite only the partitions of both facts affected by loads since their last build; check the image fact."""
    warehouse = _get_warehouse(args)
    days_replaced = builds.update_message_fact(warehouse).count()
    report = builds.update_image_fact(warehouse, args.now, _get_key_columns(args))
    if not args.report_only:
        warehouse.require_passed(quality.IMAGE_MODELS)
    return {"days_replaced": days_replaced, "failed_checks": report.failed_checks}


def unused(args: Arguments) -> Any:
    """List directories left by superseded or incomplete writes, which are safe to delete while no job is running."""
    return {
        name: table.unused_parts()
        for name, table in _get_warehouse(args).tables().items()
    }


def check(args: Arguments) -> Any:
    """Run all data-quality checks on the warehouse without rebuilding it."""
    report = builds.check_warehouse(
        _get_warehouse(args),
        quality.ALL_MODELS,
        args.now,
        _get_key_columns(args),
        not args.report_only,
    )
    return [row.asDict() for row in report.rows.collect()]


def top_terms(args: Arguments) -> Any:
    """Report the most mentioned terms."""
    return _report_to_dict(
        reports.top_terms(_get_warehouse(args).posts(), args.top, args.min_mentions)
    )


def channel_activity(args: Arguments) -> Any:
    """Report one channel's recent activity."""
    warehouse = _get_warehouse(args)
    params = args.channel, args.now.date(), args.period, args.days_back
    return _report_to_dict(
        reports.channel_activity(
            warehouse.posts(), warehouse.model("dim_channels"), *params
        )
    )


def message_search(args: Arguments) -> Any:
    """Report the newest posts that contain a keyword."""
    warehouse = _get_warehouse(args)
    params = args.query, args.limit, args.in_channel
    return _report_to_dict(
        reports.message_search(
            warehouse.posts(), warehouse.model("dim_channels"), *params
        )
    )


def visual_content(args: Arguments) -> Any:
    """Report statistics on detected image content."""
    return _report_to_dict(
        reports.visual_content(_get_warehouse(args).model("fct_image_detections"))
    )


_LANDING_OPTIONS = "posts lake channels posts-per-channel"
_DETECTION_OPTIONS = "pictures csv classes weights tuned min-confidence"
_CHECK_OPTIONS = "warehouse now ids-per-channel report-only"

COMMANDS: dict[str, tuple[Callable[[Arguments], Any], str]] = {
    "nightly": (
        run_nightly,
        f"{_CHECK_OPTIONS} rewrite-all buckets grain {_LANDING_OPTIONS} {_DETECTION_OPTIONS}",
    ),
    "land": (land, _LANDING_OPTIONS),
    "load": (load, "warehouse lake now"),
    "ingest": (ingest, "warehouse lake rescan now"),
    "catch-up": (run_catch_up, "warehouse posts first-run last-run"),
    "detect": (detect, _DETECTION_OPTIONS),
    "detect-new": (
        detect_new,
        "warehouse buckets pictures classes weights tuned min-confidence rescan now",
    ),
    "register-pictures": (
        register_pictures,
        "warehouse pictures classes weights tuned min-confidence",
    ),
    "finetune": (finetune, "goods pictures labels classes output"),
    "load-detections": (load_detections, "warehouse buckets csv now"),
    "build": (build, f"{_CHECK_OPTIONS} buckets grain"),
    "catalog": (publish_catalog, "warehouse now ids-per-channel buckets grain"),
    "merge-renames": (merge_renames, "warehouse crawls now"),
    "update": (update, _CHECK_OPTIONS),
    "unused": (unused, "warehouse"),
    "check": (check, _CHECK_OPTIONS),
    "top-terms": (top_terms, "warehouse top min-mentions"),
    "activity": (channel_activity, "warehouse channel period days-back now"),
    "search": (message_search, "warehouse query in-channel limit"),
    "visual-content": (visual_content, "warehouse"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 1 on a failed check or step, incomplete CSV export, unknown channel or invalid value."""
    parser = argparse.ArgumentParser(prog="channelmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in option_names.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.set_defaults(job=job, now=utc_now(), buckets=None, grain=None)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("channelmart").setLevel(logging.INFO)
    try:
        result = args.job(args)
    except (
        ChecksFailedError,
        IncompleteExportError,
        StepFailedError,
        UnknownChannelError,
        ValueError,
    ) as error:
        print(f"{args.command}: {error}", file=sys.stderr)
        return 1
    print(
        json.dumps(
            result, indent=2, ensure_ascii=False, default=lambda dt: dt.isoformat()
        )
    )
    return 0


def _get_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(
        get_spark(), args.warehouse, buckets=args.buckets, grain=args.grain
    )


def _read_fetched_posts(args: Arguments) -> DataFrame:
    return read_parquet(get_spark(), args.posts, schemas.CHANNEL_POSTS)


def _get_key_columns(args: Arguments) -> Sequence[str]:
    return (
        builds.CHANNEL_MESSAGE_KEY
        if args.ids_per_channel
        else builds.GLOBAL_MESSAGE_KEY
    )


def _load_detection_model(args: Arguments) -> Model:
    if args.tuned:
        return detection.load_tuned_model(get_spark(), args.tuned)
    classes_df = read_parquet(get_spark(), args.classes, schemas.OBJECT_CLASSES)
    return (
        build_neural_model(args.weights, classes_df)
        if args.weights
        else build_colour_model(classes_df)
    )


def _report_to_dict(report_df: DataFrame) -> dict[str, Any]:
    return report_df.first().asDict(recursive=True)
