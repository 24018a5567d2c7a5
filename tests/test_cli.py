"""Test the CLI end to end, from input files to reports."""

import json

import pytest

from channelmart import cli
from channelmart.plans.registry import PictureRegistry
from channelmart.sources.warehouse import Warehouse
from tests.builders import (
    BOTTLE,
    CLASSES,
    make_bitmap,
    fetch,
    record,
    values,
    write_tables,
    write_file_tree,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(command, expected_status=0):
        assert cli.main(command.split()) == expected_status
        captured = capsys.readouterr()
        return captured.err if expected_status else json.loads(captured.out)

    return run_cli


def test_builds_reports_from_input_files(run, tmp_path):
    records = [
        record(1, message_text="fresh syrup", views=7, image_path="1.jpg"),
        record(1, "beta", message_text="syrup"),
    ]
    lake_dir = write_file_tree(tmp_path / "lake", {"2025-07-01/alpha.json": records})
    image_dir = write_file_tree(
        tmp_path / "images", {"alpha/1.jpg": make_bitmap(4, 4, (BOTTLE, 0, 0, 2, 2))}
    )
    classes_path = (
        write_tables(tmp_path / "in", object_classes=CLASSES)
        + "/object_classes.parquet"
    )
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"

    assert (
        run(f"load {warehouse_arg} --lake {lake_dir}")["latest_message"]
        == "2025-07-01T12:00:00"
    )
    assert (
        run(
            f"detect --pictures {image_dir} --classes {classes_path} --csv {tmp_path}/csv"
        )["pictures"]
        == 1
    )
    assert (
        run(f"load-detections {warehouse_arg} --csv {tmp_path}/csv")["lines_loaded"]
        == 1
    )
    assert [
        check["passed"] for check in run(f"build {warehouse_arg} --ids-per-channel")
    ] == [True] * 27
    assert "fct_messages" in run(f"check {warehouse_arg}", expected_status=1)

    assert run(f"top-terms {warehouse_arg} --top 2")["products"][1]["channels"] == [
        "alpha",
        "beta",
    ]
    assert (
        run(f"activity {warehouse_arg} --channel alpha --now 2025-07-02")["activity"][
            0
        ]["total_views"]
        == 7
    )
    assert (
        run(f"search {warehouse_arg} --query SYRUP --in-channel beta")["total_found"]
        == 1
    )
    stats = run(f"visual-content {warehouse_arg}")["stats"]
    assert stats["engagement_by_category"] == {
        "product_display": {"avg_views": 7.0, "avg_forwards": 0.0}
    }
    assert "no channel" in run(
        f"activity {warehouse_arg} --channel gamma", expected_status=1
    )


def test_incremental_runs_after_nightly_run(spark, run, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", object_classes=CLASSES, channel_posts=[fetch(1, 1)]
    )
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    lake_arg = f"--lake {tmp_path}/lake"
    posts_arg = f"--posts {input_dir}/channel_posts.parquet"
    detector_args = (
        f"--pictures {tmp_path}/images --classes {input_dir}/object_classes.parquet"
    )
    log = run(
        f"nightly {warehouse_arg} {lake_arg} {posts_arg} {detector_args} --csv {tmp_path}/csv"
    )
    assert [entry["status"] for entry in log] == ["finished"] * 6

    write_file_tree(
        tmp_path,
        {
            "lake/late.json": [record(2, date="2025-06-01")],
            "images/alpha/2.jpg": make_bitmap(1, 1),
        },
    )
    run(f"ingest {warehouse_arg} {lake_arg}")
    run(f"detect-new {warehouse_arg} {detector_args}")
    assert run(f"update {warehouse_arg}") == {"days_replaced": 1, "failed_checks": 0}
    assert len(run(f"unused {warehouse_arg}")["marts.dim_channels"]) == 1
    assert run(f"catch-up {warehouse_arg} {posts_arg}")[0]["table_rows"] == 2

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert values(spark.table("marts.fct_messages"), "message_id") == [1, 2]
    assert values(warehouse.raw_detections.read(), "message_id") == [2]
    assert warehouse.raw_messages.quarantine.read().isEmpty()


def test_finetune_register_pictures_merge_renames_and_catalog_commands(
    spark, run, tmp_path
):
    syrup_image = make_bitmap(9, 9, (0x6020A0, 1, 1, 6, 6))
    annotated = {
        "file_path": "1.bmp",
        "fold": "train",
        "content": syrup_image,
        "drawn_boxes": [(80, "syrup", [1, 1, 6, 6])],
    }
    crawl = [
        fetch(n, n % 3, ("old", "young")[n // 3], message_text="text") for n in range(6)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        object_classes=CLASSES,
        goods_photos=[annotated],
        channel_posts=crawl,
    )
    image_dir = write_file_tree(
        tmp_path / "images", {"old/1.jpg": syrup_image, "young/1.jpg": syrup_image}
    )
    warehouse_arg = f"--warehouse {tmp_path}/w"
    detector_args = (
        f"--pictures {image_dir} --classes {input_dir}/object_classes.parquet"
    )

    training_args = f"--goods {input_dir}/goods_photos.parquet --labels {input_dir}/image_labels.parquet"
    assert run(
        f"finetune {detector_args} {training_args} --output {tmp_path}/tuned"
    ) == {"product_display": 3}
    assert (
        run(
            f"register-pictures {warehouse_arg} {detector_args} --tuned {tmp_path}/tuned"
        )["analysed"]
        == 1
    )
    registered_df = PictureRegistry(spark, f"{tmp_path}/w/pictures").pictures.read()
    assert values(registered_df, "file_count", "detected_class", "image_category") == [
        (2, "syrup", "product_display")
    ]

    merge_stats = run(
        f"merge-renames {warehouse_arg} --crawls {input_dir}/channel_posts.parquet"
    )
    assert merge_stats == {"posts": 3, "seen_under_several_names": 3}
    dictionary = run(f"catalog {warehouse_arg} --grain day --buckets 2")
    assert len(dictionary) == 37 and {entry["row_count"] for entry in dictionary} == {
        2,
        4018,
        6,
        0,
    }
