"""Tests that the picture registry analyses each distinct image once, using synthetic images and detectors."""

import pytest

from channelmart.operators import skew
from channelmart.plans.registry import PictureRegistry
from channelmart.sources import files
from channelmart.sources.tables import Table
from channelmart.vision.colour_model import build_colour_model
from channelmart.vision.inference import with_min_image_size
from tests import builders
from tests.builders import (
    BOTTLE,
    CLASSES,
    PERSON,
    Stopped,
    make_bitmap,
    with_call_counter,
    make_df,
    inject_failure,
    values,
    write_file_tree,
)
from tests.comparison import shuffled_columns

WOMAN = make_bitmap(4, 4, (PERSON, 0, 0, 2, 2))
FLASK = make_bitmap(6, 6, (BOTTLE, 0, 0, 2, 2))


@pytest.fixture
def model(spark):
    return build_colour_model(make_df(spark, "object_classes", CLASSES))


def test_each_distinct_image_is_analysed_once_across_runs_and_restarts(
    spark, tmp_path, model
):
    model, calls = with_call_counter(spark, model)
    image_files = dict.fromkeys(["a/1.jpg", "a/1.png", "b/1.jpg", "c/x.jpg"], WOMAN) | {
        "a/2.jpg": b"",
        "a/3.jpg": b"junk",
    }
    root = write_file_tree(tmp_path / "images", image_files)

    def register_images():
        registry = PictureRegistry(spark, f"{tmp_path}/registry")
        counts = registry.register(root, model)
        columns = ("file_count", "post_count", "folder_count", "detected_class")
        return (
            counts,
            registry.pictures.version(),
            values(registry.pictures.read(), *columns),
        )

    counts, version, pictures = register_images()
    assert (
        counts == {"files": 6, "files_read": 6, "analysed": 3, "reused": 0}
        and calls.value == 1
    )
    assert pictures == [(1, 1, 1, "none"), (1, 1, 1, "none"), (4, 2, 2, "person")]
    assert register_images() == (
        {"files": 6, "files_read": 0, "analysed": 0, "reused": 3},
        version,
        pictures,
    )

    write_file_tree(tmp_path / "images", {"a/3.jpg": FLASK, "d/9.jpg": WOMAN})
    counts, _, pictures = register_images()
    assert (
        counts == {"files": 7, "files_read": 2, "analysed": 1, "reused": 2}
        and calls.value == 2
    )
    assert pictures == [(1, 1, 1, "bottle"), (1, 1, 1, "none"), (5, 3, 3, "person")]


def test_results_are_cached_per_model_and_threshold_and_errors_can_be_retried(
    spark, tmp_path, model
):
    root = write_file_tree(tmp_path / "images", {"a/1.jpg": WOMAN, "a/2.jpg": FLASK})
    registry = PictureRegistry(spark, f"{tmp_path}/registry")
    failing_model = with_min_image_size(model, 5)
    relabelled_model = build_colour_model(
        make_df(
            spark,
            "object_classes",
            [CLASSES[0] | {"class_name": "woman"}, *CLASSES[1:]],
        )
    )
    assert (
        len(
            {model.fingerprint, failing_model.fingerprint, relabelled_model.fingerprint}
        )
        == 3
    )
    run_args = [
        (model, 0.25),
        (model, 0.5),
        (failing_model, 0.25),
        (model, 0.25),
        (failing_model, 0.25, None, True),
    ]
    assert [registry.analyse(root, *args).counts["analysed"] for args in run_args] == [
        2,
        2,
        2,
        0,
        1,
    ]


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_parquet_image_content_is_not_shuffled_when_paths_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 50_000)
    root = f"{tmp_path}/pictures.parquet"
    image_files = {f"images/a/{n}.jpg": b"%d" % n for n in range(3000)}
    images_df = make_df(
        spark,
        "image_files",
        [builders.make_image_file(*file) for file in image_files.items()],
    )
    images_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(root)

    result_df = files.read_listed_images(
        files.list_images(spark, root).filter("file_path NOT LIKE '%7%'"), root
    )
    assert "content" not in shuffled_columns(result_df)
    assert values(result_df, "file_path", "content") == sorted(
        file for file in image_files.items() if "7" not in file[0]
    )


@pytest.mark.parametrize("stopped_at", ["/files", "/detections"])
def test_rerun_completes_interrupted_registration(
    spark, tmp_path, model, monkeypatch, stopped_at
):
    root = write_file_tree(tmp_path / "images", {"a/1.jpg": WOMAN})
    registry = PictureRegistry(spark, f"{tmp_path}/registry")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            Table,
            "commit",
            inject_failure(
                Table.commit, lambda table, *_: table.location.endswith(stopped_at)
            ),
        )
        registry.register(root, model)
    assert registry.pictures.read().isEmpty()
    assert registry.register(root, model)["analysed"] == (stopped_at == "/detections")
    assert values(registry.pictures.read(), "is_readable", "image_category") == [
        (True, "lifestyle")
    ]
