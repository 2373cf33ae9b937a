import csv
import itertools
import logging
from dataclasses import replace
from pathlib import Path

import pytest

from placelink import cli
from placelink.plans.publish import publish_crosswalk
from placelink.settings import JobSettings, parse_settings
from placelink.sources.published import CrosswalkFolder
from tests.support import assert_same_rows, rows, session_setting

EXAMPLE_SETTINGS = Path(__file__).parents[1] / "examples" / "crosswalk.toml"


def read_published_files(output_dir):
    """Return the modification time and contents of each published file, keyed by path."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(output_dir).glob("crosswalk_*.csv")
    }


def test_writes_header_only_when_there_are_no_states(
    spark, empty_dir, tmp_path, caplog
):
    publication = publish_crosswalk(spark, JobSettings(str(tmp_path), empty_dir))
    assert "lists no state" in caplog.text
    assert [
        content.count(b"\n") for _, content in read_published_files(tmp_path).values()
    ] == [1]
    assert publication.folder.read().isEmpty()


def test_ids_with_special_characters_round_trip_through_csv(spark, table, tmp_path):
    special_chars = [
        "",
        "a",
        " ",
        "\t",
        "\n",
        "\r",
        '"',
        ",",
        "\\",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "😀",
    ]
    ids = [
        None,
        *dict.fromkeys(map("".join, itertools.product(special_chars, repeat=3))),
    ]
    input_df = table(
        "state string, id string, position bigint",
        [("#CA", text, n) for n, text in enumerate(ids, start=1)],
    )
    folder = CrosswalkFolder(spark, str(tmp_path), ["state", "id"])
    folder.write(input_df, input_df.select("state").distinct())
    assert_same_rows(folder.read(), input_df.drop("position"))


def test_writes_one_file_per_state_unless_rows_per_file_is_set(spark, table, tmp_path):
    def publish(row_count, **write_options):
        crosswalk_df = spark.range(1, row_count + 1).selectExpr(
            "'CA' state", "string(id) match_id", "id position"
        )
        with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "5"):
            folder.write(
                crosswalk_df, table("state string", [("CA",)]), **write_options
            )
        readers = {
            path.name: csv.DictReader(path.read_text().splitlines())
            for path in read_published_files(tmp_path)
        }
        return {
            name: [int(row["match_id"]) for row in reader]
            for name, reader in readers.items()
        }

    (tmp_path / "notes.csv").write_text("someone,else's\nown,file\n")
    folder = CrosswalkFolder(spark, str(tmp_path), ["state", "match_id"])
    single_file = "crosswalk_CA.csv"
    first_part = "crosswalk_CA.1.csv"
    second_part = "crosswalk_CA.2.csv"
    assert publish(1, rows_per_file=10) == {first_part: [1]}
    assert publish(12, rows_per_file=10) == {
        first_part: list(range(1, 11)),
        second_part: [11, 12],
    }
    assert JobSettings("any").rows_per_file is None
    assert publish(100_000) == {
        single_file: list(range(1, 100_001)),
        first_part: [],
        second_part: [],
    }
    assert folder.read().count() == 100_000
    assert {path.name for path in tmp_path.glob("[!.]*")} == {
        single_file,
        first_part,
        second_part,
        "notes.csv",
    }


def test_cli_links_custom_feeds_from_settings_file(spark, sample_dir, tmp_path):
    (tmp_path / "places.csv").write_text(
        "Key,Title,Street,St,Town\np1,Joe's Pizza,12 Elm St,MA,Avon\n"
    )
    (tmp_path / "menus.csv").write_text(
        "Menu No.,Title,Street,St,Town\n07,JOES PIZZA,12 Elm St.,MA,avon\n8,Zed,,MA,\n"
    )
    roles = 'name = "Title", address = "Street", state = "St", city = "Town"'
    (tmp_path / "job.toml").write_text(f"""
        output = "{tmp_path}/out"
        state_source = "menus"
        [inputs]
        places = {{ format = "csv", paths = ["{tmp_path}/places.csv"] }}
        menus = {{ format = "csv", paths = ["{tmp_path}/menus.csv"] }}
        model_leaves = {{ path = "{sample_dir}/model_leaves.parquet" }}
        [[feeds]]
        source = "anchor"
        tables = [{{ name = "places", roles = {{ source_id = "Key", {roles} }} }}]
        [[feeds]]
        source = "menus"
        tables = [{{ name = "menus", roles = {{ source_id = "Menu No.", {roles} }} }}]
        [[passes]]
        number = 1
        keys = ["state", "city"]
        threshold = 0.8
    """)
    cli.main(["publish", str(tmp_path / "job.toml")])
    ((_, content),) = read_published_files(tmp_path / "out").values()
    assert (
        content
        == b"state,anchor_id,menus_id,match_id\nMA,p1,07,MA00000001\nMA,,8,MA00000002\n"
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('passes = [{ number = 1, keys = ["zip"] }]', "must block on state"),
        ("passes = [{ number = 1, rescue = {} }]", "needs name_sim and address_sim"),
        (
            "passes = [{ number = 2, rescue = false, comparisons = [] }]",
            "can only be screened",
        ),
        ("passes = [{ number = 2 }, { number = 1 }]", "must ascend"),
        ('feeds = [{ source = "reviews" }]', "include 'anchor'"),
        ('feeds = [{ source = "anchor" }]', "none of the feeds"),
        (
            'feeds = [{ source = "x", tables = [{ name = "x", roles = { town = "a" } }] }]',
            "unknown roles",
        ),
        ('inputs.hotels = { format = "xml" }', "unknown input format"),
    ],
)
def test_rejects_invalid_settings(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_settings(f'output = "out"\n{text}')
