"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import json
import random
import re
from unittest import mock

import pytest
from pyspark.errors import PythonException

from tarn.errors import LakeError
from tarn.llm.warc import read_warc, resolve_revisits, write_warc
from tarn.storage.paths import Location
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import SimulatedFailure, to_multiset, make_df


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows).coalesce(2)
    )


def make_crawl_pages():
    """Return page rows, a third of which share the same payload."""
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randrange(300)) if page_id % 3 else "copy " * 30
        for page_id in range(240)
    ]
    return [
        (page_id, f"https://example.com/{rng.randrange(1000)}", text)
        for page_id, text in enumerate(texts)
    ]


def read_folder_contents(directory):
    return {path.name: path.read_bytes() for path in sorted(directory.glob("[!.]*"))}


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    large_payload = "é" * 50
    small_payload = "x" * 99
    forged_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 200_000
    rows = [
        (5, "a", large_payload),
        (2, "z", large_payload),
        (2, "z", large_payload),
        (None, "b", large_payload),
        (6, "c", small_payload),
        (7, "c", small_payload),
    ]
    rows += [
        (8, None, None),
        (9, "http://é/ \r\nWARC-Type: x", ""),
        (10, "d", forged_headers),
        (10, "d", "other"),
    ]
    write_warc(make_pages_df(spark, rows), str(tmp_path / "an archive"))
    records = resolve_revisits(read_warc(spark, str(tmp_path / "an archive"))).toArrow()
    assert to_multiset(
        records.select(["page_id", "url", "record_type", "refers_to"])
    ) == to_multiset(
        [
            (2, "z", "response", None),
            (2, "z", "revisit", 2),
            (5, "a", "revisit", 2),
            (None, "b", "revisit", 2),
        ]
        + [
            (6, "c", "response", None),
            (7, "c", "response", None),
            (8, None, "response", None),
        ]
        + [
            (9, "http://%C3%A9/%20%0D%0AWARC-Type:%20x", "response", None),
            *[(10, "d", "response", None)] * 2,
        ]
    )
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert to_multiset(
        records.select(["page_id", "payload", "payload_bytes", "payload_digest"])
    ) == to_multiset(
        (page_id, payload, len(payload), hashlib.sha256(payload).hexdigest())
        for page_id, payload in payloads
    )
    assert len(records["record_id"].unique()) == len(rows)


def test_files_are_sorted_by_url_rolled_by_size_and_listed_in_manifests(
    spark, tmp_path
):
    manifest = write_warc(
        make_pages_df(spark, make_crawl_pages()),
        str(tmp_path),
        shards=4,
        max_file_bytes=8000,
    )
    manifest_entries = [
        entry
        for path in sorted(tmp_path.glob("part-*.json"))
        for entry in json.loads(path.read_text())
    ]
    warc_files = {
        name: data
        for name, data in read_folder_contents(tmp_path).items()
        if name.endswith(".gz")
    }
    assert [(entry["name"], entry["sha256"]) for entry in manifest_entries] == [
        (name, hashlib.sha256(data).hexdigest()) for name, data in warc_files.items()
    ]
    assert len(warc_files) > 8 and max(map(len, warc_files.values())) <= 8000
    target_uris = re.findall(
        r"\nWARC-Target-URI: (\S+)",
        gzip.decompress(b"".join(warc_files.values())).decode(),
    )
    assert target_uris == sorted(url for _, url, _ in make_crawl_pages())
    assert [30 < shard["records"] < 90 for shard in manifest["shards"]] == [True] * 4


def test_failed_write_is_not_committed_and_rerun_is_byte_identical_in_any_row_order(
    spark, tmp_path
):
    baseline_dir = tmp_path / "first"
    rerun_dir = tmp_path / "second"
    write_warc(make_pages_df(spark, make_crawl_pages()), str(baseline_dir), shards=3)
    with mock.patch.object(
        Location, "create_file", side_effect=SimulatedFailure
    ), pytest.raises(SimulatedFailure):
        write_warc(
            make_pages_df(spark, make_crawl_pages()[:100]), str(rerun_dir), shards=3
        )
    with pytest.raises(LakeError, match="no finished archive"):
        read_warc(spark, str(rerun_dir))
    write_warc(
        make_pages_df(spark, make_crawl_pages()[::-1]).repartition(5),
        str(rerun_dir),
        shards=3,
    )
    assert read_folder_contents(baseline_dir) == read_folder_contents(rerun_dir)
    with pytest.raises(LakeError, match="already holds"):
        write_warc(make_pages_df(spark, make_crawl_pages()), str(baseline_dir))


def test_read_fails_on_truncated_file(spark, tmp_path):
    write_warc(make_pages_df(spark, make_crawl_pages()[:5]), str(tmp_path), shards=1)
    warc_path = tmp_path / "part-00000-00000.warc.gz"
    warc_path.write_bytes(warc_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="size"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "new"))["shards"] == []
    assert read_warc(spark, str(tmp_path / "new")).count() == 0
