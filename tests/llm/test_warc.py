"""WARC archives: round trips, and what is recovered from deliberately damaged files."""

from __future__ import annotations

import gzip
import io
import random

import pytest

from series_catalog.llm import queries, warc_files
from series_catalog.llm.warc_files import Gap, Record, record_bytes, salvage
from series_catalog.session import scratch_dir

# Made-up pages: equal payloads, none, an empty one, one that quotes an archive, a URL with a line break.
PAGES = [
    (1, "http://a/1", "<p>one</p>"),
    (2, "http://a/2", "<p>two é</p>"),
    (3, None, "<p>one</p>"),
    (7, "http://a/\r\nX: 7", "<p>one</p>"),
    (4, "http://a/4", None),
    (5, "http://a/5", ""),
    (6, "http://a/6", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n \x1f\x8b\x08 " + "long " * 9000),
    (None, "http://a/9", "<p>nine</p>"),
    (8, "http://a/8", "<p>twice</p>"),
    (8, "http://a/8", "<p>twice</p>"),
]


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, tmp_path):
    table = spark.createDataFrame([(*row, "x") for row in PAGES], "page_id long, url string, html string, response string").repartition(3)
    files = warc_files.write_archives(table, scratch_dir(spark, "archives"))
    rows = warc_files.read_archives(files).collect()
    assert len(rows) == len(PAGES)
    first = {"<p>one</p>": 7, "": 5}
    for row in rows:
        html = next(html or "" for page_id, _, html in PAGES if page_id == row.page_id)
        assert (row.payload_bytes, row.payload_digest) == (len(html.encode()), warc_files.digest(html.encode()))
        again = first.get(html, row.page_id) != row.page_id
        assert (row.kind, row.refers_to, row.html) == (("revisit", first[html], None) if again else ("response", None, html))
    assert {row.url for row in rows} == {url and url.replace("\r\n", "%0D%0A") for _, url, _ in PAGES}
    table.write.parquet(f"{tmp_path}/a/pages.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/b/pages.parquet")
    assert queries.archived_pages(spark, f"{tmp_path}/a").count() == len(PAGES)
    assert queries.archived_pages(spark, f"{tmp_path}/b").count() == 0


def records(packed: bool) -> list[bytes]:
    rng = random.Random(3)
    texts = ["".join(rng.choices("abc <>\n", k=rng.choice([0, 5, 300, 40_000]))) for _ in range(12)]
    members = [record_bytes("response", i, None, text.encode()) for i, text in enumerate(texts)]
    return members if packed else [gzip.decompress(member) for member in members]


def found(data: bytes) -> tuple[list[int], list[tuple[int, int, str]]]:
    items = list(salvage(io.BytesIO(data), len(data)))
    pages = [int(item.fields["warc-record-id"][10:-1]) for item in items if isinstance(item, Record)]
    ends = [(item.start, item.end) for item in items]
    assert ends[0][0] == 0 and ends[-1][1] == len(data) and all(a[1] == b[0] for a, b in zip(ends, ends[1:], strict=False))
    return pages, [tuple(item) for item in items if isinstance(item, Gap)]


@pytest.mark.parametrize("packed", [True, False])
def test_one_damaged_record_costs_no_other(packed):
    # The damage is made for the test.
    whole = records(packed)
    assert found(b"".join(whole)) == (list(range(12)), [])
    rng = random.Random(9)
    starts = [sum(map(len, whole[:k])) for k in range(13)]
    for k in range(12):
        for kind in ("changed", "cut", "removed head", "inserted"):
            data = bytearray(b"".join(whole))
            middle = starts[k] + rng.randrange(20, len(whole[k]) - 8)
            if kind == "changed":
                data[middle] ^= 0x55
            elif kind == "cut":
                del data[middle : starts[k + 1]]
            elif kind == "removed head":
                del data[starts[k] : starts[k] + 15]
            else:
                data[starts[k] : starts[k]] = b"\x1f\x8b\x08 WARC/1.0 junk"
            pages, gaps = found(bytes(data))
            lost = [] if kind == "inserted" else [k]
            assert pages == [i for i in range(12) if i not in lost] or (kind == "changed" and pages == list(range(12)))
            assert len(gaps) == 1 or pages == list(range(12))
            assert all(start == starts[k] for start, _, _ in gaps)


def test_a_file_without_records_is_one_gap():
    assert found(b"nothing here") == ([], [(0, 12, "no version line")])
    assert list(salvage(io.BytesIO(b""), 0)) == []
