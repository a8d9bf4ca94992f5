from __future__ import annotations

import gzip
import random
import zlib
from itertools import islice, repeat

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_query_matches_its_sql,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, create_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tillhouse.llm.warc_format import (
    build_chunked_response,
    parse_records,
    parse_http_response,
)

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, page_id="bigint", url="string", html="string")
    )


def record(block, **fields):
    header = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header += f"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}\r\n"
    return b"WARC/1.0\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def segments(record_id, block, total_length):
    continuation_fields = {
        "Type": "continuation",
        "Record_ID": "<other>",
        "Segment_Origin_ID": record_id,
    }
    return [
        record(block[:20], Type="response", Record_ID=record_id, Segment_Number=1),
        record(block[20:50], **continuation_fields, Segment_Number=2),
        record(
            block[50:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total_length,
        ),
    ]


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert parse_http_response(build_chunked_response(payload, chunk_bytes)) == (
        200,
        payload,
    )


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"9\r\nabc\r\n0\r\n\r\n", b"x\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(ValueError, match="chunk"):
        parse_http_response(CHUNKED_RESPONSE_HEADER + body)


def test_warc_round_trip_matches_sql(spark, medium_data):
    assert_query_matches_its_sql(spark, queries.warc_round_trip, medium_data)


def test_only_payloads_of_at_least_100_bytes_are_deduplicated_as_revisits(
    spark, tmp_path
):
    long_html, short_html = "x" * 100, "y" * 99
    rows = [
        (3, "u", long_html),
        (1, "u", long_html),
        (None, None, long_html),
        (4, "u", short_html),
        (5, "u", short_html),
    ]
    create_pages_df(spark, [*rows, (6, "u", None)]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = queries.warc_round_trip(spark, str(tmp_path))
    assert collect_sorted_rows(
        result_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (None, 100, "revisit", 1),
        (1, 100, "response", None),
        (3, 100, "revisit", 1),
        (4, 99, "response", None),
        (5, 99, "response", None),
        (6, 0, "response", None),
    ]


def test_edge_case_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    texts = [
        *make_edge_case_texts(),
        (1, "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 20),
    ]
    pages_df = create_pages_df(
        spark, [(page_id, "http://a.example/x y\r\n", text) for page_id, text in texts]
    )
    write_warc(
        pages_df,
        f"{tmp_path}/out",
        segment_bytes=301,
        chunk_bytes=37,
        file_bytes=30_000,
    )

    files = sorted((tmp_path / "out").glob("*.warc.gz"))
    assert len(files) > 8 and all(
        gzip.decompress(file.read_bytes()).endswith(b"\r\n\r\n") for file in files
    )
    assert (
        zlib.decompressobj(31)
        .decompress(files[0].read_bytes())
        .count(b"WARC-Record-ID")
        == 1
    )

    records_df = resolve_revisits(read_warc(spark, f"{tmp_path}/out"), ["payload"])
    expected = [
        (page_id, "http://a.example/x%20y%0D%0A", None, (text or "").encode())
        for page_id, text in texts
    ]
    assert_same_rows(
        records_df.select("page_id", "url", "problem", "payload").collect(), expected
    )


def test_reassembles_third_party_archives_and_reports_corruption(spark, tmp_path):
    # The archives and their corruption are synthetic.
    block = (
        CHUNKED_RESPONSE_HEADER
        + b"A;note=1\r\n\xff123456789\r\n2\r\nab\r\n0\r\nTrailer: x\r\n\r\n"
    )
    valid, no_middle, no_last = (
        segments(name, block, len(block)) for name in ("<sound>", "<gap>", "<endless>")
    )
    unsegmented = record(
        b"HTTP/1.0 404 Gone\r\n\r\nbody", Type="response", Record_ID="<plain>"
    )
    file_a_records = [
        valid[2],
        valid[1],
        no_middle[0],
        no_middle[2],
        *no_last[:2],
        unsegmented,
        unsegmented[:-9],
    ]
    file_b_records = [*valid[:2], *segments("<short>", block, 999)]
    (tmp_path / "a.warc").write_bytes(b"".join(file_a_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(file_b_records)))
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "record_id", "status", "payload", "problem"
    ) == [
        (None, None, None, "damaged archive: a record is cut short"),
        ("<endless>", None, None, "missing last segment"),
        ("<gap>", None, None, "missing or conflicting segments"),
        ("<plain>", 404, b"body", None),
        ("<short>", None, None, "segments do not add up to the total length"),
        ("<sound>", 200, b"\xff123456789ab", None),
    ]


@given(st.lists(st.binary()), st.integers(2, 50), st.booleans())
def test_parses_records_across_arbitrary_chunk_boundaries(
    blocks, chunk_bytes, is_compressed
):
    archive = b"".join(
        gzip.compress(record(block)) if is_compressed else record(block)
        for block in blocks
    )
    chunks = (
        archive[start : start + chunk_bytes]
        for start in range(0, len(archive), chunk_bytes)
    )
    assert [block for _, block in parse_records(chunks)] == blocks


def test_parses_records_lazily():
    assert len(list(islice(parse_records(repeat(record(b"again"))), 3))) == 3


def test_nested_records_stay_in_payload_regardless_of_split_size(spark, tmp_path):
    block = record(b"inner", Type="resource") * 50
    (tmp_path / "nested archives.warc").write_bytes(record(block, Type="resource") * 40)
    (tmp_path / "unnamed").write_bytes(
        gzip.compress(record(block, Type="resource"), compresslevel=0)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert (
            collect_sorted_rows(read_warc(spark, str(tmp_path)), "payload", "problem")
            == [(block, None)] * 41
        )


def test_reports_corrupt_gzip_and_keeps_preceding_records(spark, tmp_path):
    # The archives and their corruption are synthetic.
    members = [
        gzip.compress(record(prose(n, 500).encode(), Type="resource", Page_ID=n))
        for n in range(3)
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-200])
    (tmp_path / "junk.warc.gz").write_bytes(b"not compressed at all")
    (tmp_path / "endless.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 999999999999999\r\n\r\n"
    )
    (tmp_path / "empty.warc.gz").touch()
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "page_id", "problem"
    ) == [
        (None, "damaged archive: a record has no usable length"),
        (None, "damaged archive: it breaks off after a record"),
        (None, "damaged archive: no record can be read"),
        (0, None),
        (1, None),
    ]


def test_storage_error_fails_read_instead_of_being_reported_as_corruption(
    spark, tmp_path
):
    write_warc(create_pages_df(spark, [(1, "u", prose(1, 500))]), f"{tmp_path}/out")
    # Simulate a storage error: the archives stay valid, but the file system rejects them on a checksum mismatch.
    for crc_file in (tmp_path / "out").glob(".*.warc.gz.crc"):
        crc_bytes = crc_file.read_bytes()
        crc_file.write_bytes(crc_bytes[:8] + bytes(len(crc_bytes) - 8))
    with configured(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_warc(spark, f"{tmp_path}/out")


def test_preserves_crlf_bytes_in_compressed_data(spark, tmp_path):
    blocks = sorted(random.Random(seed).randbytes(300_000) for seed in range(4))
    archive = b"".join(
        gzip.compress(record(block, Type="resource")) for block in blocks
    )
    assert archive.count(b"\r\n") > 10
    (tmp_path / "noise.warc.gz").write_bytes(archive)
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "payload", "problem"
    ) == [(block, None) for block in blocks]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(create_pages_df(spark, []), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").collect() == []
