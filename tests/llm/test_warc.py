"""Round trips through dictionary-compressed archives of invented pages."""

import zstandard

from signalframe.llm.shards import opened
from signalframe.llm.warc import digest, read_archives, write_archives

SCHEMA = "page_id bigint, url string, html string, sha1 int"


def test_round_trip(spark, tmp_path):
    texts = ["<p>same</p>", "", None, "é" * 40, "x\r\n\r\ny", "WARC/1.1\r\n", "<p>long</p>" * 20000] + [f"<html>page {i}</html>" for i in range(80)]
    rows = [(i, f"http://a.test/{i}?q=é b\r\nX: y", t, 1) for i, t in enumerate(texts)]
    rows += [(200, None, "<p>same</p>", 1), (150, "u", "<p>same</p>", 1), (200, None, "<p>same</p>", 1), (None, "n", "none", 1)]
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{tmp_path}/a")
    got = read_archives(spark, f"{tmp_path}/a").collect()
    best = {}
    for i, _, t, _ in rows:
        best[t or ""] = max(best.get(t or "", -1), -1 if i is None else i)
    want = []
    for i, _, t, _ in rows:
        body = (t or "").encode()
        first = best[t or ""] if best[t or ""] not in (-1, i) else None
        want.append((i, len(body), digest(body), "response" if first is None else "revisit", first, body if first is None else None))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r[:5]) + ((None if r.payload is None else bytes(r.payload)),) for r in got), key=key) == sorted(want, key=key)


def test_small_payloads_and_frames(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "a", "xy", 0), (2, "b", "xy", 0), (3, "c", "xyz", 0), (4, "d", "xyz", 0)], SCHEMA).coalesce(1),
                   f"{tmp_path}/b", min_revisit_bytes=3)
    assert sorted((r.page_id, r.refers_to) for r in read_archives(spark, f"{tmp_path}/b").collect()) == [(1, None), (2, None), (3, 4), (4, None)]
    data = b"".join(opened(r.path).read() for r in spark.read.parquet(f"{tmp_path}/b/manifest").collect())
    assert data.startswith(b"\x5d\x2a\x4d\x18") and data.count(zstandard.FRAME_HEADER) >= 5


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/c")
    assert read_archives(spark, f"{tmp_path}/c").collect() == []
